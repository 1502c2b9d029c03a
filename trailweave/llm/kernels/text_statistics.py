"""Language-agnostic document statistics for separating prose from low-quality text.

Ratios are smoothed so that very short texts do not produce extreme values, then arcsine square root
transformed to stabilize their variance. Lengths are log-transformed. Both transforms bring the
statistics closer to the normal distributions that discriminant analysis assumes.
"""

import sys
import unicodedata
from collections import Counter
from math import log
from operator import eq

import numpy as np
import pyarrow as pa

from trailweave.llm.kernels.batches import (
    Batches,
    iter_rows,
    iter_text_chunks,
    to_batches,
)

STATISTIC_NAMES = (
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "doubled_marks",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "short_words",
    "repeated_lines",
    "word_length",
    "line_length",
    "words",
)

STATISTICS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "statistics": pa.list_(pa.float64())}
)

_LETTER, _CAPITAL, _DIGIT, _SPACE, _SENTENCE_MARK, _SYMBOL = range(6)
_SENTENCE_MARKS = ".,;:?'\"()-’“”«»¿¡。、，"
_SHORT_WORD_LENGTH = 3


def measure_texts(batches: Batches) -> Batches:
    """Compute statistics for ``doc_id, text`` rows, returning ``STATISTICS_SCHEMA`` batches."""
    measure = TextStatisticsExtractor().measure
    return to_batches(
        ((doc_id, measure(text)) for doc_id, text in iter_rows(batches)),
        STATISTICS_SCHEMA,
    )


class TextStatisticsExtractor:
    """Computes text statistics, caching the character class of each code point."""

    def __init__(self):
        self._kinds = np.full(sys.maxunicode + 1, -1, np.int8)

    def measure(self, text_bytes: bytes) -> np.ndarray:
        """Return the transformed statistics in ``STATISTIC_NAMES`` order."""
        class_counts = np.zeros(_SYMBOL + 1, np.int64)
        word_counts = Counter()
        doubled_marks, doubled_words, last_word = 0, 0, []
        for chunk in iter_text_chunks(text_bytes):
            text = chunk.decode(errors="replace")
            code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            char_classes = self._kinds_of(code_points)
            chunk_words = text.split()
            class_counts += np.bincount(char_classes, minlength=len(class_counts))
            doubled_marks += np.count_nonzero(
                (code_points[1:] == code_points[:-1]) & (char_classes[1:] > _SPACE)
            )
            word_counts.update(chunk_words)
            word_sequence = last_word + chunk_words
            doubled_words += sum(map(eq, word_sequence, word_sequence[1:]))
            last_word = word_sequence[-1:]

        n_non_space = class_counts.sum() - class_counts[_SPACE]
        n_words = word_counts.total()
        lines = [line for line in text_bytes.splitlines() if line.strip()]
        counts_and_totals = [
            (class_counts[_CAPITAL], class_counts[_CAPITAL] + class_counts[_LETTER]),
            (class_counts[_DIGIT], n_non_space),
            (class_counts[_SENTENCE_MARK], n_non_space),
            (class_counts[_SYMBOL], n_non_space),
            (doubled_marks, n_non_space),
            (len(word_counts), n_words),
            (max(word_counts.values(), default=1) - 1, n_words),
            (doubled_words, n_words),
            (
                sum(
                    n
                    for word, n in word_counts.items()
                    if len(word) <= _SHORT_WORD_LENGTH
                ),
                n_words,
            ),
            (len(lines) - len(set(lines)), len(lines)),
        ]
        ratios = [count / (total + 1) for count, total in counts_and_totals]
        log_words = log(n_words + 1)
        log_lengths = [
            log(n_non_space + 1) - log_words,
            log_words - log(len(lines) + 1),
            log_words,
        ]
        return np.append(np.arcsin(np.sqrt(ratios)), log_lengths)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds[code_points]
        if char_classes.min(initial=0) >= 0:
            return char_classes
        for code_point in np.unique(code_points[char_classes < 0]).tolist():
            self._kinds[code_point] = _classify_character(chr(code_point))
        return self._kinds[code_points]


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return _SPACE
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    if category[0] == "N":
        return _DIGIT
    return _SENTENCE_MARK if character in _SENTENCE_MARKS else _SYMBOL
