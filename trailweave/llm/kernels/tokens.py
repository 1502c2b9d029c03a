"""Encode and decode text with a byte-level BPE tokenizer in the ``tokenizers`` JSON format.

Token ids are packed as little-endian unsigned 32-bit integers.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark import Broadcast

from trailweave.kernels.arrays import list_array, counts_to_offsets
from trailweave.llm.kernels.backtracking import BacktrackingEncoder
from trailweave.llm.kernels.batches import (
    Batches,
    chunk_by_weight,
    row_bytes,
    iter_rows,
    to_batches,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

ENCODED_SCHEMA = pa.schema({"doc_id": pa.int64(), "token_ids": pa.binary()})
DECODED_SCHEMA = ENCODED_SCHEMA.append(pa.field("decoded", pa.string()))
PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
    }
)

_TEXT_BATCH_BYTES = 12 << 20
_ITEM_BATCH_SIZE = 1 << 16

# Offset added to the last byte of a word to give it a distinct end-of-word symbol.
_WORD_END = 256
# Prefix that distinguishes added tokens from ordinary words. This byte never occurs in UTF-8.
_ADDED_TOKEN_MARKER = b"\xff"

# Byte-level vocabularies map printable bytes to their Latin-1 characters, and all other bytes to
# code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=256)
)

# End of the Latin blocks, which have no combining marks and are stable across Unicode versions.
_LATIN_END = 0x250
# Delimiter for Latin fragments: a whitespace character outside the Latin blocks.
_FRAGMENT_END = "\N{LINE SEPARATOR}"

_BEFORE_SINGLE_SPACE = re.compile(r"(?<=[!-~])(?= [!-~])")


def encode(batches: Batches, shared: Broadcast) -> Batches:
    """Tokenize ``doc_id, text`` batches into ``ENCODED_SCHEMA`` batches."""
    for chunk in chunk_by_weight(iter_rows(batches), row_bytes, _TEXT_BATCH_BYTES):
        doc_ids, texts = zip(*chunk)
        yield pa.record_batch(
            [doc_ids, _get_or_build(TextEncoder, shared).encode(texts)], ENCODED_SCHEMA
        )
        pa.default_memory_pool().release_unused()


def decode(batches: Batches, shared: Broadcast) -> Batches:
    """Decode ``ENCODED_SCHEMA`` batches into ``DECODED_SCHEMA`` batches."""
    for batch in batches:
        decoder = _get_or_build(OffsetDecoder, shared)
        rows = (
            (doc_id, ids, decoder.decode(ids)) for doc_id, ids in iter_rows([batch])
        )
        yield from to_batches(rows, DECODED_SCHEMA)


def round_trip(batches: Batches, shared: Broadcast) -> Batches:
    return decode(encode(batches, shared), shared)


def cut_into_pieces(
    batches: Batches, shared: Broadcast, capacity: int, end_id: int
) -> Batches:
    """Tokenize ``doc_id, text`` batches into ``PIECE_SCHEMA`` batches.

    Append ``end_id`` to each document, then split it into pieces of at most ``capacity`` tokens.
    """

    def iter_pieces() -> Iterator[tuple]:
        for doc_id, packed_ids in iter_rows(encode(batches, shared)):
            ids = np.frombuffer(packed_ids + _pack_token_id(end_id), TOKEN_ID_DTYPE)
            for piece_index, start in enumerate(range(0, len(ids), capacity)):
                piece_ids = ids[start : start + capacity]
                yield doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes()

    return to_batches(iter_pieces(), PIECE_SCHEMA)


def parse_merges(model: dict) -> list[list[str]]:
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]


class TextEncoder:
    """Splits text on whitespace into fragments, then words, deduplicating both before encoding."""

    def __init__(self, definition: dict):
        model = definition["model"]
        vocabulary = model["vocab"]
        self._suffix = model["end_of_word_suffix"]
        token_symbols = [
            self._spell(token) for token in sorted(vocabulary, key=vocabulary.get)
        ]
        merges = {
            vocabulary[a + b]: (vocabulary[a], vocabulary[b])
            for a, b in parse_merges(model)
        }
        self._search = BacktrackingEncoder(token_symbols, merges)
        self._splitter = PreTokenizer(definition)
        added_tokens = definition["added_tokens"]
        self._added = pa.array(
            [_ADDED_TOKEN_MARKER + t["content"].encode() for t in added_tokens],
            pa.binary(),
        )
        self._added_ids = pa.array(
            [_pack_token_id(t["id"]) for t in added_tokens], pa.binary()
        )

    def encode(self, texts: Sequence[bytes]) -> pa.BinaryArray:
        return _encode_distinct(self._splitter.fragments(texts), self._encode_fragments)

    def _encode_fragments(self, fragments: pa.Array) -> pa.BinaryArray:
        encode_words = partial(_in_slices, self._encode_words)
        return _encode_distinct(self._splitter.words(fragments), encode_words)

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        offsets = counts_to_offsets(pc.binary_length(words).to_numpy())
        symbols = np.frombuffer(_concat_values(words), np.uint8).astype(np.int16)
        if self._suffix:
            symbols[offsets[1:] - 1] += _WORD_END
        tokens, token_offsets = self._search.encode(symbols, offsets)
        buffers = (token_offsets * TOKEN_ID_DTYPE.itemsize).astype(
            np.int32
        ), tokens.astype(TOKEN_ID_DTYPE)
        ids = pa.Array.from_buffers(
            pa.binary(), len(words), [None, *map(pa.py_buffer, buffers)]
        )
        return pc.coalesce(self._added_ids.take(pc.index_in(words, self._added)), ids)

    def _spell(self, token: str) -> str:
        if not (self._suffix and token.endswith(self._suffix)):
            return token.translate(_OTHER_BYTES)
        symbols = token.removesuffix(self._suffix).translate(_OTHER_BYTES)
        return symbols[:-1] + chr(_WORD_END + ord(symbols[-1]))


class PreTokenizer:
    """Normalises text and splits it into words that are encoded independently.

    Both steps are delegated to ``tokenizers`` because Unicode tables differ between libraries.
    Those calls are slow, so Latin text takes an equivalent fast path that uses a character lookup
    table and the tokenizer's own regex.
    """

    def __init__(self, definition: dict):
        overrides = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = tokenizers.Tokenizer.from_str(json.dumps(definition | overrides))
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._locate_words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._normal_forms = [
            self._normalise(chr(code_point)) for code_point in range(_LATIN_END)
        ]
        added_tokens = sorted(
            (t["content"] for t in definition["added_tokens"]), key=len, reverse=True
        )
        self._added = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        )
        word_pattern = _get_word_pattern(definition["pre_tokenizer"])
        self._word_or_end = regex.compile(f"{_FRAGMENT_END}|{word_pattern or '(?!)'}")
        non_latin = f"[^\\x00-{chr(_LATIN_END - 1)}]"
        self._unusual = (
            "|".join([non_latin, *map(re.escape, added_tokens)]) if word_pattern else ""
        )

    def fragments(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Split each text into fragments so that no word crosses a fragment boundary."""
        decoded = (text.decode(errors="replace") for text in texts)
        if self._locate_words(" "):
            return pa.concat_arrays(
                [pa.array([_BEFORE_SINGLE_SPACE.split(text)]) for text in decoded]
            )
        return pc.ascii_split_whitespace(pa.array(decoded, pa.string()))

    def words(self, fragments: pa.StringArray) -> pa.ListArray:
        return _in_slices(self._split, fragments)

    def _split(self, fragments: pa.StringArray) -> pa.ListArray:
        needs_fallback = pc.match_substring_regex(fragments, self._unusual).to_numpy(
            False
        )
        fallback_words = [
            list(self._split_any(f))
            for f in fragments.filter(needs_fallback).to_pylist()
        ]
        latin_words = self._split_latin(fragments.filter(~needs_fallback))
        all_words = pa.concat_arrays(
            [latin_words, pa.array(fallback_words, latin_words.type)]
        )
        return all_words.take(np.argsort(np.argsort(needs_fallback, stable=True)))

    def _split_latin(self, fragments: pa.StringArray) -> pa.ListArray:
        delimited = pc.binary_join_element_wise(fragments, _FRAGMENT_END, "")
        text = _concat_values(delimited).translate(self._normal_forms)
        matches = pa.array(
            self._word_or_end.findall(text, concurrent=False), pa.binary()
        )
        is_delimiter = pc.equal(matches, _FRAGMENT_END.encode()).to_numpy(False)
        offsets = np.append(0, np.flatnonzero(is_delimiter) - np.arange(len(fragments)))
        return list_array(offsets, matches.filter(~is_delimiter))

    def _split_any(self, fragment: str) -> Iterator[str | bytes]:
        for index, part in enumerate(self._added.split(fragment)):
            if index % 2:
                yield _ADDED_TOKEN_MARKER + part.encode()
            else:
                text = self._normalise(part)
                yield from (
                    text[start:end] for _, (start, end) in self._locate_words(text)
                )


class OffsetDecoder:
    """Decodes token ids using one contiguous buffer of token bytes and an offset for each id."""

    def __init__(self, definition: dict):
        added_tokens = {t["content"]: t["id"] for t in definition["added_tokens"]}
        vocabulary = definition["model"]["vocab"] | added_tokens
        # With no decoder configured, the format joins the raw vocabulary strings with spaces.
        self._separator = b"" if definition["decoder"] else b" "
        # All out-of-range ids map to an extra, empty entry at the end.
        token_bytes = [b""] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            if self._separator or token in added_tokens:
                token_bytes[token_id] = token.encode() + self._separator
            else:
                token_bytes[token_id] = token.translate(_OTHER_BYTES).encode("latin-1")
        self._buffer = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._offsets = np.cumsum([0, *map(len, token_bytes)])

    def decode(self, packed_ids: bytes) -> str:
        ids = np.minimum(
            np.frombuffer(packed_ids, TOKEN_ID_DTYPE), len(self._offsets) - 2
        )
        starts = range(0, len(ids), _ITEM_BATCH_SIZE)
        text = b"".join(
            self._gather(ids[start : start + _ITEM_BATCH_SIZE]) for start in starts
        )
        return text.removesuffix(self._separator).decode(errors="replace")

    def _gather(self, ids: np.ndarray) -> bytes:
        ends = self._offsets[ids + 1]
        sizes = ends - self._offsets[ids]
        shifts = np.repeat(ends - sizes.cumsum(), sizes)
        return self._buffer[shifts + np.arange(len(shifts))].tobytes()


def _get_or_build[Part](factory: Callable[[dict], Part], shared: Broadcast) -> Part:
    """Build a component once and cache it in the broadcast value, which persists across tasks."""
    cache = shared.value
    if factory.__name__ not in cache:
        cache[factory.__name__] = factory(json.loads(cache["definition"]))
    return cache[factory.__name__]


def _pack_token_id(token_id: int) -> bytes:
    return np.array(token_id, TOKEN_ID_DTYPE).tobytes()


def _get_word_pattern(pre_tokenizer: dict) -> str | None:
    """Return the tokenizer's word-matching regex, if it has one that skips whitespace."""
    match pre_tokenizer.get("pretokenizers"):
        case [
            {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "use_regex": False},
        ] if not regex.search(pattern, _FRAGMENT_END):
            return pattern
    return None


def _encode_distinct(
    lists: pa.ListArray, encode: Callable[[pa.Array], pa.BinaryArray]
) -> pa.BinaryArray:
    """Return each list's concatenated token ids, calling ``encode`` only on distinct items."""
    offsets = lists.offsets
    items = lists.flatten().dictionary_encode()
    # Free the raw items, which use several times the memory of their dictionary indices.
    del lists
    ids = encode(items.dictionary)
    indices = pa.ListArray.from_arrays(offsets, items.indices)

    def gather_ids(batch: pa.ListArray) -> pa.BinaryArray:
        batch_offsets = counts_to_offsets(batch.value_lengths().to_numpy())
        return pc.binary_join(list_array(batch_offsets, ids.take(batch.flatten())), b"")

    return _in_slices(
        gather_ids, indices, len(indices) * _ITEM_BATCH_SIZE // (len(items) + 1) + 1
    )


def _concat_values(values: pa.Array) -> str | bytes:
    separator = pa.scalar("", values.type)
    return pc.binary_join(list_array([0, len(values)], values), separator)[0].as_py()


def _in_slices(
    convert: Callable[[pa.Array], pa.Array],
    values: pa.Array,
    size: int = _ITEM_BATCH_SIZE,
) -> pa.Array:
    starts = range(0, max(len(values), 1), size)
    return pa.concat_arrays([convert(values.slice(start, size)) for start in starts])
