"""Byte-pair encoding and decoding of documents, without a shuffle.

The results equal those of the ``tokenizers`` library when it neither adds nor skips special tokens.
Ids travel as ``token_ids``, packed as little-endian unsigned 32-bit integers, which is the form
that training loaders map into memory.
"""

import json
import os
from dataclasses import dataclass
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import DataFrame

from trailweave.llm.corpus import drop_null_ids, map_batches, select_texts
from trailweave.llm.kernels import tokens

DEFAULT_FILE = "word_bpe_49k.json"

_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class UnsupportedTokenizer(ValueError):
    """The tokenizer uses an option with which its results would not be matched."""


@dataclass(frozen=True)
class Tokenizer:
    """The JSON definition of a byte-level BPE tokenizer. Its size is that of its vocabulary."""

    definition: str

    def __post_init__(self) -> None:
        if problems := _find_unsupported_features(json.loads(self.definition)):
            raise UnsupportedTokenizer(", ".join(problems))

    @classmethod
    def from_file(cls, path: str | Path | None = None) -> "Tokenizer":
        """Read a definition; by default ``DEFAULT_FILE`` in the folder ``$TOKENIZER_DIR``."""
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        return cls(Path(path).read_text(encoding="utf-8"))

    def shared_with(self, rows: DataFrame) -> Broadcast:
        """The form in which the tasks that work on some rows get the definition."""
        return rows.sparkSession.sparkContext.broadcast({"definition": self.definition})


def encode_documents(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``doc_id, token_ids`` for each row. Null and empty texts have no tokens.

    Special tokens that are spelt out in a text get their own ids. Invalid UTF-8 is read as U+FFFD.
    """
    rows = select_texts(documents)
    return map_batches(
        rows, tokens.encode, tokens.ENCODED_SCHEMA, tokenizer.shared_with(rows)
    )


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``doc_id, token_ids, decoded`` for each row. Null and unknown ids decode to nothing."""
    rows = drop_null_ids(encoded).selectExpr(
        "bigint(doc_id) AS doc_id", "nvl(token_ids, X'') AS ids"
    )
    return map_batches(
        rows, tokens.decode, tokens.DECODED_SCHEMA, tokenizer.shared_with(rows)
    )


def encode_and_decode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Both steps in one Python worker, to see the texts as a model will."""
    rows = select_texts(documents)
    return map_batches(
        rows, tokens.round_trip, tokens.DECODED_SCHEMA, tokenizer.shared_with(rows)
    )


def _find_unsupported_features(definition: dict) -> list[str]:
    model = definition["model"]
    if model["type"] != "BPE":
        return [f"model {model['type']}"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    merged = [
        model["vocab"].get(left + right) for left, right in tokens.parse_merges(model)
    ]
    size = len(model["vocab"])
    decoder = definition["decoder"]
    features = {
        **{option: model.get(option) for option in _MODEL_OPTIONS},
        **{
            f"added tokens with {option}": any(
                it[option] for it in definition["added_tokens"]
            )
            for option in _ADDED_TOKEN_OPTIONS
        },
        "symbols other than bytes": last_step.get("type") != "ByteLevel",
        "add_prefix_space": last_step.get("add_prefix_space"),
        "ids out of merge order": merged != list(range(size - len(merged), size)),
        "a decoder other than ByteLevel": decoder and decoder["type"] != "ByteLevel",
    }
    return [feature for feature, is_used in features.items() if is_used]
