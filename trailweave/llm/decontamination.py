"""Find and remove passages that training documents share with a benchmark.

The benchmark's word n-grams are broadcast as a hash set (see ``kernels.ngrams``). Every sliding
window of every document is looked up in the set, and hash matches are verified word for word. This
takes one pass over the documents and no shuffle.

The set's size is estimated first. A benchmark too large for one broadcast is split into shards.
The documents are then scanned once per shard, and earlier hits are joined back for the final
pass.

A benchmark has ``item_id`` and ``text`` columns; others are ignored. An item shorter than the
window forms a single n-gram, and an item with no words or null text forms none. Rows with the same
id are one item. Items with a null id still match words, but are neither reported nor counted.
"""

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from trailweave.functions.sql import literal, aliased_columns, struct
from trailweave.llm.corpus import drop_null_ids
from trailweave.llm.kernels.batches import values_of
from trailweave.llm.kernels.ngrams import (
    BYTES_PER_NGRAM,
    SCAN_RESULT_TYPE,
    HITS_TYPE,
    NgramSet,
    scan_texts,
)
from trailweave.sources.scratch import snapshot_to_parquet

WINDOW_WORDS = 10
NGRAM_SET_BYTES = 128 * 1024 * 1024

_WORD_PATTERN = literal(r"[0-9A-Za-z[^\x00-\x7F]]+")
_NO_HITS = f"CAST(NULL AS {from_arrow_type(HITS_TYPE).simpleString()}) AS earlier"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    words: int = WINDOW_WORDS,
    set_bytes: int = NGRAM_SET_BYTES,
) -> DataFrame:
    """Report each row's benchmark overlap as ``doc_id, n_words, n_hit, item_ids, spans``.

    A word is a hit if it is part of an n-gram of length ``words`` that also occurs in a benchmark
    item. ``item_ids`` lists the matching items as sorted strings, and ``spans`` holds the matches as
    ``start, stop`` UTF-8 byte offsets, with overlaps merged. Null or empty text has no words, and an
    empty benchmark matches nothing. ``set_bytes`` limits broadcast size without affecting results.
    """
    scanned = _scan(documents.select("doc_id", "text"), benchmark, words, set_bytes)
    return scanned.select("doc_id", "found.*").drop("kept")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    max_hit_ratio: float = 0.0,
    words: int = WINDOW_WORDS,
    set_bytes: int = NGRAM_SET_BYTES,
) -> DataFrame:
    """Drop documents whose fraction of contaminated words exceeds ``max_hit_ratio`` (default 0)."""
    is_clean = f"found.n_hit <= {literal(float(max_hit_ratio))} * found.n_words"
    return _filter_without_pushdown(
        _scan(documents, benchmark, words, set_bytes), is_clean, F.col("row")
    )


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    words: int = WINDOW_WORDS,
    set_bytes: int = NGRAM_SET_BYTES,
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from each document's ``text``.

    Fully contaminated documents are dropped. Those without hits are unchanged, including null text.
    """
    scanned = _scan(documents, benchmark, words, set_bytes, with_kept=True)
    cleaned = F.col("row").withField(
        "text", F.expr("coalesce(string(found.kept), row.text)")
    )
    return _filter_without_pushdown(
        scanned, "found.n_hit = 0 OR found.n_hit < found.n_words", cleaned
    )


def _scan(
    documents: DataFrame,
    benchmark: DataFrame,
    words: int,
    set_bytes: int,
    with_kept: bool = False,
) -> DataFrame:
    """Scan for benchmark n-grams, returning ``doc_id``, the input ``row`` and the result ``found``."""
    if words < 1:
        raise ValueError("a window has at least one word")
    df = drop_null_ids(documents).selectExpr(
        "bigint(doc_id) AS doc_id", "struct(*) AS row"
    )
    scan_input = df.selectExpr("*", _NO_HITS)
    *earlier_shards, last_shard = _split_benchmark(benchmark, set_bytes)
    if earlier_shards:
        scans = (
            scan_input.select("doc_id", _build_scan_column(shard, words, False))
            for shard in earlier_shards
        )
        hit_struct = F.struct("doc_id", "found")
        shard_hits = [
            snapshot_to_parquet(
                _filter_without_pushdown(scan, "found.n_hit > 0", hit_struct)
            ).frame
            for scan in scans
        ]
        merge_expr = struct(
            **{name: f"flatten(collect_set(found.{name}))" for name in HITS_TYPE.names}
        )
        earlier_hits = (
            reduce(DataFrame.union, shard_hits)
            .groupBy("doc_id")
            .agg(*aliased_columns(earlier=merge_expr))
        )
        scan_input = df.join(earlier_hits, "doc_id", "left")
    return scan_input.select(
        "doc_id", "row", _build_scan_column(last_shard, words, with_kept)
    )


def _split_benchmark(benchmark: DataFrame, set_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items into shards whose n-gram sets roughly fit ``set_bytes``."""
    items = benchmark.where("text IS NOT NULL").selectExpr(
        "string(item_id) AS item_id", "text"
    )
    size_expr = f"""octet_length(text) + coalesce(octet_length(item_id), 0)
        + {BYTES_PER_NGRAM}L * (regexp_count(text, {_WORD_PATTERN}) + 1)"""
    snapshot = snapshot_to_parquet(
        items.distinct(), size=f"coalesce(sum({size_expr}), 1)"
    )
    num_shards = math.ceil(snapshot.measures["size"] / set_bytes)
    shard_expr = f"pmod(xxhash64(item_id, text), {num_shards})"
    return [
        snapshot.frame.where(f"{shard_expr} = {shard_id}")
        for shard_id in range(num_shards)
    ]


def _build_scan_column(items: DataFrame, words: int, with_kept: bool) -> Column:
    table = items.selectExpr("item_id", "binary(text) AS text").toArrow()
    ngrams = NgramSet.of(
        table["item_id"].combine_chunks(), values_of(table["text"]), words
    )
    # Broadcast a plain tuple so that executors without this package can unpickle it.
    broadcast_ngrams = items.sparkSession.sparkContext.broadcast(tuple(ngrams))

    @F.arrow_udf(from_arrow_type(SCAN_RESULT_TYPE))
    def scan(texts: pa.Array, earlier_hits: pa.Array) -> pa.Array:
        return scan_texts(
            texts, earlier_hits, NgramSet(*broadcast_ngrams.value), with_kept
        )

    return scan(F.expr("binary(coalesce(row.text, ''))"), "earlier").alias("found")


def _filter_without_pushdown(
    scanned: DataFrame, condition: str, row: Column
) -> DataFrame:
    """Expand the ``row`` struct into columns for the rows that satisfy ``condition``.

    A regular filter would be pushed below the scan projection and evaluate the UDF twice.
    """
    return scanned.select(F.inline(F.when(F.expr(condition), F.array(row))))
