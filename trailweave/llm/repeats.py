"""Exact substring deduplication, using a suffix array built by prefix-free parsing.

A substring of ``min_bytes`` is repeated if its suffix shares a prefix that long with an adjacent
entry in the corpus's suffix array. Such suffixes have the same first trigger (see
``kernels.prefix_free``), so the array partitions into one independent bucket per trigger, and the
parse determines which buckets need sorting:

1. If a trigger occurs only once, its bucket has no equal suffixes.
2. Identical excerpts are marked as fully repeated and deduplicated. This shrinks repetitive text,
   regardless of the number of copies.
3. The remaining buckets fetch their excerpts and combine the suffix arrays of their dictionary and
   parse. A large bucket is sorted in blocks, whose distinct suffixes are then compared.

Digests are only used to find candidate matches. Text is never removed without a byte-for-byte
comparison against another occurrence.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from trailweave.functions.sql import aliased_columns
from trailweave.llm.corpus import (
    drop_null_ids,
    map_batches,
    repartition_for_compute,
    select_texts,
)
from trailweave.llm.kernels.prefix_free import (
    REMOVAL_RESULT_TYPE,
    EXCERPTS_SCHEMA,
    PARSE_SCHEMA,
    REPEAT_FLAGS_SCHEMA,
    cut_excerpts,
    remove_marked_spans,
    find_equal_suffixes,
    parse_texts,
)
from trailweave.llm.skew import salted_lookup
from trailweave.sources.scratch import snapshot_to_parquet

MIN_BYTES = 200
EXCERPTS_PER_BLOCK = 1_000


def find_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_excerpts: int = EXCERPTS_PER_BLOCK,
) -> DataFrame:
    """Find repeated substrings, returning ``doc_id, n_bytes, spans, kept`` for each row.

    ``spans`` are the maximal ``start, stop`` ranges of UTF-8 bytes covered by substrings of
    ``min_bytes`` that also occur elsewhere, in the same or another text. All occurrences count, so
    duplicate rows lose their entire text. ``kept`` holds the remaining bytes and may contain
    partial characters. Null or empty texts, and those shorter than ``min_bytes``, have no spans.
    ``block_excerpts`` limits the work per task and does not affect the result.
    """
    corpus = select_texts(documents)
    marked = corpus.join(
        _find_repeated_suffixes(corpus, min_bytes, block_excerpts), "doc_id", "left"
    )
    removal_result = _remove_spans("text", min_bytes, whole_characters=False)
    byte_length = F.expr("bigint(octet_length(text)) AS n_bytes")
    return marked.select("doc_id", byte_length, removal_result).select(
        "doc_id", "n_bytes", "cut.*"
    )


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_excerpts: int = EXCERPTS_PER_BLOCK,
) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from each document's ``text``.

    Partially covered characters are removed too, so texts remain valid UTF-8. Documents with no
    text remaining are dropped. Those without spans are unchanged, even if null or empty.
    """
    repeat_positions = _find_repeated_suffixes(
        select_texts(documents), min_bytes, block_excerpts
    )
    rows = drop_null_ids(documents).selectExpr(
        "bigint(doc_id) AS doc_id", "struct(*) AS row"
    )
    removal_result = _remove_spans(
        "binary(IF(marks IS NULL, '', nvl(row.text, '')))", min_bytes, True
    )
    remaining_text = F.expr("IF(size(cut.spans) = 0, row.text, string(cut.kept))")
    should_keep = F.expr("size(cut.spans) = 0 OR cut.kept != X''")
    # Drop rows with inline: predicate pushdown would make a filter evaluate the UDF twice.
    output_rows = F.when(
        should_keep, F.array(F.col("row").withField("text", remaining_text))
    )
    return (
        rows.join(repeat_positions, "doc_id", "left")
        .select("row", removal_result)
        .select(F.inline(output_rows))
    )


def _find_repeated_suffixes(
    corpus: DataFrame, min_bytes: int, block_excerpts: int
) -> DataFrame:
    """Return ``doc_id, marks``: the ``start, width`` ranges where repeated substrings begin."""
    if min_bytes < 2:
        raise ValueError("a passage has at least two bytes")
    phrases = snapshot_to_parquet(_find_shared_phrases(corpus, min_bytes)).frame
    # On a hash collision, skip deduplicating by digest and let the suffix sort compare the bytes.
    if _verify_witnesses(phrases, corpus, min_bytes):
        phrases = phrases.selectExpr(
            "* EXCEPT (is_repeated, is_copy)",
            "is_repeated OR is_witness OR witness IS NOT NULL AS is_repeated",
            "is_copy OR witness IS NOT NULL AS is_copy",
        )
    unresolved = _find_unresolved_excerpts(phrases.where("NOT is_copy"), block_excerpts)
    unresolved_texts = corpus.join(unresolved, "doc_id")
    excerpts = map_batches(unresolved_texts, cut_excerpts, EXCERPTS_SCHEMA, min_bytes)
    buckets = repartition_for_compute(
        excerpts, "trigger", "block"
    ).sortWithinPartitions("trigger", "block")
    repeat_flags = map_batches(
        buckets, find_equal_suffixes, REPEAT_FLAGS_SCHEMA, min_bytes
    )
    return (
        _find_repeats_across_blocks(repeat_flags, corpus, min_bytes)
        .union(phrases.where("is_repeated").select("doc_id", "start", "width"))
        .groupBy("doc_id")
        .agg(*aliased_columns(marks="collect_set(struct(start, width))"))
    )


def _find_repeats_across_blocks(
    repeat_flags: DataFrame, corpus: DataFrame, min_bytes: int
) -> DataFrame:
    """Return ``doc_id, start, width`` for suffixes that repeat within or across blocks.

    Suffixes with a duplicate digest are joined to their text and recounted by their actual bytes.
    The rest pass through under per-row keys, so that the suffix sort is evaluated only once.
    """
    row_key = "xxhash64(doc_id, start)"
    digest_window = f"OVER (PARTITION BY coalesce(digest, {row_key}), trigger)"
    needs_verification = f"count(digest) {digest_window} > 1 AND NOT bool_and(is_repeated) {digest_window}"
    candidates = (
        repeat_flags.selectExpr("*", f"{needs_verification} AS in_doubt")
        .where("in_doubt OR digest IS NULL")
        .groupBy("doc_id")
        .agg(*aliased_columns(claims="collect_set(struct(start, width, in_doubt))"))
    )
    suffix_expr = (
        f"IF(it.in_doubt, substring(text, it.start + 1, {min_bytes}), NULL) AS suffix"
    )
    suffix_struct = f"struct(it.start AS start, it.width AS width, {suffix_expr})"
    suffixes = corpus.join(candidates, "doc_id").selectExpr(
        "doc_id", f"inline(transform(claims, it -> {suffix_struct}))"
    )
    suffix_window = (
        f"OVER (PARTITION BY IF(suffix IS NULL, {row_key}, xxhash64(suffix)), suffix)"
    )
    suffix_counts = suffixes.selectExpr(
        "*", f"count(suffix) {suffix_window} AS occurrences"
    )
    return suffix_counts.where("occurrences != 1").drop("suffix", "occurrences")


def _find_shared_phrases(corpus: DataFrame, min_bytes: int) -> DataFrame:
    """Return the parse rows whose trigger occurs more than once.

    ``witness`` points to the previous excerpt with matching digests. Each window receives at most
    one row per key from each input chunk, which limits skew.
    """
    phrases = map_batches(corpus, parse_texts, PARSE_SCHEMA, min_bytes)
    digest_window = (
        "OVER (PARTITION BY digest, trigger, width, place ORDER BY doc_id, start)"
    )
    return (
        phrases.selectExpr("*", "count(1) OVER (PARTITION BY trigger, place) AS chunks")
        .where("is_shared OR chunks > 1")
        .withColumn("place", F.expr("IF(is_copy, place, 0)"))
        .selectExpr(
            "* EXCEPT (digest, place, is_shared, chunks)",
            f"IF(is_copy, NULL, lag(struct(doc_id, start)) {digest_window}) AS witness",
            f"lead(start) {digest_window} IS NOT NULL AS is_witness",
        )
    )


def _verify_witnesses(phrases: DataFrame, corpus: DataFrame, min_bytes: int) -> bool:
    """Return whether every excerpt matches its ``witness`` byte for byte.

    Excerpts overlap heavily, so adjacent excerpts whose witnesses are also adjacent are merged and
    compared as one run. A duplicated passage is then shuffled roughly once per occurrence.
    """
    candidate_pairs = phrases.where("witness IS NOT NULL").selectExpr(
        "doc_id",
        "witness.doc_id AS other_id",
        "witness.start - start AS shift",
        "start",
        "width",
    )
    cumulative_width = (
        "sum(width) OVER (PARTITION BY doc_id, other_id, shift ORDER BY start)"
    )
    runs = (
        candidate_pairs.selectExpr(
            "*", f"start + width - {cumulative_width} AS skipped"
        )
        .groupBy("doc_id", "other_id", "shift", "skipped")
        .agg(
            *aliased_columns(
                first="min(start)",
                length=f"max(start + width) - min(start) + {min_bytes - 1}",
            )
        )
    )
    run_columns = "doc_id AS own_id", "first", "length"
    pair_sides = snapshot_to_parquet(
        runs.selectExpr(
            *run_columns, "stack(2, doc_id, 0, other_id, shift) AS (id, offset)"
        )
    )
    positions = pair_sides.keys("id AS doc_id", "own_id", "first", "length", "offset")
    passages = corpus.join(positions, "doc_id").selectExpr(
        "own_id", "first", "substring(text, first + offset + 1, length) AS passage"
    )
    previous_passage = "lag(passage) OVER (PARTITION BY own_id, first ORDER BY first)"
    return (
        not passages.selectExpr(f"passage != {previous_passage} AS differs")
        .where("differs")
        .count()
    )


def _find_unresolved_excerpts(
    distinct_excerpts: DataFrame, block_excerpts: int
) -> DataFrame:
    """Return ``doc_id, wanted``: the excerpts in buckets that still need a suffix sort."""
    buckets = (
        distinct_excerpts.groupBy("trigger")
        .agg(*aliased_columns(excerpts="count(1)", is_settled="bool_and(is_repeated)"))
        .where("excerpts > 1 AND NOT is_settled")
        .selectExpr("trigger", f"ceil(excerpts / {block_excerpts}) AS blocks")
    )
    block_fields = (
        "pmod(xxhash64(start, doc_id), blocks) AS block, blocks > 1 AS is_split"
    )
    return (
        salted_lookup(distinct_excerpts, buckets, "trigger", identity="doc_id, start")
        .where("blocks IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            *aliased_columns(
                wanted=f"collect_list(struct(start, width, trigger, is_repeated, {block_fields}))"
            )
        )
    )


def _remove_spans(text_expr: str, min_bytes: int, whole_characters: bool) -> Column:
    @F.arrow_udf(from_arrow_type(REMOVAL_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, repeat_positions: pa.Array) -> pa.Array:
        return remove_marked_spans(texts, repeat_positions, min_bytes, whole_characters)

    return remove_spans_udf(F.expr(text_expr), "marks").alias("cut")
