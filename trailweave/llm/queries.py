"""Run each operator on a full table from a source directory, replacing large outputs with digests.

The ``*_SQL`` constants are equivalent DuckDB queries used to cross-check some of the results.
"""

from pyspark.sql import DataFrame, SparkSession

from trailweave.llm import (
    bpe,
    chat,
    decontamination,
    exact_dedup,
    negatives,
    neighbours,
    packing,
    quality,
    repeats,
    sharding,
    simhash,
    warc,
    whitening,
)
from trailweave.llm.kernels.discriminant import Discriminant
from trailweave.sources.inputs import input_path
from trailweave.sources.scratch import new_scratch_path

QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5
NUM_SHARDS = 40
ANCHOR_STRIDE = 100
NUM_COMPONENTS = 8

_IS_HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(source, name))


EXACT_DUPLICATES_SQL = r"""
WITH compared AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY characters DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       keep_id = doc_id AS kept,
       sha256(content) AS text_sha256
FROM compared
"""


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(read_table(spark, source, "documents"))


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    return simhash.find_near_duplicates(
        read_table(spark, source, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, source, "embeddings")
    queries = embeddings.where(f"vec_id % {QUERY_STRIDE} = 0")
    return neighbours.find_neighbours(embeddings, queries, NUM_NEIGHBOURS)


def packed_sequences(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    documents = read_table(spark, source, "documents")
    chunks = packing.chunk_documents(documents, bpe.Tokenizer.from_file(tokenizer))
    return packing.pack_pieces(packing.with_checksum(chunks).drop("token_ids"))


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
           strlen(payload) >= 100 AND first_id < page_id AS is_revisit
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, first_id, NULL) AS refers_to
FROM payloads
"""


def archived_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in a new directory, then read them back and index them."""
    output_dir = output or new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, source, "pages"), output_dir)
    return warc.index_pages(warc.read_archives(spark, output_dir))


def token_round_trip(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    documents = read_table(spark, source, "documents")
    return bpe.encode_and_decode(
        documents, bpe.Tokenizer.from_file(tokenizer)
    ).selectExpr(
        "doc_id",
        "octet_length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def formatted_chats(spark: SparkSession, source: str) -> DataFrame:
    """Render each conversation as ChatML with the spans to train on, inferring missing roles."""
    conversations = read_table(spark, source, "conversations")
    model = chat.fit_conversation_model(conversations)
    return chat.format_conversations(conversations, model).selectExpr(
        "conv_id",
        "size(turns) AS n_turns",
        "n_inferred",
        "array_join(turns.role, ' ') AS roles",
        "rendered",
        "assistant_spans",
    )


def quality_model(
    spark: SparkSession, source: str
) -> tuple[quality.FeaturizedDocuments, Discriminant]:
    """Return the featurized source documents and a classifier fitted on 80% of their labels."""
    featurized = quality.featurize_documents(read_table(spark, source, "documents"))
    labels = read_table(spark, source, "labels").where(f"NOT {_IS_HELD_OUT}")
    return featurized, quality.fit_quality_model(featurized, labels)


def good_documents(documents: DataFrame, source: str) -> DataFrame:
    """Filter documents with the quality classifier trained on ``source``.

    Features are reused if ``documents`` is the source's own documents table.
    """
    featurized, model = quality_model(documents.sparkSession, source)
    can_reuse_features = documents.sameSemantics(featurized.documents)
    return quality.drop_low_quality(
        featurized if can_reuse_features else documents, model
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability of being good and whether it meets the threshold."""
    return quality.score_documents(*quality_model(spark, source)).selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {quality.THRESHOLD}D) AS predicted",
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each document is covered by duplicated 200-byte substrings."""
    return repeats.find_repeats(read_table(spark, source, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def shard_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards, balanced by size in bytes.

    Changing the shard count recomputes the whole assignment, so ``grown_shard`` is always null.
    """
    return sharding.assign_shards(
        read_table(spark, source, "documents"), NUM_SHARDS
    ).selectExpr(
        "* EXCEPT (shard, slot)",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


HARD_NEGATIVES_SQL = """
WITH usable AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS is_positive,
           list_inner_product(anchor.vector, other.vector)::BIGINT AS score
    FROM usable anchor JOIN usable other ON anchor.vec_id != other.vec_id
    WHERE anchor.vec_id % 100 = 0
),
positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scored WHERE is_positive
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id,
       row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id)::INT
           AS rank,
       vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT is_positive AND 100 * score BETWEEN 80 * positive_score AND 100 * positive_score
QUALIFY rank <= 5
"""


def hard_negatives(spark: SparkSession, source: str) -> DataFrame:
    """Mine five hard negatives for each of the top five positives of every hundredth embedding."""
    return hard_negatives_of(read_table(spark, source, "embeddings"))


def hard_negatives_of(embeddings: DataFrame) -> DataFrame:
    anchors = embeddings.where(f"vec_id % {ANCHOR_STRIDE} = 0")
    return negatives.mine_hard_negatives(embeddings, anchors)


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
item_windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS ngram
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
),
document_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS first,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS ngram
    FROM texts, (SELECT DISTINCT size FROM item_windows) WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + size)) AS word
        FROM document_windows JOIN item_windows USING (ngram)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report the matching items."""
    tables = (read_table(spark, source, name) for name in ("documents", "benchmark"))
    return decontamination.find_contamination(*tables).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def whitened_embeddings(
    spark: SparkSession, source: str, components: int = NUM_COMPONENTS
) -> DataFrame:
    """Project each embedding onto the leading principal components, scaled to unit variance."""
    projected, _ = whitening.whiten(read_table(spark, source, "embeddings"), components)
    return projected
