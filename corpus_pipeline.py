"""Corpus pipeline: quality filtering, three deduplication stages and training sequence packing.

Each stage consumes the output of the previous one. See ``trailweave.llm`` for how the stages handle
nulls, duplicate rows, extra columns and empty tables. Stages that send text to Python workers cap
the session's Arrow batch size, unless the caller has already done so.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailweave.llm import exact_dedup, packing, queries, repeats, simhash
from trailweave.llm.bpe import Tokenizer
from trailweave.llm.corpus import use_small_batches
from trailweave.sources.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``."""
    use_small_batches(spark)
    return queries.good_documents(docs, sf_dir)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, then the lowest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each connected component of SimHashes within Hamming distance 3."""
    use_small_batches(spark)
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte span that occurs more than once, and drop documents left empty.

    Recomputes ``n_chars`` if the column is present.
    """
    use_small_batches(spark)
    cleaned_df = repeats.remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 4096-token sequences, returning each piece's position and token ids."""
    use_small_batches(spark)
    pieces_df = packing.with_checksum(
        packing.chunk_documents(docs, Tokenizer.from_file())
    )
    return packing.pack_pieces(pieces_df).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes a Parquet table named after it, which the next stage reads. Tables are written
    to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
