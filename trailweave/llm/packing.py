"""Pack tokenised documents into training sequences, splitting only those that exceed the capacity.

Chunks longer than a third of the capacity are paired by greedy matching, and the smaller ones are
then placed by best-fit decreasing. The plan is built from the histogram of chunk lengths, which has
at most ``capacity`` rows. Packing is therefore global across the corpus, and wastes no space at
partition boundaries.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailweave.functions.sql import aliased_columns
from trailweave.llm.bpe import Tokenizer
from trailweave.llm.corpus import map_batches, select_texts
from trailweave.llm.kernels import tokens
from trailweave.llm.kernels.bin_plan import BinPlan
from trailweave.llm.skew import with_rank
from trailweave.sources.scratch import snapshot_to_parquet

MAX_SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1


def chunk_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenise each document, append ``eos_token_id`` and split the tokens into chunks.

    Returns ``doc_id, piece, start, length, token_ids``. Every chunk except a document's last has
    ``capacity`` tokens. A null or empty text produces a single one-token chunk.
    """
    kernel_args = tokenizer.shared_with(documents), capacity, eos_token_id
    return map_batches(
        select_texts(documents),
        tokens.cut_into_pieces,
        tokens.PIECE_SCHEMA,
        *kernel_args,
    )


def with_checksum(chunks: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so that a data loader can verify the token ids it reads."""
    return chunks.withColumn("ids_crc32", F.crc32("token_ids"))


def pack_pieces(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``piece`` and ``length``.

    Both are zero-based with no gaps. Chunks of equal length are assigned in a deterministic
    pseudo-random order, and each duplicate row gets its own position. Other columns are preserved.
    """
    snapshot = snapshot_to_parquet(
        chunks.selectExpr("length", "struct(*) AS row")
    ).frame
    length_or_zero = F.expr(f"IF(length BETWEEN 1 AND {capacity}, length, 0)")
    histogram = dict(snapshot.groupBy(length_or_zero).count().collect())
    if 0 in histogram:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    plan = BinPlan(histogram, capacity)

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def locate_chunks(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        positions = plan.locate(lengths.to_numpy(), ranks.to_numpy())
        return pa.StructArray.from_arrays(positions, ["sequence_id", "offset"])

    ranked = with_rank(snapshot, "length", identity="row.doc_id, row.piece")
    passthrough = F.col("row").dropFields("sequence_id", "offset").alias("row")
    packed = ranked.select(passthrough, locate_chunks("length", "rank").alias("place"))
    return packed.select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into ``sequence_id, doc_ids, offsets, token_ids`` rows.

    The offsets mark document boundaries for attention masking.
    """
    aggregations = aliased_columns(
        pieces="array_sort(collect_list(struct(offset, doc_id, token_ids)))"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(*aggregations)
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
        )
    )
