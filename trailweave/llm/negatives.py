"""Mine hard negatives: rows with a different label that score close to an anchor's positives.

Each row's rotated vector is encoded as one-bit codes (see ``kernels.sign_codes``). Anchor blocks
are then cross-joined with row blocks twice, once for positives and once for negatives. Popcounts
give guaranteed bounds on each pair's score, and the exact integer inner product is computed only
when those bounds overlap the target score range. The result is therefore identical to brute force.

Inputs need ``vec_id``, ``embedding`` and ``label``; other columns are ignored. A row is dropped if
any of the three is null, or if its vector has a null or non-finite component. Duplicate rows count
once. Only vectors of the same dimension are compared. A zero or empty vector scores 0, and
components and scores are clamped to the 64-bit range.
"""

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from trailweave.functions.sql import literal, aliased_columns, struct
from trailweave.llm.corpus import map_batches
from trailweave.llm.kernels.sign_codes import (
    ENCODED_SCHEMA,
    MATCH_SCHEMA,
    MAX_SCORE,
    encode_rows,
    search_block,
)
from trailweave.llm.vectors import select_finite_vectors
from trailweave.session import run_concurrently
from trailweave.sources.scratch import Snapshot, snapshot_to_parquet

SCALE = 256
NUM_CODES = 3
BLOCK_VALUES = 1 << 20

_SIZE_METRICS = {"components": "coalesce(sum(size(vector) + 1), 0)"}


def mine_hard_negatives(
    embeddings: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    min_percent: int = 80,
    max_percent: int = 100,
    scale: float = SCALE,
    codes: int = NUM_CODES,
    block_values: int = BLOCK_VALUES,
    seed: int = 0,
) -> DataFrame:
    """Find hard negatives for each anchor's top positives.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product with the anchor after quantizing each component x to
    ``floor(scale * x)``. Each anchor is paired with its top ``positives`` rows of the same label,
    excluding itself. For each pair, the top ``negatives`` rows are returned that have a different
    label and score between ``min_percent`` and ``max_percent`` of the positive's score. Ties are
    broken by the smaller id. An anchor with no positives or no qualifying negatives produces no
    rows, as does an empty table.

    ``codes``, ``block_values`` and ``seed`` never change the result. Each of a row's ``codes``
    narrows its score bounds to about 60% of their width, and a task holds two blocks of about
    ``block_values`` components.
    """
    encoded_df = map_batches(
        _quantize_embeddings(embeddings, scale),
        encode_rows,
        ENCODED_SCHEMA,
        codes,
        seed,
    )
    row_snapshot, anchor_snapshot = run_concurrently(
        embeddings.sparkSession,
        lambda: snapshot_to_parquet(encoded_df, **_SIZE_METRICS),
        lambda: snapshot_to_parquet(
            _quantize_embeddings(anchors, scale), **_SIZE_METRICS
        ),
    )
    grid = _BlockGrid(row_snapshot, anchor_snapshot, block_values, seed)

    unbounded_band = _band_expr("0L", "0L", str(-MAX_SCORE), str(MAX_SCORE))
    positives_df = grid.best(
        anchor_snapshot.frame.selectExpr("*", f"array({unbounded_band}) AS bands"),
        True,
        positives,
    )
    negative_band = _band_expr(
        "vec_id",
        "score",
        _score_percent_expr(min_percent, "ceil"),
        _score_percent_expr(max_percent, "floor"),
    )
    bands_df = positives_df.groupBy(*aliased_columns(vec_id="anchor_id")).agg(
        *aliased_columns(bands=f"collect_list({negative_band})")
    )
    return grid.best(
        anchor_snapshot.frame.join(bands_df, "vec_id"), False, negatives
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


class _BlockGrid:
    """Cross-joins anchor blocks with row blocks, processing each pair within a single task.

    Blocks are assigned by hashing the id, which avoids skew regardless of labels and vectors.
    """

    def __init__(self, rows: Snapshot, anchors: Snapshot, block_values: int, seed: int):
        self._rows, self._seed = rows.frame, seed
        num_anchor_blocks, num_row_blocks = (
            math.ceil(snapshot.measures["components"] / block_values) or 1
            for snapshot in (anchors, rows)
        )
        parallelism = rows.frame.sparkSession.sparkContext.defaultParallelism
        num_row_blocks = max(num_row_blocks, parallelism // num_anchor_blocks)
        self._blocks = {"anchor_block": num_anchor_blocks, "row_block": num_row_blocks}

    def best(self, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Return ``rank, vec_id, score`` for the top k rows in each of the anchors' ``bands``."""
        seed = self._seed
        grouped_anchors = self._dealt(anchors, "anchor_block", "row_block")
        matches_df = grouped_anchors.cogroup(
            self._dealt(self._rows, "row_block", "anchor_block")
        ).applyInArrow(
            lambda anchor_block, rows: search_block(
                anchor_block, rows, same_label, k, seed
            ),
            from_arrow_schema(MATCH_SCHEMA),
        )
        window_spec = "PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id"
        return (
            matches_df.select("anchor_id", "band.*", "vec_id", "score")
            .selectExpr("*", f"row_number() OVER ({window_spec}) AS rank")
            .where(f"rank <= {k}")
        )

    def _dealt(
        self, df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        replicated_df = df.selectExpr(
            "*",
            "xxhash64(label, vector) AS variant",
            "size(vector) AS dimensions",
            f"int(pmod(xxhash64(vec_id), {self._blocks[block_col]})) AS {block_col}",
            f"explode(sequence(0, {self._blocks[other_block_col] - 1})) AS {other_block_col}",
        )
        group_keys = "dimensions", *self._blocks
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return replicated_df.repartition(
            max(shuffle_partitions, *self._blocks.values()), *group_keys
        ).groupBy(*group_keys)


def _quantize_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    valid_df = select_finite_vectors(embeddings, "string(label) AS label").where(
        "label IS NOT NULL"
    )
    vector_expr = (
        f"transform(embedding, x -> floor({literal(float(scale))} * x)) AS vector"
    )
    return valid_df.selectExpr("vec_id", "label", vector_expr)


def _band_expr(positive_id: str, positive_score: str, low: str, high: str) -> str:
    return struct(
        positive_id=positive_id, positive_score=positive_score, low=low, high=high
    )


def _score_percent_expr(percent: int, rounding: str) -> str:
    """Build a SQL expression for a percentage of ``score``, using decimals to keep it exact."""
    scaled_score = f"{rounding}(CAST(score AS decimal(19)) * {percent} * 0.01)"
    return f"bigint(greatest(least({scaled_score}, {MAX_SCORE}), {-MAX_SCORE}))"
