"""Cast and filter embeddings tables for the vector operators."""

from pyspark.sql import DataFrame

from trailweave.functions.sql import INFINITY


def select_finite_vectors(embeddings: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``vec_id``, ``embedding`` in double precision, and any ``extra_columns``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
        *extra_columns,
    )
    is_finite = f"forall(embedding, x -> coalesce(abs(x) < {INFINITY}, false))"
    return vectors.where(f"vec_id IS NOT NULL AND {is_finite}")
