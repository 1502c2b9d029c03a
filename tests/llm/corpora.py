"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "cut",
    "marks",
    "slice",
    "part",
    "group",
    "size",
    "rank",
    "score",
    "label",
    "kept",
    "fingerprint",
    "content",
    "length",
    "start",
    "shard",
    "digest",
    "payload",
    "vector",
    "a.b c",
)

_SYLLABLES = (
    "ta",
    "ren",
    "mo",
    "li",
    "su",
    "ké",
    "on",
    "dar",
    "vi",
    "ñe",
    "ul",
    "sch",
    "ö",
    "pa",
)
_STOP_WORDS = ("the", "of", "a", "in", "to")


def generate_text(seed: int, num_words: int) -> str:
    """Generate random sentences of synthetic words."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        sentence = [
            (
                rng.choice(_STOP_WORDS)
                if rng.random() < 0.3
                else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
            )
            for _ in range(min(num_words, rng.randint(4, 16)))
        ]
        num_words -= len(sentence)
        sentences.append(
            " ".join(sentence).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
    return "".join(sentences).strip()


def make_edge_case_documents() -> list[Document]:
    """Return null, empty, blank, duplicate and very long documents, including boundary ids."""
    return [
        (-(2**63), None),
        (-1, ""),
        (0, " \t\r\n\x0b\x0c"),
        (1, "one"),
        (2, generate_text(2, 80)),
        (2, generate_text(2, 80)),
        (3, "NUL \0, no-break space, 中文 and 😀"),
        (None, generate_text(4, 80)),
        (2**63 - 1, generate_text(5, 30_000)),
    ]


def normalize_rows(rows: Iterable[Document]) -> list[tuple[int, str]]:
    """Drop rows with a null id and replace null text with an empty string, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(3).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def assert_matches_sql(
    actual_df: DataFrame, sql: str, source_dir: str, *table_names: str
) -> None:
    with duckdb.connect() as connection:
        for name in table_names:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert collect_sorted_tuples(actual_df) == sorted(expected.fetchall()) != []
