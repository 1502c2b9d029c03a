from collections import Counter

import pytest

from tests.llm.corpora import collect_sorted_tuples
from trailweave.llm.skew import salted_lookup, with_rank


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with key 0 in half of its rows, with AQE and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    return session.range(6_000).selectExpr("IF(id % 2 = 0, 0, id % 1000) AS key", "id")


def largest_task_share(df) -> float:
    records = df.selectExpr("*", "spark_partition_id() AS task").collect()
    rows_per_task = Counter(row.task for row in records)
    return max(rows_per_task.values()) / rows_per_task.total()


def test_salted_lookup_spreads_hot_key_across_tasks(rows):
    lookup_df = rows.where("key < 500").groupBy("key").count()
    joined_df = salted_lookup(rows, lookup_df, "key", identity="id")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        rows.join(lookup_df, "key", "left")
    )
    assert largest_task_share(joined_df) < 0.2


def test_ranking_spreads_hot_key_across_tasks(rows):
    ranked_df = with_rank(rows, "key", identity="id")
    counts = collect_sorted_tuples(rows.groupBy("key").count())
    expected = [(key, rank) for key, count in counts for rank in range(count)]
    assert collect_sorted_tuples(ranked_df.select("key", "rank")) == expected
    assert largest_task_share(ranked_df) < 0.2
