"""Check that an update shuffles only the updated rows, not the rest of their range partitions."""

from functools import partial

from tests.costs import measure_shuffle_bytes
from trailweave.settings import PARTITION_BYTES
from trailweave.sources.ranges import RangeOrder
from trailweave.sources.releases import publish
from trailweave.sources.scratch import snapshot
from trailweave.sources.tables import TableSpec

NUMBERS_TABLE = TableSpec("numbers", ("id",), order=RangeOrder("id"), sort_by="id")
ROWS = 40_000


def test_sparse_updates_avoid_full_shuffle_and_keep_file_count_bounded(spark, output):
    session = spark.newSession()
    session.conf.set(PARTITION_BYTES.key, "400000")
    df = session.range(ROWS, numPartitions=1).selectExpr(
        "id", "sha2(string(id), 256) AS value"
    )
    with publish(session, output) as draft:
        draft.write(NUMBERS_TABLE, df)
        for offset in range(3):
            updates = snapshot(
                session.range(offset, ROWS, 500).selectExpr("id", "'new' AS value")
            )
            assert (
                measure_shuffle_bytes(
                    spark, partial(draft.replace, NUMBERS_TABLE, updates, updates.frame)
                )
                < ROWS
            )
    stored_df = draft.read(NUMBERS_TABLE)
    num_partitions = len(draft.partitions(NUMBERS_TABLE))
    assert 4 < num_partitions <= len(stored_df.inputFiles()) <= 2 * num_partitions
    expected_df = df.selectExpr("id", "IF(id % 500 < 3, 'new', value) AS value")
    assert sorted(stored_df.collect()) == sorted(expected_df.collect())
