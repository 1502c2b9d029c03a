"""Test atomic multi-table publishing, incremental updates and resuming failed runs."""

import pytest

from trailweave.sources.releases import Release, amend, publish
from trailweave.sources.scratch import snapshot
from trailweave.sources.tables import TableSpec

NUMBERS_TABLE = TableSpec("numbers", key=("id",), layout={"tens": "id div 10"})
OTHERS_TABLE = TableSpec("others")


def read_stored_rows(spark, output, table=NUMBERS_TABLE):
    return sorted(map(tuple, Release(spark, output).read(table).collect()))


def numbers(spark, *rows):
    return spark.createDataFrame(rows, "id bigint, value string")


def test_publish_replaces_all_tables_without_affecting_active_readers(spark, output):
    with publish(spark, output) as draft:
        draft.write(NUMBERS_TABLE, numbers(spark, (1, "old")))
        draft.write(OTHERS_TABLE, numbers(spark))
    previous_release = Release(spark, output)
    with publish(spark, output) as draft:
        draft.write(NUMBERS_TABLE, numbers(spark, (2, "new")))
        assert read_stored_rows(spark, output) == [(1, "old")]

    assert read_stored_rows(spark, output) == [(2, "new")]
    assert OTHERS_TABLE not in Release(spark, output)
    assert previous_release.read(NUMBERS_TABLE).collect() == [(1, "old")]
    superseded_paths = Release(spark, output).superseded_paths()
    assert superseded_paths == [
        previous_release.path("numbers"),
        previous_release.path("others"),
    ]


def test_failed_run_publishes_nothing_and_can_be_resumed(spark, output):
    with pytest.raises(OSError), publish(spark, output, resume_key="same") as draft:
        draft.write(NUMBERS_TABLE, numbers(spark, (1, "first try")))
        raise OSError("made-up failure")
    with pytest.raises(FileNotFoundError):
        Release(spark, output).read(NUMBERS_TABLE)

    with publish(spark, output, resume_key="different") as draft:
        assert NUMBERS_TABLE not in draft
    with publish(spark, output, resume_key="same") as draft:
        draft.ensure(NUMBERS_TABLE, lambda: pytest.fail("computed again"))
    assert read_stored_rows(spark, output) == [(1, "first try")]
    with publish(spark, output, resume_key="same") as draft:
        assert NUMBERS_TABLE not in draft


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_update_rewrites_only_affected_partitions(request, output, session):
    spark = request.getfixturevalue(session)
    initial_df = numbers(
        spark, (1, "a"), (2, "a"), (2, "b"), (3, "a"), (10, "a"), (30, "a")
    )
    with publish(spark, output) as draft:
        draft.write(NUMBERS_TABLE, initial_df)
    base_path = Release(spark, output).path("numbers")

    for changes in (
        [(1, "c"), (2, None), (4, "c")],
        [(1, None), (2, "d"), (25, "d"), (30, None)],
    ):
        with amend(spark, output) as draft:
            changes_snapshot = snapshot(numbers(spark, *changes))
            draft.replace(
                NUMBERS_TABLE, changes_snapshot, changes_snapshot.frame.dropna()
            )

    assert read_stored_rows(spark, output) == [
        (2, "d"),
        (3, "a"),
        (4, "c"),
        (10, "a"),
        (25, "d"),
    ]
    current_paths = draft.paths(NUMBERS_TABLE)
    superseded_paths = draft.superseded_paths()
    assert [path for path in current_paths if path.startswith(base_path)] == [
        f"{base_path}/tens=1"
    ]
    assert (
        sorted(map(tuple, spark.read.parquet(current_paths[0]).collect()))
        == read_stored_rows(spark, output)[:3]
    )
    assert (
        superseded_paths[:2] == [f"{base_path}/tens=0", f"{base_path}/tens=3"]
        and len(superseded_paths) == 3
    )


def test_replace_rejects_rows_outside_affected_partitions(spark, output):
    with pytest.raises(ValueError, match="tens=1"), amend(spark, output) as draft:
        draft.write(NUMBERS_TABLE, numbers(spark, (1, "a"), (10, "a")))
        draft.replace(
            NUMBERS_TABLE, snapshot(numbers(spark, (1, "b"))), numbers(spark, (11, "b"))
        )


def test_second_concurrent_commit_fails(spark, output):
    with pytest.raises(FileExistsError), amend(spark, output) as slow_writer:
        slow_writer.write_document("note", {"by": "slow"})
        with amend(spark, output) as fast_writer:
            fast_writer.write_document("note", {"by": "fast"})
    assert Release(spark, output).document("note") == {"by": "fast"}


def test_reads_latest_of_many_releases(spark, output):
    for release_number in range(1, 20):
        with amend(spark, output) as draft:
            draft.write_document("note", {"number": release_number})
        assert Release(spark, output).document("note") == {"number": release_number}
