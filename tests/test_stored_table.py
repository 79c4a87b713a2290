"""StoredTable commits atomically and avoids unnecessary rewrites."""

from pathlib import Path

import pytest

from floorboard.sources import stored
from floorboard.sources.stored import StoredTable
from tests.comparing import assert_same_rows
from tests.conftest import Stopped


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(
        f"SELECT * FROM VALUES {values} AS given (key, part)"
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    table = StoredTable(
        spark, str(tmp_path), "key string, part int", partition_by="part"
    )
    table.replace(
        rows("('a', 1), ('a', 1), (NULL, 2), ('c', 3), ('d', NULL)"), progress={"at": 1}
    )
    return table


def test_new_table_is_empty(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "new"), "key string, part int")
    assert (table.read().collect(), table.read().columns) == ([], ["key", "part"])
    assert (table.version(), table.progress(), table.unused_folders()) == (0, {}, [])


def test_upsert_moves_rows_across_partitions_and_skips_unaffected_partitions(
    table, rows
):
    before_df = table.read()
    unaffected_files = table.read(["3"]).inputFiles()
    table.upsert(rows("('a', 4), (NULL, 4), ('d', 4)"), ["key"])
    assert_same_rows(table.read().collect(), [("a", 4), (None, 4), ("c", 3), ("d", 4)])
    assert table.read(["3"]).inputFiles() == unaffected_files
    assert before_df.count() == 5


def test_upsert_deletes_in_scope_rows_missing_from_source(table, rows):
    table.upsert(rows("('c', 3)"), ["part", "key"], scope=rows("('a', 1), ('c', 3)"))
    assert_same_rows(table.read().collect(), [(None, 2), ("c", 3), ("d", None)])


def test_interrupted_write_leaves_rows_and_progress_unchanged(
    table, rows, stop_at_commit
):
    stop_at_commit()
    with pytest.raises(Stopped):
        table.replace(rows("('z', 1)"), ["1"], {"at": 2})
    assert (table.read(["1"]).count(), table.progress()) == (2, {"at": 1})
    [orphan_dir] = table.unused_folders()
    assert Path(orphan_dir).name == "part=1"
    assert not any(orphan_dir in path for path in table.read().inputFiles())


def test_appends_trigger_tiered_compaction(table, rows, monkeypatch, traffic):
    monkeypatch.setattr(stored, "MOST_FOLDERS", 2)
    for _ in range(8):
        table.append(rows("('c', 3)"))
    assert traffic["written"] == 8 + 3 * 8
    assert table.read(["3"]).count() == 9
    assert len({Path(file).parent for file in table.read(["3"]).inputFiles()}) == 2


def test_reads_latest_version_after_old_commits_are_deleted(
    spark, table, rows, tmp_path
):
    def reopen_table():
        return StoredTable(
            spark, str(tmp_path), "key string, part int", partition_by="part"
        )

    assert table.version() == 1
    for key in "xy":
        reopen_table().replace(rows(f"('{key}', 1)"))
    for version in (1, 2):
        (tmp_path / "commits" / f"{version}.json").unlink()
    assert table.read().collect() == reopen_table().read().collect() == [("y", 1)]
