from __future__ import annotations

from contextlib import contextmanager
from datetime import date
from itertools import count
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, desc, raise_error

from bintally.errors import CampaignError
from bintally.workspace.locations import Location
from bintally.workspace.scratch import (
    release,
    new_scratch_folder,
    materialize_to_parquet,
    stashed_result,
)
from bintally.workspace.tables import DatePartitionedLog, KeyedTable, write_table
from tests.support import create_arrow_table, to_multiset, create_df

PAIRS_SCHEMA = "value string, id int"
EVENTS_SCHEMA = "id int, day date"
MONDAY = date(2024, 7, 1)
TUESDAY = date(2024, 7, 2)


@contextmanager
def stopping_after(moves_made: int):
    """Make ``Location.move_to`` fail after ``moves_made`` moves and assert that the block raises."""

    def move_or_fail(
        source, target, original_move=Location.move_to, call_counter=count()
    ):
        if next(call_counter) == moves_made:
            raise OSError("power cut")
        original_move(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        patch.setattr(Location, "move_to", move_or_fail)
        yield


def test_upsert_replaces_rows_by_key_across_compaction(spark, folder):
    table, expected = KeyedTable(folder, PAIRS_SCHEMA, ["id"], compact_after=3), {}
    assert not table.exists() and table.read().isEmpty()
    for step in range(6):
        updates = {step: f"first in {step}", step // 2: None, 0: f"last in {step}"}
        table.upsert(create_df(spark, "id int, value string", updates.items()))
        expected |= updates
        assert to_multiset(table.read()) == to_multiset(
            (value, key) for key, value in expected.items()
        )
    active_paths = " ".join(table.read().inputFiles())
    assert table.expired_commits() and all(
        c.path not in active_paths for c in table.expired_commits()
    )


def test_compaction_merges_small_commits_without_rewriting_large_commit(spark, folder):
    table = KeyedTable(folder, PAIRS_SCHEMA, ["id"], compact_after=2)
    large_df = table.replace(
        spark.range(50_000).selectExpr("int(id) id", "md5(string(id)) value")
    )
    for step in range(5):
        table.upsert(create_df(spark, PAIRS_SCHEMA, [(f"step {step}", step // 2)]))
    assert set(large_df.inputFiles()) < set(table.read().inputFiles())
    assert len(folder.names()) - len(table.expired_commits()) == 3
    assert to_multiset(table.read(col("id") < 3)) == to_multiset(
        [("step 1", 0), ("step 3", 1), ("step 4", 2)]
    )


def test_key_filter_is_pushed_down_to_scan(spark, folder):
    table = KeyedTable(folder, PAIRS_SCHEMA, ["id"])
    df = spark.range(0, 400_000, 1, 1).selectExpr(
        "int(id * 7919 % 400000) id", "'' value"
    )
    table.replace(df)
    filtered_df = table.read(
        table.part_with(create_df(spark, "id int", [(5,), (399_999,), (None,)]))
    )
    assert sorted(row.id for row in filtered_df.collect()) == [5, 399_999]
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 50_000


@pytest.mark.parametrize("moves_made, survivor", [(0, "old"), (1, "old"), (2, "new")])
def test_output_stays_readable_after_interrupted_overwrite(
    spark, folder, moves_made, survivor
):
    def write_value(value: str) -> None:
        write_table(create_df(spark, PAIRS_SCHEMA, [(value, 1)]), folder, "out")

    def read_values() -> list[str]:
        return [
            row.value for row in spark.read.parquet(folder.output("out").path).collect()
        ]

    write_value("old")
    with stopping_after(moves_made):
        write_value("new")
    assert read_values() == [survivor]
    write_value("newer")
    assert read_values() == ["newer"]


def test_failed_commit_preserves_previous_state(spark, folder, tmp_path):
    table = KeyedTable(folder, PAIRS_SCHEMA, ["id"])
    snapshot_df = table.replace(create_df(spark, PAIRS_SCHEMA, [("old", 1)]))
    incomplete_commit_dir = tmp_path / "0000000002-whole"
    incomplete_commit_dir.mkdir()
    pq.write_table(
        create_arrow_table(PAIRS_SCHEMA, [("half", 1)]),
        incomplete_commit_dir / "part.parquet",
    )
    with pytest.raises(Exception, match="disk full"):
        table.upsert(
            snapshot_df.withColumn("value", raise_error("disk full").cast("string"))
        )
    assert to_multiset(table.read()) == to_multiset([("old", 1)])

    table.upsert(create_df(spark, PAIRS_SCHEMA, [("new", 1)]))
    assert (to_multiset(snapshot_df), to_multiset(table.read())) == (
        to_multiset([("old", 1)]),
        to_multiset([("new", 1)]),
    )


def test_log_deduplicates_rows_and_prunes_date_partitions(spark, folder):
    log = DatePartitionedLog(folder / "log", EVENTS_SCHEMA, ["id"], "day")
    log.add(create_df(spark, EVENTS_SCHEMA, [(1, MONDAY), (1, MONDAY), (2, None)]))
    log.add(
        create_df(
            spark, EVENTS_SCHEMA, [(1, MONDAY), (2, None), (3, MONDAY), (4, TUESDAY)]
        )
    )
    assert to_multiset(log.read()) == to_multiset(
        [(1, MONDAY), (2, None), (3, MONDAY), (4, TUESDAY)]
    )
    assert to_multiset(log.read({TUESDAY, None})) == to_multiset(
        [(2, None), (4, TUESDAY)]
    )
    assert all("day=2024-07-02" in path for path in log.read({TUESDAY}).inputFiles())


def test_log_compacts_small_files_only_in_updated_partitions(spark, folder):
    log = DatePartitionedLog(folder, EVENTS_SCHEMA, ["id"], "day", compact_after=2)
    rows = [(0, TUESDAY)]
    log.add(create_df(spark, EVENTS_SCHEMA, rows))
    tuesday_files = log.read().inputFiles()
    for event_id in range(1, 5):
        rows += [(event_id, MONDAY), (-event_id, None)]
        log.add(create_df(spark, EVENTS_SCHEMA, rows[1:]))
    assert (
        to_multiset(log.read())
        == to_multiset(spark.read.parquet(folder.path))
        == to_multiset(rows)
    )
    assert [len(log.read({day}).inputFiles()) for day in (MONDAY, None)] == [2, 2]
    assert log.read({TUESDAY}).inputFiles() == tuesday_files


@pytest.mark.parametrize("moves_made", [0, 1, 2])
def test_log_preserves_rows_after_interrupted_compaction(spark, folder, moves_made):
    log = DatePartitionedLog(folder, EVENTS_SCHEMA, ["id"], "day", compact_after=1)
    rows = [(event_id, MONDAY) for event_id in range(3)]
    for row in rows[:2]:
        log.append(create_df(spark, EVENTS_SCHEMA, [row]))
    with stopping_after(moves_made):
        log.compact()
    log.append(create_df(spark, EVENTS_SCHEMA, rows[2:]))
    assert to_multiset(log.read()) == to_multiset(rows)
    assert (
        to_multiset(log.compact()) == to_multiset(rows)
        and len(log.read().inputFiles()) == 1
    )


def test_log_ignores_temporary_files_from_crashed_write(spark, folder, tmp_path):
    stale_task_dir = (
        tmp_path / "_temporary" / "0" / "task_1_0000_m_000000" / "day=2024-07-01"
    )
    stale_task_dir.mkdir(parents=True)
    pq.write_table(
        create_arrow_table("id int", [(1,)]), stale_task_dir / "part-crashed.parquet"
    )
    log = DatePartitionedLog(folder, EVENTS_SCHEMA, ["id"], "day")
    log.add(create_df(spark, EVENTS_SCHEMA, [(1, MONDAY)]))
    assert to_multiset(log.read()) == to_multiset([(1, MONDAY)])


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    files = materialize_to_parquet(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_release_deletes_only_scratch_tables(spark, folder):
    scratch_df = materialize_to_parquet(spark.range(3))
    output_df = write_table(spark.range(3), folder, "output")
    files = [Location(spark, df.inputFiles()[0]) for df in (scratch_df, output_df)]
    release(scratch_df)
    with pytest.raises(KeyError):
        release(output_df)
    assert [file.exists() for file in files] == [False, True]


def test_stashed_result_cleans_up_intermediate_tables_on_success_and_failure(spark):
    def duplicate_rows(df):
        release(materialize_to_parquet(df))
        return materialize_to_parquet(materialize_to_parquet(df).union(df))

    def run_step(df, should_fail):
        duplicated_df = stashed_result(duplicate_rows, df)
        return duplicated_df.filter(
            assert_true(col("id") >= int(should_fail), "bad row").isNull()
        )

    input_df = materialize_to_parquet(spark.range(2))
    scratch_dir = Location(spark, spark.sparkContext.getCheckpointDir())
    existing_names = set(scratch_dir.names("work-*"))
    with pytest.raises(Exception, match="bad row"):
        stashed_result(run_step, input_df, True)
    assert set(scratch_dir.finished_names("work-*")) <= existing_names
    result_df = stashed_result(run_step, input_df, False)
    assert len(set(scratch_dir.finished_names("work-*")) - existing_names) == 1
    assert to_multiset(result_df) == to_multiset(input_df.union(input_df))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(CampaignError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize("can_join", [True, False])
@pytest.mark.parametrize("row_count", [0, 1, 500])
def test_put_file_merges_part_files_in_order(
    spark, folder, tmp_path, like_a_cluster, monkeypatch, row_count, can_join
):
    if not can_join:
        monkeypatch.setattr(
            "bintally.workspace.locations._CAN_JOIN_FILES", "no.such.capability"
        )
    lines_df = spark.range(row_count).orderBy(desc("id")).selectExpr("concat('棚', id)")
    folder.put_file("list.txt", lines_df.write.format("text"))
    expected = "".join(f"棚{row_id}\n" for row_id in reversed(range(row_count)))
    assert (tmp_path / "list.txt").read_text(encoding="utf-8") == expected
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["list.txt"]


def test_part_files_are_sorted_numerically(folder, tmp_path):
    part_numbers = [
        (task_id, file_index)
        for task_id in (99_999, 100_000)
        for file_index in (998, 999, 1000)
    ]
    file_names = [
        f"part-{task_id}-job-c{file_index}.txt" for task_id, file_index in part_numbers
    ]
    for name in file_names:
        (tmp_path / name).touch()
    assert [part.path for part in folder.parts()] == [
        str(tmp_path / name) for name in file_names
    ]
