from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ratelake.warehouse.layouts import DatePartitioning
from ratelake.warehouse.staging import IncompleteWriteError
from ratelake.warehouse.table import Table
from ratelake.workspace import Folder, ScratchFolder, get_shared_root
from tests.support import day, make_df, collect_sorted_rows

SCHEMA = "id bigint, rate_date date, note string"
MARCH, APRIL, MAY = day(0), day(30), day(60)
STORED_ROWS = [(1, MARCH, "a"), (2, MARCH, "b"), (3, APRIL, "c")]


def open_table(spark, folder: Path, grain: str = "month") -> Table:
    return Table(
        spark,
        str(folder),
        SCHEMA,
        DatePartitioning(grain, "rate_date", grain),
        id_column="id",
    )


@pytest.fixture
def table(spark, tmp_path) -> Table:
    seeded_table = open_table(spark, tmp_path)
    seeded_table.append(make_df(spark, SCHEMA, STORED_ROWS))
    return seeded_table


def test_upsert_rewrites_only_affected_partitions(spark, table, tmp_path):
    april_files = set(tmp_path.glob("month=202404/*"))
    table.replace(make_df(spark, SCHEMA, [(2, MARCH, "new"), (4, MAY, None)]), ["id"])
    assert collect_sorted_rows(table.read()) == [
        (1, MARCH, "a"),
        (2, MARCH, "new"),
        (3, APRIL, "c"),
        (4, MAY, None),
    ]
    assert april_files and set(tmp_path.glob("month=202404/*")) == april_files
    assert not list(tmp_path.glob("_staging/*"))


def test_deletes_last_row_in_partition(spark, table):
    table.delete(make_df(spark, SCHEMA, STORED_ROWS[2:]), ["id"])
    assert collect_sorted_rows(table.read()) == STORED_ROWS[:2]


def test_read_dates_prunes_partitions(table):
    assert collect_sorted_rows(table.read_dates(APRIL, MAY)) == STORED_ROWS[2:]
    assert table.read_dates(MAY).isEmpty()


def test_write_failure_during_computation_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "note", F.expr("if(id = 2, raise_error('made-up fault'), note)")
    )
    with pytest.raises(Exception, match="made-up fault"):
        table.overwrite(failing_df)
    table.recover()
    assert collect_sorted_rows(table.read()) == STORED_ROWS


def test_next_write_completes_interrupted_publish(spark, table, tmp_path, monkeypatch):
    def delete_and_crash(stage):
        for path in tmp_path.glob("month=202403/*"):
            path.unlink()
        raise OSError("made-up crash")

    monkeypatch.setattr(table, "_publish", delete_and_crash)
    with pytest.raises(OSError, match="made-up crash"):
        table.replace(make_df(spark, SCHEMA, [(2, MARCH, "new")]), ["id"])

    reopened_table = open_table(spark, tmp_path)
    with pytest.raises(IncompleteWriteError):
        reopened_table.read_dates(MAY)
    reopened_table.replace(make_df(spark, SCHEMA, [(5, MARCH, "later")]), ["id"])
    reopened_table.recover()
    assert collect_sorted_rows(reopened_table.read()) == [
        (1, MARCH, "a"),
        (2, MARCH, "new"),
        (3, APRIL, "c"),
        (5, MARCH, "later"),
    ]
    assert not list(tmp_path.glob("_staging/*"))


def test_recovery_after_crash_between_moves_writes_rows_exactly_once(
    spark, table, monkeypatch
):
    original_move = Folder.move
    rows = [(2, MARCH, "new"), (4, APRIL, "added"), (5, MAY, "added")]

    def move_and_crash(*args):
        original_move(*args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Folder, "move", move_and_crash)
        table.overwrite_partitions({(202403,)}, make_df(spark, SCHEMA, rows))
    table.recover()
    assert collect_sorted_rows(table.read()) == sorted([*rows, STORED_ROWS[2]])


def test_rejects_mismatched_partitioning(spark, table, tmp_path):
    with pytest.raises(ValueError, match="not partitioned by"):
        open_table(spark, tmp_path, "year").replace(
            make_df(spark, SCHEMA, STORED_ROWS), ["id"]
        )


@pytest.mark.parametrize("stored_id", [-5, 10, 2**63 - 2**40])
def test_generated_ids_are_unique_and_above_existing_max(
    spark, table, tmp_path, stored_id
):
    table.append(make_df(spark, SCHEMA, [(stored_id, MARCH, "edge")]))
    null_id_df = make_df(
        spark, SCHEMA, [(None, day(n % 90), "new") for n in range(500)]
    )
    for writer in (open_table(spark, tmp_path), table, table):
        writer.append(null_id_df)
    assert collect_sorted_rows(
        table.read().selectExpr("count(*)", "count(DISTINCT id)")
    ) == [(1504, 1504)]
    assert collect_sorted_rows(table.read().filter("note != 'new'")) == sorted(
        [*STORED_ROWS, (stored_id, MARCH, "edge")]
    )
    assert table.read().filter(f"note = 'new' AND id <= {max(stored_id, 3)}").isEmpty()


def test_append_raises_when_ids_are_exhausted(spark, table):
    table.append(make_df(spark, SCHEMA, [(2**63 - 1, MARCH, "edge")]))
    with pytest.raises(Exception, match="ids of .* are used up"):
        table.append(make_df(spark, SCHEMA, [(None, MARCH, "new")]))
    assert table.read().count() == 4


def test_scratch_cleanup_removes_only_its_own_folder(spark, tmp_path):
    (tmp_path / "other").touch()
    with ScratchFolder(spark, str(tmp_path)) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_root(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared/"}, sparkContext=spark_context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
