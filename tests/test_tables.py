"""Tests for table consistency when a job is interrupted, rerun or given the wrong path."""

import itertools
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.samples import data_files, collect_sorted
from tillmere.columns import build_schema
from tillmere.session import settings
from tillmere.sources import catalog, scratch
from tillmere.sources.exports import read_export, write_export
from tillmere.sources.journal import Journal
from tillmere.sources.layouts import DateColumnLayout
from tillmere.sources.tables import Table

SCHEMA = build_schema(number="long", day="date")
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
INITIAL_ROWS = [(1, MONDAY), (2, TUESDAY), (3, None)]


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = Table(
        spark, str(tmp_path / "by day"), SCHEMA, DateColumnLayout("day")
    ).recover()
    partitioned_table.append(spark.createDataFrame(INITIAL_ROWS, SCHEMA))
    return partitioned_table


def test_writes_with_same_change_id_are_idempotent(spark, table):
    for _ in range(2):
        assert table.append(spark.createDataFrame([(4, None)], SCHEMA), "load-1") == {
            None
        }
        table.rewrite(
            table.read([MONDAY]).withColumn("number", F.col("number") + 10),
            [MONDAY],
            "raise-1",
        )
    assert collect_sorted(table.read()) == [
        (2, TUESDAY),
        (3, None),
        (4, None),
        (11, MONDAY),
    ]


def test_replace_overwrites_or_clears_only_target_partitions(spark, table):
    tuesday_files = {path for path in data_files(table.path) if str(TUESDAY) in path}
    assert table.replace(
        spark.createDataFrame([(5, MONDAY)], SCHEMA), [MONDAY, None]
    ) == {MONDAY}
    assert collect_sorted(table.read()) == [(2, TUESDAY), (5, MONDAY)]
    assert tuesday_files < data_files(table.path)


def test_rewrite_rejects_rows_outside_target_partitions(table):
    with pytest.raises(Exception, match="outside the days"):
        table.rewrite(table.read([MONDAY]).withColumn("day", F.lit(TUESDAY)), [MONDAY])
    assert collect_sorted(table.recover().read()) == INITIAL_ROWS
    assert list(table.newest_days()) == [TUESDAY, MONDAY, None]


def test_read_prunes_unrequested_partitions(table):
    assert [
        Path(path).parent.name for path in table.read([TUESDAY, date.min]).inputFiles()
    ] == [f"day={TUESDAY}"]


def test_recover_rolls_back_interrupted_append(spark, table, stop_at):
    df = spark.createDataFrame([(4, MONDAY), (5, date(2024, 3, 6))], SCHEMA)
    with stop_at(Journal, "record"):
        table.append(df, "load-1")
    assert table.read().count() == 5
    with stop_at(Table, "_overwrite"):
        table.recover()
    assert collect_sorted(table.recover().read()) == INITIAL_ROWS
    table.append(df, "load-1")
    assert table.recover().read().count() == 5


def test_recover_completes_interrupted_rewrite_despite_lost_partition(table, stop_at):
    with stop_at(Table, "_overwrite"):
        table.rewrite(
            table.read().withColumn("number", -F.col("number")), change="negate"
        )
    # Simulate a crash mid-commit: Spark deletes the old partition before moving the new one into place.
    for file in Path(table.partitions()[MONDAY]).iterdir():
        file.unlink()
    assert collect_sorted(table.recover().read()) == [
        (-3, None),
        (-2, TUESDAY),
        (-1, MONDAY),
    ]
    assert table.days_of("negate") == {MONDAY, TUESDAY, None}


def test_interrupted_initial_rewrite_is_applied_exactly_once(spark, tmp_path, stop_at):
    new_table = Table(spark, str(tmp_path / "new"), SCHEMA)

    def add_initial_rows():
        new_table.recover().rewrite(
            new_table.read().unionByName(spark.createDataFrame(INITIAL_ROWS, SCHEMA)),
            change="first",
        )

    with stop_at(Journal, "record"):
        add_initial_rows()
    add_initial_rows()
    add_initial_rows()
    assert collect_sorted(new_table.read()) == INITIAL_ROWS


def test_failed_task_attempt_leaves_no_partial_output(spark, table):
    @F.udf("boolean")
    def fail_on_first_attempt(number):
        if number == 29_000 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")
        return True

    # An unpartitioned write needs no sort, so earlier rows are already written to a file when the task fails.
    unpartitioned_table = replace(table, path=f"{table.path} flat", layout=None)
    df = spark.range(0, 30_000, numPartitions=2).select(
        F.col("id").alias("number"), F.lit(MONDAY).alias("day")
    )
    unpartitioned_table.append(df.where(fail_on_first_attempt("number")))
    assert collect_sorted(unpartitioned_table.recover().read()) == collect_sorted(df)


def test_failed_query_leaves_unpartitioned_table_unchanged(spark, tmp_path):
    unpartitioned_table = Table(spark, str(tmp_path / "flat"), SCHEMA)
    df = spark.createDataFrame(INITIAL_ROWS, SCHEMA)
    unpartitioned_table.replace(df)
    with pytest.raises(Exception, match="broken on purpose"):
        unpartitioned_table.replace(
            df.where(F.raise_error(F.lit("broken on purpose")).isNull())
        )
    assert collect_sorted(unpartitioned_table.recover().read()) == INITIAL_ROWS


def test_large_partition_is_written_by_multiple_tasks(spark, table):
    df = spark.range(0, 60_000, numPartitions=6).select(
        F.xxhash64("id").alias("number"), F.lit(MONDAY).alias("day")
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        table.replace(df, [MONDAY])
    assert len(table.read([MONDAY]).inputFiles()) > 2


def test_rewrite_coalesces_small_partition_into_one_file(spark, table):
    df = spark.range(0, 60, numPartitions=6).select(
        F.col("id").alias("number"), F.lit(MONDAY).alias("day")
    )
    table.rewrite(df, [MONDAY])
    assert len(table.read([MONDAY]).inputFiles()) == 1


def test_append_merges_new_columns_and_rejects_type_changes(spark, table):
    df = spark.createDataFrame([(4, MONDAY)], SCHEMA)
    table.append(df.withColumn("note", F.lit("new")))
    assert collect_sorted(table.read_merged([MONDAY]), "number", "note") == [
        (1, None),
        (4, "new"),
    ]
    with pytest.raises(ValueError, match="stores number as bigint, not as string"):
        table.append(df.withColumn("number", F.lit("four")))


def test_replace_rejects_path_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(ValueError, match="notes.txt"):
            Table(spark, str(path), SCHEMA).replace(
                spark.createDataFrame(INITIAL_ROWS, SCHEMA)
            )
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_catalog_picks_up_new_partitions_files_and_columns(spark, table):
    table_name = catalog.register(table, "trials", "by_day")
    assert collect_sorted(spark.table(table_name)) == INITIAL_ROWS
    df = spark.createDataFrame([(4, MONDAY), (5, date(2025, 1, 1))], SCHEMA).withColumn(
        "ref. no", F.lit("x")
    )
    changed_days = table.append(df)
    for _ in range(2):
        assert catalog.register(table, "trials", "by_day", changed_days) == table_name
        assert dict(collect_sorted(spark.table(table_name), "number", "`ref. no`")) == {
            1: None,
            2: None,
            3: None,
            4: "x",
            5: "x",
        }


def test_catalog_registers_only_changed_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path / "some days"), SCHEMA, DateColumnLayout("day"))
    table_name = catalog.register(
        table,
        "trials",
        "some",
        table.append(spark.createDataFrame(INITIAL_ROWS[:1], SCHEMA)),
    )
    table.append(
        spark.createDataFrame([*INITIAL_ROWS[1:], (4, date(2020, 1, 1))], SCHEMA)
    )
    catalog.register(table, "trials", "some", [MONDAY, TUESDAY, None, date(2021, 1, 1)])
    assert collect_sorted(spark.table(table_name)) == INITIAL_ROWS


def test_scratch_table_does_not_replace_permanent_table_in_catalog(spark, table):
    table_name = catalog.register(table, "trials", "lasting")
    scratch_table = Table(
        spark, scratch.new_scratch_path(spark, "trial"), SCHEMA
    ).recover()
    assert (
        catalog.register(scratch_table, "trials", "lasting")
        == "`trials`.`trial_lasting`"
    )
    assert collect_sorted(spark.table(table_name)) == INITIAL_ROWS


def test_refresh_failure_is_logged_and_raised(spark, caplog):
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        catalog.refresh(spark, "never_registered")
    assert "catalog refresh: failed" in caplog.text


def test_scratch_space_uses_configured_checkpoint_dir(spark, tmp_path):
    with (
        settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}),
        settings(spark, {"spark.checkpoint.dir": str(tmp_path)}),
        scratch.materialized(spark.range(3), "numbers") as df,
    ):
        assert df.count() == 3 and data_files(tmp_path)
    assert not data_files(tmp_path)


def test_materialize_with_cleanup_keeps_only_final_result(spark, tmp_path):
    def build_self_union():
        inner_df = scratch.materialize_with_cleanup(
            spark, lambda: scratch.materialize(spark.range(3), "step"), "inner"
        )
        return scratch.materialize(inner_df.union(inner_df), "step")

    with (
        settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}),
        settings(spark, {"spark.checkpoint.dir": str(tmp_path)}),
    ):
        with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
            scratch.materialize_with_cleanup(
                spark, lambda: build_self_union().select("missing"), "failed"
            )
        result_df = scratch.materialize_with_cleanup(spark, build_self_union, "outer")
    assert result_df.count() == 6
    assert [
        path.name.partition("-")[0]
        for path in (tmp_path / scratch.SCRATCH_FOLDER_NAME).iterdir()
    ] == ["outer"]


def test_export_round_trip_is_lossless(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        '"',
        '""',
        'a "b", c',
        "back\\slash\\",
        " padded\t",
        "two\nlines",
        "a\r\nb",
        "#1",
        "😀",
    ]
    df = spark.createDataFrame(
        list(itertools.product(values, repeat=2)), "one string, other string"
    )
    write_export(df, str(tmp_path / "export"))
    assert collect_sorted(
        read_export(spark, str(tmp_path / "export"), df.schema)
    ) == collect_sorted(df)
