"""Tests for the warehouse, scratch tables, archive reader and settings."""

from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from scholarlake.plans.compaction import compact
from scholarlake.settings import Settings
from scholarlake.sources import scratch
from scholarlake.sources.archive import (
    DayNotArrivedError,
    DayRange,
    read_events,
    require_day,
)
from scholarlake.sources.tables import Field, Table
from scholarlake.sources.views import NameConflictError
from scholarlake.sources.warehouse import TableNotReadyError, Warehouse
from tests.comparison import row_multiset, sorted_rows
from tests.rows import day, event, create_dataframe, write_archive

FIELDS = (
    Field("key", "int", "The key.", required=True),
    Field("part", "string", "Its part."),
)
PLAIN_TABLE = Table("plain", "A table for the tests.", FIELDS)
PARTITIONED_TABLE = Table(
    "parted", "A partitioned one.", (*FIELDS, Field("value", "int", "A value.")), "part"
)
KEYED_TABLE = Table(
    "keyed", "One that takes upserts.", PARTITIONED_TABLE.fields, key=("key",)
)


def plain(spark, *keys):
    return create_dataframe(
        spark,
        [("x", key, "extra") for key in keys],
        "part string, key long, more string",
    )


def parted(spark, *rows):
    return create_dataframe(spark, list(rows), PARTITIONED_TABLE.schema)


def append_failing_task(df):
    """Union the DataFrame with a copy that raises an error when evaluated."""
    return df.union(df.withColumn("key", raise_error("lost").cast("int")))


def test_created_table_has_schema_but_is_empty_and_not_loaded(warehouse):
    assert not warehouse.exists(PLAIN_TABLE)
    assert [warehouse.create(PLAIN_TABLE), warehouse.create(PLAIN_TABLE)] == [
        True,
        False,
    ]
    assert warehouse.read(PLAIN_TABLE).dtypes == [("key", "int"), ("part", "string")]
    assert warehouse.read(PLAIN_TABLE).isEmpty()
    assert not warehouse.is_loaded(PLAIN_TABLE)


def test_empty_load_marks_table_as_loaded(spark, warehouse):
    assert warehouse.replace(PLAIN_TABLE, plain(spark)) == 0
    assert Warehouse(spark, warehouse.root).is_loaded(PLAIN_TABLE)


def test_replace_and_append_write_only_declared_columns(spark, warehouse):
    warehouse.replace(PLAIN_TABLE, plain(spark, 1))
    assert warehouse.replace(PLAIN_TABLE, plain(spark, 2, 2)) == 2
    assert warehouse.append(PLAIN_TABLE, plain(spark, 3)) == 1
    assert row_multiset(warehouse.read(PLAIN_TABLE)) == {(2, "x"): 2, (3, "x"): 1}


def test_failed_write_leaves_table_unchanged_and_writable(spark, warehouse):
    with pytest.raises(TableNotReadyError, match="has no table"):
        warehouse.read(PLAIN_TABLE)
    warehouse.replace(PLAIN_TABLE, plain(spark, 1))
    for write in (warehouse.replace, warehouse.append):
        with pytest.raises(Exception, match="lost"):
            write(PLAIN_TABLE, append_failing_task(plain(spark, 2)))
        assert sorted_rows(Warehouse(spark, warehouse.root).read(PLAIN_TABLE)) == [
            (1, "x")
        ]
    warehouse.replace(PLAIN_TABLE, plain(spark, 3))
    assert sorted_rows(warehouse.read(PLAIN_TABLE)) == [(3, "x")]


def test_run_deletes_only_own_folders_and_lists_unused_folders_of_earlier_runs(
    spark, warehouse
):
    warehouse.replace(PLAIN_TABLE, plain(spark, 0))
    (initial_path,) = warehouse.paths(PLAIN_TABLE)
    next_run = Warehouse(spark, warehouse.root)
    for key in (1, 2, 3):
        previous_df = next_run.read(PLAIN_TABLE)
        next_run.replace(PLAIN_TABLE, plain(spark, key))
        assert sorted_rows(previous_df) == [(key - 1, "x")]
    unused_folders = next_run.unused_folders(PLAIN_TABLE)
    assert len(unused_folders) == 2 and unused_folders[0] == warehouse.location(
        PLAIN_TABLE, initial_path
    )


def test_write_once_writes_only_to_missing_or_empty_table(spark, warehouse):
    input_dfs = [plain(spark), plain(spark, 1), plain(spark, 2)]
    assert [warehouse.write_once(PLAIN_TABLE, df) for df in input_dfs] == [
        True,
        True,
        False,
    ]
    assert sorted_rows(warehouse.read(PLAIN_TABLE)) == [(1, "x")]


def test_replace_partitions_preserves_other_partitions(spark, warehouse):
    warehouse.replace(
        PARTITIONED_TABLE, parted(spark, (1, "a", 0), (2, "b", 0), (3, "c", 0))
    )
    warehouse.replace_partitions(
        PARTITIONED_TABLE, parted(spark, (4, "a", 0)), ["a", "b", "never"]
    )
    assert sorted_rows(warehouse.read(PARTITIONED_TABLE)) == [(3, "c", 0), (4, "a", 0)]


def test_upsert_preserves_existing_files_and_is_idempotent_on_retry(spark, warehouse):
    warehouse.upsert(KEYED_TABLE, parted(spark, (1, "a", 0), (2, "a", 0), (2, "b", 0)))
    original_files = warehouse.files(KEYED_TABLE)
    updates_df = parted(spark, (2, "a", 9), (4, "c", 9))
    with pytest.raises(Exception, match="lost"):
        warehouse.upsert(KEYED_TABLE, append_failing_task(updates_df))
    assert warehouse.read(KEYED_TABLE).count() == 3
    for _ in range(2):
        warehouse.upsert(KEYED_TABLE, updates_df)
    assert sorted_rows(warehouse.sql("FROM {keyed}")) == [
        (1, "a", 0),
        (2, "a", 9),
        (4, "c", 9),
    ]
    assert original_files.items() < warehouse.files(KEYED_TABLE).items()


def test_upserts_are_compacted_at_threshold(spark, warehouse, monkeypatch):
    monkeypatch.setattr("scholarlake.sources.warehouse._UPSERTS_PER_FOLD", 3)
    for value in range(5):
        warehouse.upsert(KEYED_TABLE, parted(spark, (value % 3, "a", value)))
    assert len(warehouse.paths(KEYED_TABLE)) == 2
    assert sorted_rows(warehouse.read(KEYED_TABLE)) == [
        (0, "a", 3),
        (1, "a", 4),
        (2, "a", 2),
    ]


@pytest.mark.parametrize(
    "table", [PLAIN_TABLE, PARTITIONED_TABLE], ids=lambda table: table.name
)
def test_compaction_merges_only_small_files_and_keeps_every_row(
    spark, warehouse, table
):
    large_df = spark.range(0, 20_000, 1, 1).selectExpr(
        "hash(id) AS key", "'a' AS part", "0 AS value"
    )
    warehouse.append(table, large_df.union(parted(spark, (1, "a", 0))))
    for _ in range(2):
        warehouse.append(table, parted(spark, (1, "a", 0), (2, "b", 0)))
    file_sizes = warehouse.files(table)
    original_rows = row_multiset(warehouse.read(table))
    assert (
        compact(warehouse, table, target_bytes=100_000).merged_files
        == len(file_sizes) - 1
    )
    assert max(file_sizes, key=file_sizes.get) in warehouse.files(table)
    assert len(warehouse.files(table)) == (3 if table.partition_by else 2)
    assert compact(warehouse, table, target_bytes=100_000).merged_files == 0
    assert row_multiset(warehouse.read(table)) == original_rows
    warehouse.append(table, parted(spark, (3, "c", 0)))
    assert warehouse.read(table).count() == original_rows.total() + 1


def test_replace_does_not_overwrite_unmanaged_folder(spark, warehouse):
    unmanaged_file = Path(warehouse.location(PLAIN_TABLE), "notes.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        warehouse.replace(PLAIN_TABLE, plain(spark, 1))
    assert unmanaged_file.read_text() == "keep me"


def test_descriptions_propagate_to_parquet_metadata_and_catalog(spark, warehouse):
    for key in (1, 2):
        warehouse.replace(PLAIN_TABLE, plain(spark, key))
        warehouse.register(PLAIN_TABLE, "described")
        assert sorted_rows(spark.sql("SELECT key FROM described.plain")) == [(key,)]
    assert warehouse.describe(PLAIN_TABLE)["description"] == PLAIN_TABLE.description
    assert (
        spark.catalog.getTable("described.plain").description == PLAIN_TABLE.description
    )
    parquet_df = spark.read.parquet(
        warehouse.location(PLAIN_TABLE, *warehouse.paths(PLAIN_TABLE))
    )
    for df in (parquet_df, spark.table("described.plain")):
        assert df.schema["key"].metadata["comment"] == "The key."


def test_registered_table_returns_latest_rows_across_sessions(spark, warehouse):
    other_session = spark.newSession()
    warehouse.create(PARTITIONED_TABLE)
    warehouse.register(PARTITIONED_TABLE, "shared")
    assert other_session.table("shared.parted").isEmpty()
    warehouse.replace(PARTITIONED_TABLE, parted(spark, (1, "a", 0)))
    assert sorted_rows(other_session.table("shared.parted")) == [(1, "a", 0)]
    Warehouse(spark, warehouse.root).append(
        PARTITIONED_TABLE, parted(spark, (2, "b", 0))
    )
    assert sorted_rows(other_session.table("shared.parted")) == [
        (1, "a", 0),
        (2, "b", 0),
    ]


def test_register_rejects_name_owned_by_another_warehouse(spark, warehouse, tmp_path):
    other_warehouse = Warehouse(spark, str(tmp_path / "other"))
    other_warehouse.replace(PLAIN_TABLE, plain(spark, 2))
    warehouse.replace(PLAIN_TABLE, plain(spark, 1))
    warehouse.register(PLAIN_TABLE, "taken")
    with pytest.raises(NameConflictError):
        other_warehouse.register(PLAIN_TABLE, "taken")
    assert sorted_rows(spark.table("taken.plain")) == [(1, "x")]


def test_register_resolves_relative_warehouse_path(spark, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path))
    warehouse.replace(PLAIN_TABLE, plain(spark, 1))
    warehouse.register(PLAIN_TABLE, "relative")
    assert sorted_rows(spark.table("relative.plain")) == [(1, "x")]


def test_staging_uses_checkpoint_dir_and_cleans_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), scratch.staged(spark.range(3)) as staged_df:
        files = [Path(urlparse(uri).path) for uri in staged_df.inputFiles()]
        assert staged_df.count() == 3
        raise ZeroDivisionError
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert files and all(
        file.is_relative_to(checkpoint_dir) and not file.exists() for file in files
    )


def test_metric_is_collected_during_materialization(spark):
    assert scratch.materialize_with_metric(spark.range(5), F.sum("id"))[1] == 10
    assert scratch.materialize_with_metric(spark.range(0), F.sum("id"))[1] == 0


def test_checkpoint_dir_is_required_except_in_local_mode():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
    context.master = "local[2]"
    assert Path(
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
    ).is_dir()


def test_read_events_lists_only_requested_day_partitions(spark, tmp_path):
    events = [
        event("a/x", f"2023-03-0{day_of_month} 10:00") for day_of_month in (1, 2, 4, 5)
    ]
    archive = write_archive(tmp_path, events)
    events_df = read_events(
        spark, archive, DayRange(day("2023-03-02"), day("2023-03-04"))
    )
    partitions = {Path(uri).parent.name for uri in events_df.inputFiles()}
    assert partitions == {"archive_day=2023-03-02", "archive_day=2023-03-04"}
    assert [
        row.archive_day.day for row in events_df.orderBy("created_at").collect()
    ] == [2, 4]
    assert read_events(spark, archive, DayRange.single(day("2023-03-03"))).isEmpty()
    assert read_events(spark, archive).count() == 4


def test_require_day_passes_only_if_archive_has_rows_on_or_after_day(spark, tmp_path):
    archive = write_archive(
        tmp_path, [event("a/x", f"2023-03-0{day_of_month}") for day_of_month in (1, 3)]
    )
    (tmp_path / "archive_day=2023-03-04").mkdir()
    require_day(spark, archive, day("2023-03-02"))
    require_day(spark, archive, day("2023-03-03"))
    with pytest.raises(DayNotArrivedError):
        require_day(spark, archive, day("2023-03-04"))


def test_settings_are_read_from_session_conf(spark, set_conf):
    assert Settings.of(spark) == Settings()
    set_conf({"spark.scholarlake.codeHost": "https://forge.example"})
    set_conf({"spark.scholarlake.trackedSince": "2020-02-03"})
    assert Settings.of(spark) == Settings("https://forge.example/", day("2020-02-03"))
