"""Tests for read consistency of tables and folders after completed and interrupted writes."""

import itertools
import shutil
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, raise_error
from pyspark.sql.types import StructType

from fleetloom.storage import partitioned
from fleetloom.storage import snapshot as snapshots
from fleetloom.storage.files import Folder
from fleetloom.storage.partitioned import PartitionedFolder
from fleetloom.storage.refresh import CatalogTable, WarehouseTable, full_refresh
from fleetloom.storage.snapshot import BatchId, SnapshotTable
from fleetloom.storage.workspace import materialized, get_workspace_root, unique_name
from tests.support import SimulatedCrash, to_multiset, list_data_files, table

ROW_SCHEMA = "key string, n int"
DAY_SCHEMA = "n int, day string"


@pytest.fixture
def snapshot(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path / "my table"))
    snapshot_table.replace(table(spark, ROW_SCHEMA, [("a", 1), (None, 2)]).coalesce(1))
    return snapshot_table


def make_day_partitioned_folder(spark, path, rows):
    folder = PartitionedFolder(
        spark, str(path), StructType.fromDDL(DAY_SCHEMA), ["day"]
    )
    folder.append(table(spark, DAY_SCHEMA, rows))
    return folder


def crash_after_moves(patch, max_moves, partial_move=False):
    """Crash after ``max_moves`` moves. ``partial_move`` first copies the next file, like an interrupted object store rename."""
    move_counter = itertools.count()
    original_move = Folder.move
    original_move_files = partitioned.move_files

    def crash_if_limit_reached(folder, source, target):
        if next(move_counter) < max_moves:
            return
        if partial_move:
            source, target = (
                Path(folder.locate(name).removeprefix("file:"))
                for name in (source, target)
            )
            target.parent.mkdir(parents=True, exist_ok=True)
            shutil.copy(source, target)
        raise SimulatedCrash

    def patched_move(folder, source, target):
        crash_if_limit_reached(folder, source, target)
        original_move(folder, source, target)

    def patched_move_files(folder, moves, overwrite):
        for paths in moves.select("source", "target").collect():
            crash_if_limit_reached(folder, *paths)
            original_move_files(
                folder,
                table(moves.sparkSession, "source string, target string", [paths]),
                overwrite,
            )

    patch.setattr(Folder, "move", patched_move)
    patch.setattr(partitioned, "move_files", patched_move_files)


def test_replace_accepts_rows_derived_from_same_table(snapshot):
    original_df = snapshot.read()
    snapshot.replace(original_df.withColumn("n", col("n") * 10))
    assert to_multiset(snapshot.read()) == to_multiset([("a", 10), (None, 20)])
    assert (
        to_multiset(original_df)
        == to_multiset(snapshot.read(version=1))
        == to_multiset([("a", 1), (None, 2)])
    )


def test_failed_write_preserves_previous_version(snapshot):
    with pytest.raises(Exception, match="made to fail"):
        snapshot.replace(
            snapshot.read().withColumn("n", raise_error("made to fail").cast("int"))
        )
    assert to_multiset(snapshot.read()) == to_multiset([("a", 1), (None, 2)])


def test_reading_uninitialized_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, str(tmp_path)).read()


def test_replace_rejects_existing_plain_parquet_folder(spark, tmp_path):
    df = table(spark, ROW_SCHEMA, [("a", 1)])
    df.write.parquet(str(tmp_path), mode="append")
    with pytest.raises(FileExistsError, match="adopt"):
        SnapshotTable(spark, str(tmp_path)).replace(df)


def test_append_rejects_schema_mismatch(spark, snapshot):
    with pytest.raises(ValueError, match="columns"):
        snapshot.append(table(spark, "key string, n string", [("b", "3")]))


def test_update_rewrites_only_files_with_matching_keys(spark, snapshot):
    first_file = set(snapshot.read().inputFiles())
    snapshot.append(table(spark, ROW_SCHEMA, [("b", 3)]).coalesce(1))
    second_file = set(snapshot.read().inputFiles()) - first_file

    changes = table(spark, ROW_SCHEMA, [(None, 7), ("c", 4)])
    snapshot.update(
        changes,
        ["key"],
        lambda existing: existing.union(changes)
        .groupBy("key")
        .agg(F.max("n").alias("n")),
    )
    assert to_multiset(snapshot.read()) == to_multiset(
        [("a", 1), (None, 7), ("b", 3), ("c", 4)]
    )
    assert (first_file | second_file) & set(snapshot.read().inputFiles()) == second_file


def test_upserts_read_correctly_as_patches_accumulate_merge_and_compact(
    spark, snapshot, monkeypatch
):
    monkeypatch.setattr(snapshots, "MAX_PATCHES", 2)
    snapshot.replace(spark.range(20_000).selectExpr("string(id) AS key", "0 AS n"))
    base_files = set(snapshot.read().inputFiles())
    expected = Counter()
    total = expr("int(sum(n)) AS n")

    def upsert_and_verify(*keys):
        expected.update(keys)
        with materialized(
            table(spark, ROW_SCHEMA, [(key, 1) for key in keys]).coalesce(1), "changes"
        ) as changes:
            snapshot.upsert(
                changes,
                ["key"],
                lambda existing: existing.union(changes).groupBy("key").agg(total),
            )
        assert to_multiset(snapshot.read().filter("n > 0")) == to_multiset(
            expected.items()
        )
        return set(snapshot.read().inputFiles())

    for keys in (["1", None], ["1", "2"], [None, "new"], ["2"]):
        files = upsert_and_verify(*keys)
        assert (
            base_files < files
            and len({Path(file).parent for file in files - base_files}) <= 2
        )
    assert not {Path(file).parent.name for file in files} & {
        Path(folder).name for folder in snapshot.unused_folders(1)
    }
    assert not base_files & upsert_and_verify(*map(str, range(15_000)))
    assert snapshot.read().count() == 20_002


def test_copied_table_reads_its_own_files(spark, snapshot, tmp_path):
    changes = table(spark, ROW_SCHEMA, [("b", 3)]).coalesce(1)
    snapshot.append(changes)
    snapshot.update(changes, ["key"], lambda existing: changes)
    copied_df = SnapshotTable(
        spark, str(shutil.copytree(snapshot.path, tmp_path / "copy"))
    ).read()
    assert to_multiset(copied_df) == to_multiset(snapshot.read())
    assert all(f"{tmp_path}/copy/" in file for file in copied_df.inputFiles())


def test_second_concurrent_commit_fails(spark, snapshot):
    def merge_with_concurrent_write(existing):
        SnapshotTable(spark, snapshot.path).replace(
            table(spark, ROW_SCHEMA, [("other", 9)])
        )
        return existing

    with pytest.raises(FileExistsError):
        snapshot.update(snapshot.read(), ["key"], merge_with_concurrent_write)
    assert to_multiset(snapshot.read()) == to_multiset([("other", 9)])


def test_committed_batch_ids_are_tracked_per_stream_across_writes(snapshot):
    snapshot.append(snapshot.read(), BatchId("one", 4))
    snapshot.replace(snapshot.read())
    batch_ids = [
        BatchId("one", 3),
        BatchId("one", 4),
        BatchId("one", 5),
        BatchId("two", 0),
    ]
    assert list(map(snapshot.holds, batch_ids)) == [True, True, False, False]


def test_full_refresh_skips_empty_source(spark, snapshot):
    assert full_refresh(snapshot, table(spark, ROW_SCHEMA, [])).status == "skipped"
    assert snapshot.versions() == [1]
    assert full_refresh(snapshot, table(spark, ROW_SCHEMA, [("z", 0)])).status == "done"
    assert to_multiset(snapshot.read()) == to_multiset([("z", 0)])


def test_unused_folders_excludes_folders_referenced_by_retained_versions(
    spark, snapshot
):
    snapshot.append(table(spark, ROW_SCHEMA, [("b", 3)]).coalesce(1))
    changes = table(spark, ROW_SCHEMA, [("b", 4)])
    snapshot.update(changes, ["key"], lambda existing: changes)
    assert snapshot.unused_folders(keep=2) == []
    assert [Path(folder).name[:3] for folder in snapshot.unused_folders(keep=1)] == [
        "v2_"
    ]


def test_catalog_table_is_created_then_overwritten_by_column_name(spark):
    target = CatalogTable(unique_name("pairs"))
    target.replace(table(spark, ROW_SCHEMA, [("a", 1)]))
    target.replace(table(spark, "n int, key string", [(2, "b")]))
    assert to_multiset(spark.table(target.name)) == to_multiset([("b", 2)])


def test_warehouse_table_truncates_on_overwrite_and_keeps_secrets_out_of_logs():
    # The JDBC URL and password are dummy test values.
    target = WarehouseTable(
        "jdbc:example://host/db", "staging.vehicles", {"password": "made-up"}
    )
    mock_df = Mock()
    target.replace(mock_df)
    mock_df.write.save.assert_called_once_with(
        format="jdbc",
        mode="overwrite",
        url=target.url,
        dbtable="staging.vehicles",
        truncate="true",
        password="made-up",
    )
    assert "made-up" not in str(target) and "host" not in str(target)


def test_partition_values_round_trip(spark, tmp_path):
    folder = make_day_partitioned_folder(
        spark, tmp_path, [(1, "03"), (2, None), (3, ""), (4, "a/b%=[c]")]
    )
    assert to_multiset(folder.read()) == to_multiset(
        [(1, "03"), (2, None), (3, None), (4, "a/b%=[c]")]
    )
    assert to_multiset(
        folder.read([(None,), ("a/b%=[c]",), ("absent",)])
    ) == to_multiset([(2, None), (3, None), (4, "a/b%=[c]")])


def test_replace_partitions_overwrites_only_listed_and_written_partitions_without_deleting_files(
    spark, tmp_path
):
    folder = make_day_partitioned_folder(
        spark, tmp_path, [(1, "01"), (2, "02"), (3, "03")]
    )
    files_before = list_data_files(tmp_path)
    folder.replace_partitions(
        table(spark, DAY_SCHEMA, [(10, "01"), (40, "04")]), [("02",)]
    )
    assert to_multiset(folder.read()) == to_multiset(
        [(10, "01"), (3, "03"), (40, "04")]
    )
    assert [
        Path(file).parent.name for file in files_before & list_data_files(tmp_path)
    ] == ["day=03"]
    assert {Path(file).name for file in files_before} <= {
        file.name for file in tmp_path.rglob("*.parquet")
    }


def test_data_files_are_moved_on_executors_and_replaced_files_are_listed_as_unused(
    spark, tmp_path, monkeypatch
):
    folder = make_day_partitioned_folder(spark, tmp_path, [(1, "01"), (2, "02")])
    moved_on_driver = []
    original_move = Folder.move
    files_before = {Path(file).name for file in list_data_files(tmp_path)}
    monkeypatch.setattr(
        Folder,
        "move",
        lambda self, *paths: (
            moved_on_driver.extend(paths),
            original_move(self, *paths),
        ),
    )
    folder.compact()
    assert moved_on_driver and not any(
        path.endswith(".parquet") for path in moved_on_driver
    )
    unused_paths = (
        Path(path.removeprefix("file:"))
        for path in partitioned.unused_folders(spark, folder.path)
    )
    assert {
        file.name for path in unused_paths for file in path.rglob("*.parquet")
    } == files_before


def test_zero_padded_folder_maps_to_same_integer_partition(spark, tmp_path):
    make_day_partitioned_folder(spark, tmp_path, [(1, "03"), (1, "3")])
    folder = PartitionedFolder(
        spark, str(tmp_path), StructType.fromDDL("n int, day int"), ["day"]
    )
    folder.compact()
    assert to_multiset(folder.read()) == to_multiset([(1, 3)])


def test_compaction_writes_one_file_per_small_partition_and_keeps_undeclared_columns(
    spark, tmp_path
):
    folder = make_day_partitioned_folder(
        spark, tmp_path, [(1, "01"), (1, "01"), (2, "02")]
    )
    folder.append(
        table(
            spark, f"{DAY_SCHEMA}, remark string", [(1, "01", None), (2, "02", "new")]
        )
    )
    folder.compact()
    assert to_multiset(folder.read().select("n", "day", "remark")) == to_multiset(
        [(1, "01", None), (2, "02", None), (2, "02", "new")]
    )
    assert len(list_data_files(tmp_path)) == 2


def test_compaction_rewrites_only_partitions_with_new_files(spark, tmp_path):
    folder = make_day_partitioned_folder(spark, tmp_path, [(1, "01"), (2, "02")])
    folder.compact()
    compacted_files = list_data_files(tmp_path)
    folder.append(table(spark, DAY_SCHEMA, [(2, "02")]))
    folder.compact()
    assert to_multiset(folder.read()) == to_multiset([(1, "01"), (2, "02")])
    assert [
        Path(file).parent.name for file in compacted_files & list_data_files(tmp_path)
    ] == ["day=01"]


@pytest.mark.parametrize("halfway", [False, True])
@pytest.mark.parametrize("moves", range(6))
def test_replace_partitions_is_all_or_nothing_after_crash_recovery(
    spark, tmp_path, monkeypatch, moves, halfway
):
    original_rows = [(1, "01"), (2, "02"), (3, "03")]
    folder = make_day_partitioned_folder(spark, tmp_path, original_rows)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_after_moves(patch, moves, halfway)
        folder.replace_partitions(
            table(spark, DAY_SCHEMA, [(10, "01"), (40, "04")]), [("02",)]
        )
    assert list_data_files(tmp_path / "day=01")
    if moves and not halfway:
        with pytest.raises(RuntimeError, match="unfinished"):
            folder.read()
    folder.recover()
    assert to_multiset(folder.read()) == to_multiset(
        [(10, "01"), (3, "03"), (40, "04")] if moves or halfway else original_rows
    )


@pytest.mark.parametrize("halfway", [False, True])
@pytest.mark.parametrize("moves", range(4))
def test_append_once_is_idempotent_when_retried_after_crash(
    spark, tmp_path, monkeypatch, moves, halfway
):
    folder = make_day_partitioned_folder(spark, tmp_path, [(1, "01")])
    df = table(spark, DAY_SCHEMA, [(2, "01"), (3, "02")])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_after_moves(patch, moves, halfway)
        folder.append_once(df, "run")
    folder.append_once(df, "run")
    assert to_multiset(folder.read()) == to_multiset([(1, "01"), (2, "01"), (3, "02")])


def test_materialized_deletes_temporary_files_on_exit(spark):
    with materialized(table(spark, ROW_SCHEMA, [("a", 1)]), "scratch") as df:
        folder = Path(df.inputFiles()[0].removeprefix("file:")).parent
        assert folder.is_dir() and to_multiset(df) == to_multiset([("a", 1)])
    assert not folder.exists() and folder.parent.is_dir()


def make_stub_session(master, checkpoint_dir):
    context = Mock(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_workspace_root_uses_configured_checkpoint_dir():
    assert (
        get_workspace_root(make_stub_session("yarn", "hdfs://shared/checkpoints"))
        == "hdfs://shared/checkpoints"
    )


def test_workspace_root_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_workspace_root(make_stub_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_workspace_root(make_stub_session("yarn", None))
