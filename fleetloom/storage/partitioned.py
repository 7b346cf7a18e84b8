"""A plain Hive-partitioned Parquet directory that any reader or catalog can use.

A crash-safe change is first staged in full under ``_changes``, which readers ignore, and committed with a marker in
``_changes/decided``. Tasks then move its files into place, and the next writer completes any interrupted moves. New
files are added to a partition before the old ones are moved out, so no row is ever missing; the old files are archived
under ``_changes``. Files are moved individually, so this also works on object stores, which rename by copying.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    element_at,
    lit,
    regexp_replace,
    split,
    substring_index,
)
from pyspark.sql.types import IntegralType, StringType, StructType

from fleetloom.functions.text import empty_to_null
from fleetloom.session import get_shuffle_partitions
from fleetloom.sources.parquet import empty_dataframe, read_merged
from fleetloom.storage.files import Folder
from fleetloom.storage.moves import list_files, move_files
from fleetloom.storage.task_size import bounded_sorts
from fleetloom.storage.workspace import unique_name

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partition = tuple[str | int | None, ...]
RowsByRole = Mapping[str, DataFrame | None]

_FILES, _REPLACED, _DECIDED, _DONE = (
    f"_changes/{name}" for name in ("files", "replaced", "decided", "done")
)
# File names are prefixed with their role. "kept" and "compacted" files contain only rewritten, existing rows.
_NEW = "new"
_KEPT = "kept"
_COMPACTED = "compacted"


def list_file_history(spark: SparkSession, path: str) -> DataFrame:
    """List a folder's current and ``replaced`` files, identified by their original ``uri`` and ``modified`` time.

    ``location`` is the file's current path, under ``root``. ``carries_on`` flags files that contain no new rows.
    """
    folder = Folder(spark, path)
    _require_no_pending_changes(folder)
    files = list_files(spark, folder).withColumn("root", lit(folder.uri))
    if rewrite_ids := set(folder.names(_REPLACED)) & set(folder.names(_DONE)):
        files = files.union(_list_replaced_files(spark, folder, *rewrite_ids))
    return files.select(
        "uri",
        "modified",
        "root",
        _path(col("root")).alias("location"),
        (col("root") != folder.uri).alias("replaced"),
        col("name")
        .rlike(rf"^({_KEPT}|{_COMPACTED})_\w*[0-9a-f]{{16}}-")
        .alias("carries_on"),
    )


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """List the directories that hold replaced files and the output of failed write attempts.

    They are safe to expire between writes, once every incremental reader of the folder has run.
    """
    folder = Folder(spark, path)
    _require_no_pending_changes(folder)
    return [folder.locate(f"{_FILES}/{name}") for name in folder.names(_FILES)]


class PartitionedFolder:
    """A partitioned Parquet dataset at ``path``. Concurrent writers are not supported.

    ``schema`` declares the columns that every read returns, including the string or integer ``partition_columns``.
    Individual files may have extra or missing columns. An empty partition value is stored as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_columns: Sequence[str],
    ) -> None:
        if not all(
            isinstance(schema[name].dataType, (StringType, IntegralType))
            for name in partition_columns
        ):
            raise ValueError("partition columns must be strings or integers")
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_columns = list(partition_columns)
        self._folder = Folder(spark, path)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the given partitions (all by default), merging the declared schema with the schemas of their files."""
        locations = self._locations(partitions)
        if not locations:
            return empty_dataframe(self.spark, self.schema)
        declared_names = {name.lower() for name in self.schema.names}
        merged_schema = read_merged(self.spark, *locations, if_empty=self.schema).schema
        extra_fields = [
            column
            for column in merged_schema
            if column.name.lower() not in declared_names
        ]
        return self._scan(locations, StructType([*self.schema, *extra_fields]))

    def read_declared(self) -> DataFrame:
        """Read all rows with the declared schema only, which avoids inspecting every file to merge schemas."""
        locations = self._locations(None)
        return (
            self._scan(locations, self.schema)
            if locations
            else empty_dataframe(self.spark, self.schema)
        )

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Collect the distinct partition values of ``rows``: one small tuple per partition, regardless of row count."""
        return [
            tuple(row)
            for row in rows.select(*self.partition_columns).distinct().collect()
        ]

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` without a shuffle, writing one file per task and partition. Not idempotent."""
        self.recover()
        # Each task sorts its rows by partition before it writes them.
        with bounded_sorts(self.spark):
            self._write(rows, self._folder.uri)

    def append_once(self, rows: DataFrame, change_id: str) -> None:
        """Append ``rows`` exactly once, skipping the write if ``change_id`` has already been committed."""
        self.recover()
        if not self.has_change(change_id):
            self._commit(change_id, self._stage({_NEW: rows}))

    def has_change(self, change_id: str) -> bool:
        """Return whether the change is committed: already applied, or guaranteed to be after :meth:`recover`."""
        return self._folder.exists(f"{_DECIDED}/{change_id}")

    def replace_partitions(
        self,
        rows: DataFrame | None,
        partitions: Collection[Partition] = (),
        kept: DataFrame | None = None,
    ) -> None:
        """Overwrite partitions with the new ``rows`` and the existing rows in ``kept``. Replaces every partition that
        these rows belong to, plus the given ``partitions``, which may end up empty. Other partitions are untouched.
        """
        _require_no_pending_changes(self._folder)
        self._rewrite({_NEW: rows, _KEPT: kept}, partitions, self._files())

    def compact(self) -> None:
        """Compact partitions into fewer files and drop exact duplicate rows.

        Partitions with no new files since their last compaction are neither read nor written.
        """
        self.recover()
        files = self._files()
        if uncompacted := set(
            self._directories(
                files.filter(~col("name").startswith(_COMPACTED))
            ).values()
        ):
            self._rewrite(
                {_COMPACTED: self.read(uncompacted).distinct()}, uncompacted, files
            )

    def recover(self) -> None:
        """Finish applying any committed change whose file moves are incomplete."""
        for change_id in _list_pending_changes(self._folder):
            self._install(
                change_id,
                json.loads(self._folder.read_text(f"{_DECIDED}/{change_id}"))[
                    "attempt"
                ],
            )
            self._folder.write_text(f"{_DONE}/{change_id}", "")

    def _locations(self, partitions: Collection[Partition] | None) -> list[str]:
        _require_no_pending_changes(self._folder)
        if not self._folder.names():
            return []
        if partitions is None:
            return [self._folder.uri]
        requested = set(map(tuple, partitions))
        directories = self._directories(self._files())
        return [
            self._folder.locate(path)
            for path, partition in directories.items()
            if partition in requested
        ]

    def _scan(self, locations: list[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .option("basePath", self._folder.uri)
            .parquet(*locations)
        )

    def _files(self) -> DataFrame:
        self._folder.create()
        return list_files(self.spark, self._folder)

    def _directories(self, files: DataFrame) -> dict[str, Partition]:
        """Map the files' partition directories to their values. ``day=3`` and ``day=03`` can be the same partition."""
        partition_by_dir = {}
        for (directory,) in files.select("directory").distinct().collect():
            columns, _, values = zip(
                *(segment.partition("=") for segment in directory.split("/"))
            )
            if list(columns) == self.partition_columns:
                partition_by_dir[directory] = tuple(map(self._parse, columns, values))
        return partition_by_dir

    def _parse(self, column: str, text: str) -> str | int | None:
        if text == NULL_PARTITION:
            return None
        return (
            int(text)
            if isinstance(self.schema[column].dataType, IntegralType)
            else unquote(text)
        )

    def _write(self, rows: DataFrame, location: str) -> None:
        rows.write.parquet(
            location,
            mode="append",
            partitionBy=self.partition_columns,
            compression="snappy",
        )

    def _stage(self, rows_by_role: RowsByRole) -> str:
        attempt = unique_name("attempt")
        for role, rows in rows_by_role.items():
            if rows is not None:
                # Rebalance so that a small partition gets one file and a large one is split across multiple tasks.
                rebalanced_df = rows.hint("rebalance", *self.partition_columns)
                self._write(
                    rebalanced_df, self._folder.locate(f"{_FILES}/{attempt}/{role}")
                )
        return attempt

    def _staged_files(self, attempt: str) -> DataFrame:
        """List an attempt's remaining staged files with their partition ``directory``, ``source`` and ``target``."""
        role = substring_index("directory", "/", 1)
        directory = regexp_replace("directory", "^[^/]*/", "")
        return list_files(self.spark, self._folder, f"{_FILES}/{attempt}").select(
            directory.alias("directory"),
            _path(lit(f"{_FILES}/{attempt}")).alias("source"),
            concat(directory, lit("/"), role, lit(f"_{attempt}-"), "name").alias(
                "target"
            ),
        )

    def _rewrite(
        self,
        rows_by_role: RowsByRole,
        partitions_to_clear: Collection[Partition],
        files: DataFrame,
    ) -> None:
        change_id = unique_name("rewrite")
        attempt = self._stage(rows_by_role)
        targets = {
            *self._directories(self._staged_files(attempt)).values(),
            *map(tuple, partitions_to_clear),
        }
        replaced_dirs = [
            directory
            for directory, partition in self._directories(files).items()
            if partition in targets
        ]
        replaced_files = files.filter(col("directory").isin(replaced_dirs))
        replaced_files.hint("rebalance").write.parquet(
            self._folder.locate(f"{_REPLACED}/{change_id}")
        )
        self._commit(change_id, attempt)

    def _commit(self, change_id: str, attempt: str) -> None:
        self._folder.write_text(
            f"{_DECIDED}/{change_id}", json.dumps({"attempt": attempt})
        )
        self.recover()

    def _install(self, change_id: str, attempt: str) -> None:
        move_files(self._folder, self._staged_files(attempt), overwrite=False)
        if self._folder.exists(f"{_REPLACED}/{change_id}"):
            replaced_files = _list_replaced_files(self.spark, self._folder, change_id)
            moves = replaced_files.withColumns(
                {"source": _path(), "target": _path(lit(f"{_FILES}/{change_id}"))}
            )
            move_files(
                self._folder,
                moves.repartition(get_shuffle_partitions(self.spark), "source"),
                overwrite=True,
            )


def _path(*root: Column) -> Column:
    return concat_ws("/", *root, empty_to_null("directory"), empty_to_null("name"))


def _list_replaced_files(
    spark: SparkSession, folder: Folder, *changes: str
) -> DataFrame:
    """Read the manifests of the files that ``changes`` replace, adding the ``root`` each file is archived under."""
    reader = spark.read.schema(
        "uri string, modified bigint, directory string, name string"
    )
    change_id = element_at(split("_metadata.file_path", "/"), -2)
    root = concat(lit(f"{folder.locate(_FILES)}/"), change_id)
    return reader.parquet(
        *(folder.locate(f"{_REPLACED}/{name}") for name in changes)
    ).withColumn("root", root)


def _list_pending_changes(folder: Folder) -> set[str]:
    return set(folder.names(_DECIDED)) - set(folder.names(_DONE))


def _require_no_pending_changes(folder: Folder) -> None:
    if _list_pending_changes(folder):
        raise RuntimeError(
            f"a change to {folder.uri} is unfinished; rerun its job or call recover()"
        )
