"""A versioned Parquet table with atomic commits.

Overwriting a Parquet directory deletes its contents first, so a failure loses the data and a job can't overwrite the
table it reads. Here each change is written alongside the old data and committed by adding a numbered version file.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from fleetloom.operators.joins import join_null_safe
from fleetloom.sources.parquet import empty_dataframe
from fleetloom.storage.files import Folder
from fleetloom.storage.workspace import (
    new_workspace_path,
    get_scan_size_bytes,
    unique_name,
)

Transform = Callable[[DataFrame], DataFrame]
SnapshotMetadata = Mapping[str, Any]

# Patches are compacted into the base files above PATCH_SHARE of the base size, and into one patch at MAX_PATCHES.
PATCH_SHARE, MAX_PATCHES = 0.25, 32


class BatchId(NamedTuple):
    """Identifies a micro-batch. The table records the last committed batch per stream to detect retries."""

    stream: str
    number: int


@dataclass(frozen=True)
class _Version:
    """The manifest of one table version.

    ``locations`` are files or directories, relative to the table root unless adopted, so that the table can be moved.
    Each of the ``patches`` contains all rows for some values of ``keys`` and supersedes earlier rows with those values.
    """

    number: int = 0
    schema: dict | None = None
    locations: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    patches: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)

    def noting(
        self, batch: BatchId | None, notes: SnapshotMetadata | None = None
    ) -> "_Version":
        return replace(
            self,
            batches=self.batches | dict([batch] if batch else []),
            notes=self.notes | (notes or {}),
        )


class SnapshotTable:
    """A versioned table at ``path``. Earlier versions stay readable. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)
        self._last_seen = 0

    def __str__(self) -> str:
        return self.path

    def versions(self) -> list[int]:
        """Return the table's version numbers, oldest first."""
        return [
            int(name.removesuffix(".json")) for name in self._folder.names("versions")
        ]

    def latest_version(self) -> int:
        """Return the latest version number, or 0. Streams call this every batch, so versions are listed only once."""
        self._last_seen = self._last_seen or max(self.versions(), default=0)
        while self._folder.exists(_version_file_path(self._last_seen + 1)):
            self._last_seen += 1
        return self._last_seen

    def holds(self, batch: BatchId) -> bool:
        """Return whether ``batch`` has already been committed."""
        return self._version().batches.get(batch.stream, -1) >= batch.number

    def note(self, name: str) -> Any:
        """Return the metadata value last committed under ``name``, or None."""
        return self._version().notes.get(name)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the given version (the latest by default). Later commits don't affect the result."""
        manifest = self._version(version)
        if manifest.schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self._resolve(manifest)

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the latest version, or return an empty DataFrame with ``schema`` if there is none yet."""
        return (
            self.read()
            if self.latest_version()
            else empty_dataframe(self.spark, schema)
        )

    def adopt(self, location: str, schema: StructType | None = None) -> None:
        """Register existing, unpartitioned Parquet data as the table's content. It is never copied or modified."""
        schema = schema or self.spark.read.parquet(location).schema
        self._commit(
            replace(self._version(), patches=[]),
            schema,
            [Folder(self.spark, location).uri],
        )

    def replace(self, rows: DataFrame, apart: Column | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        Rows with different values for the ``apart`` condition are written to separate files.
        """
        self._write(self._version(), rows, [], apart)

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Append ``rows`` without modifying existing files."""
        base = self._unpatched()
        if (
            base.schema
            and StructType.fromJson(base.schema).simpleString()
            != rows.schema.simpleString()
        ):
            raise ValueError(
                f"the new rows don't have the columns of the table at {self.path}"
            )
        self._write(base.noting(batch), rows, base.locations)

    def update(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        merge: Transform,
        apart: Column | None = None,
    ) -> None:
        """:meth:`rewrite` the files that contain any key in ``changes``, using null-safe key comparison."""

        def find_affected(existing: DataFrame) -> DataFrame:
            return join_null_safe(
                existing.select(*keys, "_file"),
                changes.select(*keys).distinct(),
                keys,
                "left_semi",
            )

        self.rewrite(find_affected, merge, changes.schema, apart)

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        merge: Transform,
        batch: BatchId | None = None,
    ) -> None:
        """Merge-on-read :meth:`update` for frequent small ``changes``. Materialize them first so their size is known.

        ``merge`` receives the existing rows for at least the changed keys and must return one or more rows per key.
        Usually it receives only those keys, and its result is written as a patch that is applied at read time. The
        whole table is rewritten only when the patches exceed ``PATCH_SHARE`` of its size, so the amortized write cost
        is proportional to the size of the change.
        """
        base = self._version().noting(batch)
        if not base.schema:
            return self._write(
                base, merge(empty_dataframe(self.spark, changes.schema)), []
            )
        schema = StructType.fromJson(base.schema)
        table_bytes, patch_bytes = (
            get_scan_size_bytes(self._scan(paths, schema))
            for paths in (base.locations, base.patches)
        )
        if patch_bytes + get_scan_size_bytes(
            changes
        ) > PATCH_SHARE * table_bytes or base.keys not in ([], list(keys)):
            return self._write(base, merge(self._resolve(base)), [])

        keys_df, prior_patches = changes.select(*keys), base.patches
        if len(prior_patches) >= MAX_PATCHES:
            keys_df, prior_patches = (
                keys_df.union(self._scan(prior_patches, schema).select(*keys)),
                [],
            )
        merged_df = merge(
            self._resolve(
                base,
                lambda df: join_null_safe(df, keys_df.distinct(), keys, "left_semi"),
            )
        )
        patch = self._write_files(
            base, merged_df.select(*schema.names, lit(base.number).alias("_patch"))
        )
        self._commit(
            replace(base, patches=[*prior_patches, patch], keys=list(keys)),
            schema,
            base.locations,
        )

    def rewrite(
        self,
        find_affected: Transform,
        transform: Transform,
        default_schema: StructType,
        apart: Column | None = None,
        notes: SnapshotMetadata | None = None,
    ) -> None:
        """Rewrite only the files containing rows selected by ``find_affected``, which must keep the ``_file`` column.

        ``transform`` receives all rows of those files and returns their replacement. It may drop table columns but
        must not add any. If the table has no version yet, it receives an empty DataFrame with ``default_schema``.
        """
        base = self._unpatched()
        schema = StructType.fromJson(base.schema) if base.schema else default_schema
        existing = self._scan(base.locations, schema)
        files = {self._folder.relative(unquote(uri)) for uri in existing.inputFiles()}
        kept = set()
        if len(files) > 1:
            uris = (
                find_affected(existing.withColumn("_file", col("_metadata.file_path")))
                .select("_file")
                .distinct()
            )
            affected_files = {
                self._folder.relative(unquote(uri)) for (uri,) in uris.collect()
            }
            existing, kept = (
                self._scan(sorted(affected_files), schema),
                files - affected_files,
            )
        self._write(base.noting(None, notes), transform(existing), sorted(kept), apart)

    def unused_folders(self, keep: int) -> list[str]:
        """List data directories unreferenced by the latest ``keep`` versions. Safe to expire between writes."""
        if keep < 1:
            raise ValueError("the latest version must be kept")
        versions = map(self._version, self.versions()[-keep:])
        locations = {
            location
            for version in versions
            for location in (*version.locations, *version.patches)
        }
        referenced = {name for location in locations for name in location.split("/")}
        return [
            self._folder.locate(f"data/{name}")
            for name in self._folder.names("data")
            if name not in referenced
        ]

    def _scan(self, locations: list[str], schema: StructType) -> DataFrame:
        if not locations:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *map(self._folder.locate, locations), recursiveFileLookup=True
        )

    def _resolve(
        self, version: _Version, key_filter: Transform = lambda rows: rows
    ) -> DataFrame:
        """Read a version with its patches applied. ``key_filter`` can filter out keys before any shuffle."""
        schema = StructType.fromJson(version.schema)
        base_df = key_filter(self._scan(version.locations, schema))
        if not version.patches:
            return base_df
        patches_df = key_filter(
            self._scan(version.patches, StructType([*schema]).add("_patch", "integer"))
        )
        latest_patch_df = patches_df.groupBy(*version.keys).agg(
            F.max("_patch").alias("_patch")
        )
        patched_df = join_null_safe(
            patches_df, latest_patch_df, latest_patch_df.columns, "left_semi"
        ).drop("_patch")
        return join_null_safe(
            base_df, latest_patch_df, version.keys, "left_anti"
        ).union(patched_df)

    def _unpatched(self) -> _Version:
        if self._version().patches:
            self.replace(self.read())
        return self._version()

    def _version(self, number: int | None = None) -> _Version:
        number = self.latest_version() if number is None else number
        return (
            _Version(**json.loads(self._folder.read_text(_version_file_path(number))))
            if number
            else _Version()
        )

    def _write(
        self,
        base: _Version,
        rows: DataFrame,
        kept: list[str],
        apart: Column | None = None,
    ) -> None:
        self._commit(
            replace(base, patches=[], keys=[]),
            rows.schema,
            [*kept, self._write_files(base, rows, apart)],
        )

    def _write_files(
        self, base: _Version, rows: DataFrame, apart: Column | None = None
    ) -> str:
        if not base.number and set(self._folder.names()) - {"data", "versions"}:
            raise FileExistsError(
                f"{self.path} holds files but no table; to start from them, adopt them elsewhere"
            )
        location = "data/" + unique_name(f"v{base.number + 1}")
        writer = (
            rows.write
            if apart is None
            else rows.withColumn("kept_apart", apart).write.partitionBy("kept_apart")
        )
        writer.parquet(self._folder.locate(location), compression="snappy")
        return location

    def _commit(self, base: _Version, schema: StructType, locations: list[str]) -> None:
        """Commit the version after ``base``. Fails if a concurrent writer has already committed it."""
        version = replace(
            base, number=base.number + 1, schema=schema.jsonValue(), locations=locations
        )
        self._folder.write_text(
            _version_file_path(version.number), json.dumps(asdict(version))
        )


def create_workspace_table(spark: SparkSession, label: str) -> SnapshotTable:
    """Return an empty table at a new path in the shared workspace."""
    return SnapshotTable(spark, new_workspace_path(spark, label))


def write_and_read_back(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` as a new table in the shared workspace and read it back."""
    table = create_workspace_table(rows.sparkSession, label)
    table.replace(rows)
    return table.read()


def _version_file_path(number: int) -> str:
    return f"versions/{number:010d}.json"
