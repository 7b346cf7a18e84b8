"""Access the tables of a dataset, a folder that stores each table as Parquet under ``NAME.parquet``."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetloom.sources.parquet import read_merged
from fleetloom.storage.snapshot import SnapshotTable
from fleetloom.storage.workspace import new_workspace_path


@dataclass(frozen=True)
class DatasetTable:
    """A table in a dataset. If ``schema`` is omitted, it is inferred from the files."""

    name: str
    schema: StructType | None = None

    def location(self, data_dir: str) -> str:
        return posixpath.join(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        if self.schema is None:
            return read_merged(spark, self.location(data_dir))
        return spark.read.schema(self.schema).parquet(self.location(data_dir))

    def as_target(
        self, spark: SparkSession, data_dir: str, path: str | None = None
    ) -> SnapshotTable:
        """Return a writable target table seeded with this table's rows. The dataset itself is never modified."""
        table = SnapshotTable(spark, path or new_workspace_path(spark, self.name))
        table.adopt(self.location(data_dir), self.schema)
        return table
