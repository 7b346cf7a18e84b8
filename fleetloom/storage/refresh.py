"""Full refresh loads and the target tables that support them."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame

from fleetloom.functions.text import quote_name
from fleetloom.results import DONE, SKIPPED, JobResult

log = logging.getLogger(__name__)


class RefreshTarget(Protocol):
    """A table that can be fully overwritten, such as a ``SnapshotTable``, ``CatalogTable`` or ``WarehouseTable``."""

    def replace(self, df: DataFrame) -> None: ...


@dataclass(frozen=True)
class CatalogTable:
    """A table in the Spark catalog. It is created if missing; an existing table keeps its definition.

    Whether the overwrite is atomic depends on the table format. With plain Parquet it is not.
    """

    name: str

    def replace(self, df: DataFrame) -> None:
        spark = df.sparkSession
        if spark.catalog.tableExists(self.name):
            df.select(
                *map(quote_name, spark.table(self.name).columns)
            ).write.insertInto(self.name, overwrite=True)
        else:
            df.write.saveAsTable(self.name)


@dataclass(frozen=True)
class WarehouseTable:
    """A JDBC table, refreshed by truncate and load to preserve its definition and grants.

    The two steps are not a single transaction: after a failure the table is incomplete until the job is rerun.
    ``options`` are passed to Spark's JDBC writer, for example ``user``, ``password`` and ``numPartitions``.
    """

    url: str = field(repr=False)
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def replace(self, df: DataFrame) -> None:
        options = {
            **self.options,
            "url": self.url,
            "dbtable": self.table,
            "truncate": "true",
        }
        df.write.save(format="jdbc", mode="overwrite", **options)


def full_refresh(
    target: RefreshTarget, df: DataFrame, source: DataFrame | None = None
) -> JobResult:
    """Overwrite ``target`` with ``df``. Empty input is skipped so that a missed delivery cannot wipe the table.

    If given, ``source`` is checked for emptiness instead of ``df``. Pass the input that ``df`` was aggregated or
    deduplicated from, so the check stops at the first row instead of running that transformation.
    """
    if (df if source is None else source).isEmpty():
        log.info("the source is empty; %s stays as it is", target)
        return JobResult(SKIPPED, rows_read=0)
    target.replace(df)
    log.info("refreshed %s", target)
    return JobResult(DONE)
