"""The nightly load: all five jobs of both feeds, with a run log from which a stopped run resumes."""

import json
import logging
import posixpath
import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from fleetloom.dimension.load import merge_staging, read_versions
from fleetloom.functions.dates import to_naive_utc
from fleetloom.results import DONE, SKIPPED
from fleetloom.sources.catalog import build_table_name
from fleetloom.stations.ingest import ingest, ingest_new_files
from fleetloom.stations.publish import publish, register_landing
from fleetloom.stations.schema import PUBLISHED_SCHEMA, landing_folder
from fleetloom.storage.files import Folder, has_scheme
from fleetloom.storage.snapshot import SnapshotTable
from fleetloom.storage.task_size import packed_scans
from fleetloom.vehicles.schema import LANDING_SCHEMA, STAGING_SCHEMA
from fleetloom.vehicles.staging import load_new_files, load_staging

log = logging.getLogger(__name__)

LOG_SCHEMA = "job string, status string, rows_read bigint, target_rows bigint"


@dataclass(frozen=True)
class Layout:
    """Where an environment's data lies: below ``root`` and the environment's name, unless a location is absolute."""

    root: str
    station_drop: str = "inbound/station_mapping"
    station_landing: str = "landing/station_mapping"
    station_published: str = "warehouse/station_mapping"
    vehicle_landing: Sequence[str] = ("landing/vehicles",)
    vehicle_staging: str = "warehouse/vehicle_staging"
    vehicle_dimension: str = "warehouse/vehicle_dimension"
    run_log: str = "run_log"
    station_progress: str = "progress/stations"
    vehicle_progress: str = "progress/vehicles"

    def locate(self, environment: str, location: str) -> str:
        return (
            location
            if has_scheme(location)
            else posixpath.join(self.root, environment, location)
        )


class NightlyLoad:
    """The load of one environment and run time. Running the same one again repeats no job that has finished.

    An ``incremental`` load reads only the drop and landing files that no earlier incremental load has processed.
    """

    def __init__(
        self,
        spark: SparkSession,
        environment: str,
        run_time: datetime,
        layout: Layout,
        incremental: bool = False,
    ) -> None:
        if not re.fullmatch(r"\w+", environment or "", flags=re.ASCII):
            raise ValueError(
                "the environment must be a name of letters, digits and underscores"
            )
        if not isinstance(run_time, datetime):
            raise ValueError("a run time is required")
        if not layout.root:
            raise ValueError("a root folder is required")
        self._spark = spark
        self._environment = environment
        self._run_time = to_naive_utc(run_time)
        self._layout = layout
        self._incremental = incremental
        self._database = f"landing_{environment}"
        self._log = Folder(
            spark,
            posixpath.join(
                self._at(layout.run_log), f"{self._run_time:%Y%m%dT%H%M%S%f}"
            ),
        )

    def run(self) -> DataFrame:
        """Run the two feeds side by side and return the log. A failed job stops the rest of its own feed only."""
        feeds = (
            (self.station_ingest, self.station_landing_register, self.station_publish),
            (self.vehicle_stage_load, self.vehicle_dimension_merge),
        )
        # In an incremental load both feeds size the session's scans. Set here, neither undoes that for the other.
        scans = packed_scans(self._spark) if self._incremental else nullcontext()
        with scans, ThreadPoolExecutor(len(feeds)) as pool:
            runs = [
                pool.submit(
                    inheritable_thread_target(self._spark)(self._run_in_order), jobs
                )
                for jobs in feeds
            ]
        for run in runs:
            run.result()
        names = lit([job.__name__ for jobs in feeds for job in jobs])
        return self._spark.read.json(self._log.uri, schema=LOG_SCHEMA).orderBy(
            array_position(names, col("job"))
        )

    # Each job is logged under its method's name, and returns the rows in its source and, afterwards, in its target.

    def station_ingest(self) -> tuple[int, int]:
        drop = self._at(self._layout.station_drop)
        landing = self._at(self._layout.station_landing)
        if self._incremental:
            progress = self._at(self._layout.station_progress)
            result = ingest_new_files(
                self._spark, drop, landing, progress, self._run_time
            )
        else:
            result = ingest(self._spark, drop, landing, self._run_time)
        return (
            result.rows_read,
            landing_folder(self._spark, landing).read_declared().count(),
        )

    def station_landing_register(self) -> tuple[int, int]:
        table = register_landing(
            self._spark, self._at(self._layout.station_landing), database=self._database
        )
        return self._target_rows(self.station_ingest), self._spark.table(table).count()

    def station_publish(self) -> tuple[int, int]:
        landing = self._at(self._layout.station_landing)
        target = self._table(self._layout.station_published)
        source = build_table_name(landing, database=self._database)
        if not self._spark.catalog.tableExists(source):
            # A session without a metastore has forgotten what the stopped run registered.
            register_landing(self._spark, landing, database=self._database)
        publish(self._spark, source, target)
        return (
            self._target_rows(self.station_landing_register),
            target.read_or_empty(PUBLISHED_SCHEMA).count(),
        )

    def vehicle_stage_load(self) -> tuple[int, int]:
        sources = list(map(self._at, self._layout.vehicle_landing))
        target = self._table(self._layout.vehicle_staging)
        if self._incremental:
            rows_read = load_new_files(
                self._spark, sources, target, self._at(self._layout.vehicle_progress)
            ).rows_read
        else:
            load_staging(self._spark, sources, target)
            rows_read = (
                self._spark.read.schema(LANDING_SCHEMA)
                .parquet(*sources, recursiveFileLookup=True)
                .count()
            )
        return rows_read, target.read_or_empty(STAGING_SCHEMA).count()

    def vehicle_dimension_merge(self) -> tuple[int, int]:
        dimension = self._table(self._layout.vehicle_dimension)
        result = merge_staging(self._table(self._layout.vehicle_staging), dimension)
        return result.rows_read, read_versions(dimension).count()

    def _run_in_order(self, jobs: Sequence[Callable[[], tuple[int, int]]]) -> None:
        for job in jobs:
            name = job.__name__
            if self._log.exists(f"{name}.json"):
                log.info("%s has finished before", name)
                continue
            try:
                rows_read, target_rows = job()
            except Exception:
                log.exception("%s failed; the jobs that depend on it won't run", name)
                raise
            status = DONE if rows_read else SKIPPED
            entry = {
                "job": name,
                "status": status,
                "rows_read": rows_read,
                "target_rows": target_rows,
            }
            self._log.write_text(f"{name}.json", json.dumps(entry))

    def _target_rows(self, job: Callable[[], tuple[int, int]]) -> int:
        return json.loads(self._log.read_text(f"{job.__name__}.json"))["target_rows"]

    def _at(self, location: str) -> str:
        return self._layout.locate(self._environment, location)

    def _table(self, location: str) -> SnapshotTable:
        return SnapshotTable(self._spark, self._at(location))
