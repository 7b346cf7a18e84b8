"""Run the station and vehicle feed jobs."""

import argparse
import logging
import posixpath
import tomllib
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fleetloom.dimension import load, upkeep
from fleetloom.dimension.catch_up import catch_up
from fleetloom.functions.delimited import Dialect
from fleetloom.plans.nightly import Layout, NightlyLoad
from fleetloom.registry import discover_queries
from fleetloom.results import DONE, JobResult
from fleetloom.sales.facts import load_facts, restate_facts
from fleetloom.session import build_session
from fleetloom.sources.catalog import TABLE_PREFIX, crawl
from fleetloom.sources.drop_folder import DropFolder
from fleetloom.stations import drop_checks, ingest
from fleetloom.stations import schema as stations
from fleetloom.stations.publish import publish, publish_new_rows
from fleetloom.storage.partitioned import unused_folders
from fleetloom.storage.refresh import (
    CatalogTable,
    RefreshTarget,
    WarehouseTable,
    full_refresh,
)
from fleetloom.storage.snapshot import SnapshotTable
from fleetloom.streaming.monitoring import maintain_hourly_metrics, maintain_sessions
from fleetloom.streaming.runner import StreamConfig, read_stream
from fleetloom.streaming.stations import watch_drop_folder
from fleetloom.streaming.vehicles import (
    emit_new_versions,
    maintain_history,
    maintain_staging,
)
from fleetloom.vehicles import schema as vehicles
from fleetloom.vehicles.landing import purge_superseded
from fleetloom.vehicles.staging import load_new_files, load_staging, read_source

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | JobResult | str | None]

VEHICLE_STREAMS = {
    "staging": maintain_staging,
    "versions": emit_new_versions,
    "history": maintain_history,
    "metrics": maintain_hourly_metrics,
    "sessions": maintain_sessions,
}

_PROGRESS = "folder that remembers processed files; with it, only new files are read"
_STAGING = "folder of the staging table"
_DIMENSION = "folder of the dimension table"
_DELIVERIES = "vehicle landing folder or catalog table"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, then start Spark, run the command and print its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fleetloom").setLevel(logging.INFO)

    result = args.run(build_session(f"fleetloom {args.command}"), args)
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif isinstance(result, JobResult):
        print(result.status)
    else:
        print(DONE if result is None else result)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add(
        name: str, handler: Command, **required_options: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option, help_text in required_options.items():
            command.add_argument(f"--{option}", required=True, help=help_text)
        return command

    for add_commands in (
        _add_general_commands,
        _add_station_commands,
        _add_vehicle_commands,
        _add_dimension_commands,
        _add_sales_commands,
    ):
        add_commands(add)
    return parser


def _add_general_commands(add: Callable[..., argparse.ArgumentParser]) -> None:
    command = add(
        "nightly",
        _run_nightly,
        root="folder of all environments",
        environment="such as dev or prod",
    )
    command.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        required=True,
        help="give it again to resume",
    )
    command.add_argument(
        "--layout",
        type=_load_toml,
        default={},
        help="TOML file of locations other than the usual",
    )
    command.add_argument(
        "--incremental",
        action="store_true",
        help="read only files that no such run has read",
    )

    command = add(
        "stream",
        _stream,
        source="drop or vehicle landing folder",
        target="folder of the table to keep",
    )
    command.add_argument(
        "table",
        choices=["mapping", *VEHICLE_STREAMS],
        help="what to keep; mapping reads drop files",
    )
    command.add_argument(
        "--progress", required=True, help="folder of the stream's checkpoint"
    )
    command.add_argument(
        "--interval",
        help="such as '1 minute'; without it, take what has arrived and end",
    )
    command.add_argument(
        "--files-per-batch",
        type=int,
        help="default: all; limits the work that a stop loses",
    )

    add(
        "adopt",
        _import_parquet,
        source="unpartitioned Parquet data",
        table="folder of the stored table",
    )
    _add_target_argument(add("export", _export_table, table="folder of a stored table"))

    command = add(
        "unused",
        _list_unused_files,
        table="folder of a stored table, or a landing folder",
    )
    command.add_argument(
        "--keep",
        type=int,
        default=7,
        help="number of latest versions that must stay readable",
    )

    command = add("query", _query, data="data set folder")
    command.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    command.add_argument(
        "--output",
        help="new folder for the whole result; without it, the first rows are shown",
    )


def _add_station_commands(add: Callable[..., argparse.ArgumentParser]) -> None:
    add(
        "check",
        _check,
        source="drop folder",
        output="folder for the tables manifest, quarantine and accepted",
    )

    command = add("ingest", _ingest, source="drop folder", target="landing folder")
    command.add_argument("--run-time", type=datetime.fromisoformat, help="default: now")
    command.add_argument(
        "--separator",
        type=Dialect,
        default=Dialect(),
        dest="dialect",
        help="default: ;",
    )
    command.add_argument("--progress", help=_PROGRESS)

    command = add(
        "backfill",
        _backfill,
        source="folder of late and corrected files",
        target="landing folder",
    )
    command.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        required=True,
        help="time to stamp the rows with",
    )

    command = add("crawl", _crawl, folder="Parquet folder")
    command.add_argument(
        "--prefix", default=TABLE_PREFIX, help="start of the table's name"
    )
    command.add_argument("--database", help="default: the session's")

    command = _add_target_argument(add("publish", _publish, source="catalog table"))
    command.add_argument("--progress", help=_PROGRESS)

    add("compact", _compact, folder="station landing folder")


def _add_vehicle_commands(add: Callable[..., argparse.ArgumentParser]) -> None:
    command = _add_target_argument(add("stage", _stage))
    command.add_argument(
        "--source", nargs="+", required=True, help="landing folders or catalog tables"
    )
    command.add_argument("--progress", help=_PROGRESS)

    command = add("purge", _purge, folder="vehicle landing folder")
    command.add_argument(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="first delivery date to keep whole",
    )


def _add_dimension_commands(add: Callable[..., argparse.ArgumentParser]) -> None:
    command = add("merge", _merge, staging=_STAGING, dimension=_DIMENSION)
    command.add_argument(
        "--quarantine",
        help="folder for staged rows that break a rule; with it, they aren't merged",
    )

    add("catch-up", _catch_up, source=_DELIVERIES, dimension=_DIMENSION)
    add("rebuild", _rebuild, source=_DELIVERIES, dimension=_DIMENSION)
    add("splice", _insert_late_versions, source=_DELIVERIES, dimension=_DIMENSION)
    add("retire", _retire, staging=_STAGING, dimension=_DIMENSION)
    add("repair", _repair, dimension=_DIMENSION)
    add("collapse", _collapse, dimension=_DIMENSION)

    command = add("roll-back", _roll_back, dimension=_DIMENSION)
    command.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        required=True,
        help="time of the first bad load",
    )


def _add_sales_commands(add: Callable[..., argparse.ArgumentParser]) -> None:
    table_options = {
        "stations": "station landing folder",
        "dimension": _DIMENSION,
        "keys": "folder of the table of version ids",
        "facts": "folder of the fact table",
    }
    add("enrich", _enrich, sales="Parquet data of card sales", **table_options)
    add(
        "restate",
        _restate,
        journal="folder of the table of corrections",
        **table_options,
    )


def _add_target_argument(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
    command.add_argument(
        "--target", required=True, help="a table's folder or, without a slash, its name"
    )
    command.add_argument(
        "--warehouse",
        type=_load_toml,
        help="TOML file of JDBC options, if the target is there",
    )
    return command


def _load_toml(path: str) -> dict:
    try:
        return tomllib.loads(Path(path).read_text())
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _resolve_target(spark: SparkSession, args: Arguments) -> RefreshTarget:
    if args.warehouse is not None:
        return WarehouseTable(args.warehouse["url"], args.target, args.warehouse)
    return (
        SnapshotTable(spark, args.target)
        if "/" in args.target
        else CatalogTable(args.target)
    )


def _run_nightly(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run all five nightly jobs for the station and vehicle feeds."""
    return NightlyLoad(
        spark,
        args.environment,
        args.run_time,
        Layout(args.root, **args.layout),
        args.incremental,
    ).run()


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that updates a table as files arrive."""
    target = SnapshotTable(spark, args.target)
    config = StreamConfig(args.progress, args.interval)
    if args.table == "mapping":
        watch_drop_folder(
            DropFolder(spark, args.source), target, config, args.files_per_batch
        )
    else:
        stream_df = read_stream(
            spark, args.source, vehicles.LANDING_SCHEMA, args.files_per_batch
        )
        VEHICLE_STREAMS[args.table](stream_df, target, config)


def _import_parquet(spark: SparkSession, args: Arguments) -> None:
    """Import existing Parquet data, such as a dimension export, as a snapshot table's contents."""
    SnapshotTable(spark, args.table).adopt(args.source)


def _export_table(spark: SparkSession, args: Arguments) -> JobResult:
    """Export a snapshot table's latest version to the catalog or the warehouse."""
    return full_refresh(
        _resolve_target(spark, args),
        SnapshotTable(spark, args.table).read().drop(*upkeep.MAINTENANCE_COLUMNS),
    )


def _list_unused_files(spark: SparkSession, args: Arguments) -> str:
    """List directories that are referenced only by old table snapshots or that hold replaced landing files."""
    return "\n".join(
        [
            *SnapshotTable(spark, args.table).unused_folders(args.keep),
            *unused_folders(spark, args.table),
        ]
    )


def _query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a job or report on a dataset without modifying the dataset."""
    result_df = discover_queries()[args.name](spark, args.data)
    return result_df.write.parquet(args.output) if args.output else result_df


def _check(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build a manifest of the station drop files, quarantine invalid lines and show the discovered columns."""
    folder = DropFolder(spark, args.source)
    lines_df = folder.filled_lines()
    table_names = ("manifest", "quarantine", "accepted")
    manifest, quarantine, accepted = (
        SnapshotTable(spark, posixpath.join(args.output, name)) for name in table_names
    )
    manifest.replace(drop_checks.build_manifest_from_lines(folder.files(), lines_df))
    drop_checks.quarantine_lines(lines_df, quarantine, accepted)
    return drop_checks.discover_columns(lines_df)


def _ingest(spark: SparkSession, args: Arguments) -> JobResult:
    """Ingest the station drop files into the landing folder."""
    if args.progress:
        return ingest.ingest_new_files(
            spark, args.source, args.target, args.progress, args.run_time, args.dialect
        )
    return ingest.ingest(spark, args.source, args.target, args.run_time, args.dialect)


def _backfill(spark: SparkSession, args: Arguments) -> JobResult:
    """Backfill late and corrected station files into their date partitions."""
    return ingest.backfill(spark, args.source, args.target, args.run_time)


def _crawl(spark: SparkSession, args: Arguments) -> str:
    """Register a folder as a catalog table, or update the existing table."""
    return crawl(spark, args.folder, args.prefix, args.database)


def _publish(spark: SparkSession, args: Arguments) -> JobResult:
    """Fully refresh the published station mapping."""
    if args.progress:
        return publish_new_rows(
            spark, args.source, _resolve_target(spark, args), args.progress
        )
    return publish(spark, args.source, _resolve_target(spark, args))


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the station landing folder and remove duplicate rows."""
    stations.landing_folder(spark, args.folder).compact()


def _stage(spark: SparkSession, args: Arguments) -> JobResult:
    """Fully refresh the vehicle staging table."""
    if args.progress:
        return load_new_files(
            spark, args.source, _resolve_target(spark, args), args.progress
        )
    return load_staging(spark, args.source, _resolve_target(spark, args))


def _purge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Purge superseded records from old vehicle deliveries."""
    return purge_superseded(vehicles.landing_folder(spark, args.folder), args.before)


def _merge(spark: SparkSession, args: Arguments) -> JobResult:
    """Merge the vehicle staging table into the dimension."""
    staging = SnapshotTable(spark, args.staging)
    dimension = SnapshotTable(spark, args.dimension)
    if args.quarantine:
        return load.merge_valid_rows(
            staging, dimension, SnapshotTable(spark, args.quarantine)
        )
    return load.merge_staging(staging, dimension)


def _catch_up(spark: SparkSession, args: Arguments) -> JobResult:
    """Merge pending deliveries in date order and backfill late-arriving rows from earlier deliveries."""
    return catch_up(
        read_source(spark, args.source), SnapshotTable(spark, args.dimension)
    )


def _rebuild(spark: SparkSession, args: Arguments) -> JobResult:
    """Rebuild the dimension from all landed deliveries."""
    return load.rebuild(
        read_source(spark, args.source), SnapshotTable(spark, args.dimension)
    )


def _insert_late_versions(spark: SparkSession, args: Arguments) -> None:
    """Insert versions that landed but were never merged into the dimension."""
    upkeep.insert_late_versions(
        read_source(spark, args.source), SnapshotTable(spark, args.dimension)
    )


def _retire(spark: SparkSession, args: Arguments) -> JobResult:
    """Close the current rows of vehicles that are missing from staging."""
    return upkeep.retire_missing(
        SnapshotTable(spark, args.staging).read(), SnapshotTable(spark, args.dimension)
    )


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Repair each vehicle's history so it has contiguous validity intervals and one current row."""
    upkeep.repair_timelines(SnapshotTable(spark, args.dimension))


def _collapse(spark: SparkSession, args: Arguments) -> None:
    """Collapse consecutive versions that differ only in modification date and odometer reading."""
    upkeep.collapse_versions(SnapshotTable(spark, args.dimension))


def _roll_back(spark: SparkSession, args: Arguments) -> None:
    """Roll back the versions that bad loads added to the dimension."""
    upkeep.roll_back(SnapshotTable(spark, args.dimension), args.cutoff)


def _enrich(spark: SparkSession, args: Arguments) -> None:
    """Load the sales fact table, enriching each sale with its point-in-time accounting number and vehicle version."""
    load_facts(spark.read.parquet(args.sales), *_fact_tables(spark, args))


def _restate(spark: SparkSession, args: Arguments) -> JobResult:
    """Restate the sales facts after late station files and backdated versions, and journal the corrections."""
    return restate_facts(*_fact_tables(spark, args), SnapshotTable(spark, args.journal))


def _fact_tables(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame, SnapshotTable, SnapshotTable]:
    dimension, key_map, facts = (
        SnapshotTable(spark, path) for path in (args.dimension, args.keys, args.facts)
    )
    return (
        stations.landing_folder(spark, args.stations).read_declared(),
        dimension.read(),
        key_map,
        facts,
    )
