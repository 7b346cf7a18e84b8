"""Test helpers for building small DataFrames and comparing results."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetloom.operators.skew import HOT_KEY_SETTING

# Results must not depend on these settings. The thresholds treat ordinary keys as hot and disable auto-broadcast joins.
NON_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_SETTING: "3",
}


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def stop(*args, **kwargs):
    raise SimulatedCrash


def make_arrow_table(schema: StructType, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison, rounding floats to 12 significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert to_multiset(actual_df) == to_multiset(expected.fetchall())


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def list_data_files(directory: Path | str) -> set[str]:
    """Return the relative paths of the Parquet files under a directory, skipping hidden paths as a reader would."""
    relative_paths = (
        file.relative_to(directory) for file in Path(directory).rglob("*.parquet")
    )
    return {
        str(file)
        for file in relative_paths
        if not any(part.startswith(("_", ".")) for part in file.parts)
    }


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> float:
    """Execute the DataFrame and sum the row counts of its shuffle stages, each accurate to three significant digits."""
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return sum(
        map(float, re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)", plan.getvalue()))
    )
