"""Read Parquet with schema drift across files."""

import re
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetloom.storage.files import literal_path


class SchemaConflictError(ValueError):
    """Column names or types differ between schemas that must match."""


def read_merged(
    spark: SparkSession, *paths: str, if_empty: StructType | None = None, **options: str
) -> DataFrame:
    """Read files into one DataFrame, merging their schemas by case-insensitive column name.

    ``if_empty`` is the schema to use for a folder with no files. A missing folder is always an error.
    """
    try:
        return spark.read.options(**options).parquet(*paths, mergeSchema=True)
    except (Py4JJavaError, PySparkException) as error:
        if if_empty is not None and "[UNABLE_TO_INFER_SCHEMA]" in str(error):
            return empty_dataframe(spark, if_empty)
        if conflict := re.search(
            r'\[CANNOT_MERGE_INCOMPATIBLE_DATA_TYPE\][^"]*(".*")', str(error)
        ):
            raise SchemaConflictError(
                f"files in {', '.join(paths)} hold one column as {conflict[1]}"
            ) from error
        raise


def read_by_schema(
    spark: SparkSession,
    folder: str,
    files: Sequence[str] | None = None,
    if_empty: StructType | None = None,
) -> list[DataFrame]:
    """Read a folder or its given ``files`` like :func:`read_merged`, returning several DataFrames if types conflict.

    The file list is bisected until each group's schemas merge. Types drift over time, so pass ``files`` oldest first.
    """
    try:
        if files is None or list(files) == [folder]:
            return [read_merged(spark, folder, if_empty=if_empty)]
        return [read_merged(spark, *map(literal_path, files), basePath=folder)]
    except SchemaConflictError:
        if files is None:
            listing_df = spark.read.load(
                folder, format="binaryFile", recursiveFileLookup=True
            )
            files = [
                path
                for _, path in sorted(
                    listing_df.select("modificationTime", "path").collect()
                )
            ]
        middle = len(files) // 2
        return [
            *read_by_schema(spark, folder, files[:middle]),
            *read_by_schema(spark, folder, files[middle:]),
        ]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
