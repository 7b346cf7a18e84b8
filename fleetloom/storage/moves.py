"""List and move data files in Spark tasks, since there may be millions and each move may require a copy."""

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    substr,
    substring_index,
    unix_micros,
)

from fleetloom.storage.files import Folder, literal_path

MAX_CONCURRENT_MOVES_PER_TASK = 8


def list_files(spark: SparkSession, folder: Folder, subpath: str = "") -> DataFrame:
    """Recursively list the non-hidden files under ``subpath`` without opening them.

    Each row holds a file's encoded ``uri``, ``modified`` time, relative ``directory`` and ``name``.
    """
    root_uri = folder.locate(subpath)
    files_df = spark.read.load(
        literal_path(root_uri), format="binaryFile", recursiveFileLookup=True
    )
    relative_path = substr("path", lit(len(root_uri) + 2))
    return files_df.select(
        col("_metadata.file_path").alias("uri"),
        unix_micros("_metadata.file_modification_time").alias("modified"),
        regexp_replace(relative_path, r"/?[^/]*\z", "").alias("directory"),
        substring_index(relative_path, "/", -1).alias("name"),
    )


def to_arrow_uri(folder: Folder) -> str:
    """Return the folder's URI in the format that PyArrow file systems expect."""
    return re.sub(r"^s3[an]:", "s3:", folder.encoded_uri())


def move_files(folder: Folder, moves: DataFrame, overwrite: bool) -> None:
    """Move each ``source`` to its ``target``, both relative to ``folder``. Idempotent, so task retries are safe.

    If both paths exist, the target is a copy left by an interrupted move. With ``overwrite``, the move is repeated so
    that the source is removed; otherwise the target is left untouched.
    """
    root_uri = to_arrow_uri(folder)

    def move_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(root_uri)

        def move_file(row: dict[str, str]) -> None:
            source, target = file_system.get_file_info(
                [f"{base_path}/{row[column]}" for column in ("source", "target")]
            )
            if not target.is_file or (source.is_file and overwrite):
                file_system.create_dir(target.path.rpartition("/")[0])
                file_system.move(source.path, target.path)

        with ThreadPoolExecutor(MAX_CONCURRENT_MOVES_PER_TASK) as pool:
            for batch in batches:
                yield pa.record_batch(
                    {"moved": [len(list(pool.map(move_file, batch.to_pylist())))]}
                )

    moves.select("source", "target").mapInArrow(move_batches, "moved long").write.save(
        format="noop", mode="append"
    )
