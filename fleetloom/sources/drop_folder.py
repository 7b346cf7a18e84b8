"""Read a drop folder of delimited files recursively, parsing each file with its own header.

As elsewhere in Spark, names that start with ``_`` or ``.`` are hidden, so senders can upload under such a name and
rename the file when it is complete. Zero-byte files aren't listed either.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from copy import copy
from functools import lru_cache

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_replace, substr, unix_micros

from fleetloom.functions.dates import (
    DATE_PARTS,
    from_epoch_micros,
    extract_path_date_parts,
)
from fleetloom.functions.delimited import Dialect
from fleetloom.functions.evaluation import evaluate_once
from fleetloom.functions.paths import is_compressed, percent_decode
from fleetloom.sources.bookmark import FileClaim
from fleetloom.sources.drop_files import (
    get_field_value,
    parse_header_names,
    split_lines,
)
from fleetloom.sources.large_files import (
    describe_splits,
    number_lines_by_split,
    with_file_line_numbers,
)
from fleetloom.storage.files import Folder
from fleetloom.storage.moves import to_arrow_uri
from fleetloom.storage.workspace import materialize

# Uncompressed files up to this size are parsed as one row, in one pass. Others are read line by line and split across
# tasks. Both approaches produce the same records.
MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024

# Spark settings for folders with many small files. By default Spark starts one task per 32 files, and lists up to 32
# subfolders sequentially, so the day folders of a month are never listed in parallel.
SMALL_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "16",
}

_POSITION_COLUMNS = ("line_number", "is_header")
_LINE_COLUMNS = (
    "file_path",
    "arrived_at",
    *DATE_PARTS,
    "header",
    "raw_line",
    "column_names",
    "fields",
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SCHEME_AND_HOST_PATTERN = r"^[^:/]+:(?://[^/]*)?"


class DropFolder:
    """A reader for the files under ``path``, optionally restricted to those in a ``claim``.

    Each file has a ``file_path`` relative to the folder, and its modification time as ``arrived_at``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        claim: FileClaim | None = None,
        dialect: Dialect = Dialect(),
        whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    ) -> None:
        self.dialect = dialect
        self._spark = spark
        self._root = Folder(spark, path).uri
        self._claim = claim
        self._whole_file_bytes = whole_file_bytes

    def records(self, columns: Sequence[str]) -> DataFrame:
        """Return one row per record, with its ``file_path``, the given columns, and the date parts from the path."""
        return self.lines().select(
            "file_path",
            *(get_field_value(name.lower()).alias(name) for name in columns),
            *DATE_PARTS,
        )

    def lines(self, arrivals_df: DataFrame | None = None) -> DataFrame:
        """Return one row per record of any schema, with ``raw_line``, ``fields``, ``header`` and ``column_names``.

        ``arrivals_df`` supplies ``arrived_at`` per ``file_path`` when modification times don't reflect arrival times.
        """
        return (
            self.filled_lines(arrivals_df)
            .filter("NOT is_header")
            .select(*_LINE_COLUMNS)
        )

    def filled_lines(self, arrivals_df: DataFrame | None = None) -> DataFrame:
        """Return the rows of :meth:`lines` plus the header lines, with ``line_number`` and ``is_header`` added."""

        def add_dates(files_df: DataFrame) -> DataFrame:
            if arrivals_df is not None:
                # Shuffle by path to spread large files across tasks; the scan packs them into the first few partitions.
                arrival_times_df = arrivals_df.select("file_path", "arrived_at").hint(
                    "shuffle_hash"
                )
                files_df = files_df.drop("arrived_at").join(
                    arrival_times_df, "file_path", "left"
                )
            return files_df.withColumns(extract_path_date_parts("file_path"))

        is_large = (
            col("_metadata.file_size") > self._whole_file_bytes
        ) | is_compressed(col("_metadata.file_name"))
        binary_df = self._scan("binaryFile")
        small_files_df = binary_df.filter(~is_large).select(
            *self._describe_scanned(), expr("string(content) AS file_text")
        )
        lines_df = split_lines(add_dates(small_files_df), self.dialect).select(
            *_LINE_COLUMNS, *_POSITION_COLUMNS
        )
        if binary_df.filter(is_large).isEmpty():
            return lines_df
        large_file_lines_df = self._split_among_tasks(
            self._scan("text", lineSep="\n").filter(is_large), add_dates
        )
        return lines_df.union(large_file_lines_df.select(lines_df.columns))

    def files(self) -> DataFrame:
        """List each file's ``file_path`` and ``arrived_at`` without opening it."""
        return self._scan("binaryFile").select(*self._describe_scanned())

    def stream_files(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a stream listing the folder's existing and new files. Use :meth:`of_batch` to read them."""
        reader = self._spark.readStream.schema(_BINARY_FILE_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.load(
            self._root, "binaryFile", recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path AS claimed_file",
            "unix_micros(_metadata.file_modification_time) AS modified",
        )

    def of_batch(self, files_df: DataFrame) -> "DropFolder":
        """Return a copy of this reader restricted to one micro-batch of :meth:`stream_files`."""
        batch_folder = copy(self)
        batch_folder._claim = FileClaim("batch", files_df)
        return batch_folder

    def _split_among_tasks(
        self, scan_df: DataFrame, add_dates: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the non-blank lines of a line-by-line scan, with file metadata joined on per input split."""

        def scan_by_cr(files_df: DataFrame) -> DataFrame:
            return self._scan(
                "text",
                FileClaim(
                    "in doubt", files_df.withColumnRenamed("uri", "claimed_file")
                ),
                lineSep="\r",
            )

        lines_df = number_lines_by_split(scan_df)
        splits_df = describe_splits(lines_df, scan_by_cr).select(
            "*", *self._describe(col("uri"), col("modified"))
        )
        splits_df = add_dates(splits_df).withColumn(
            "column_names", parse_header_names(col("header"), self.dialect)
        )
        non_blank_df = with_file_line_numbers(
            lines_df, materialize(splits_df, "headers")
        )
        return non_blank_df.withColumn(
            "fields", evaluate_once(self.dialect.fields(col("raw_line")))
        )

    def _scan(
        self, file_format: str, claim: FileClaim | None = None, **options: str | bool
    ) -> DataFrame:
        df = self._spark.read.load(
            self._root, file_format, recursiveFileLookup=True, **options
        )
        claim = claim or self._claim
        return claim.narrow(df) if claim else df

    def _describe_scanned(self) -> tuple[Column, Column]:
        return self._describe(
            col("_metadata.file_path"), unix_micros("_metadata.file_modification_time")
        )

    def _describe(self, uri: Column, modified_micros: Column) -> tuple[Column, Column]:
        root = re.sub(_SCHEME_AND_HOST_PATTERN, "", self._root).rstrip("/") + "/"
        path = substr(
            percent_decode(regexp_replace(uri, _SCHEME_AND_HOST_PATTERN, "")),
            lit(len(root) + 1),
        )
        return path.alias("file_path"), from_epoch_micros(modified_micros).alias(
            "arrived_at"
        )


def restore_files(files_df: DataFrame, path: str) -> None:
    """Write rows of ``file_path`` and ``file_text``, such as a drop folder archive, as files under ``path``.

    Executors write through Arrow file systems. Task retries are idempotent because they rewrite the same bytes.
    """
    folder = Folder(files_df.sparkSession, path)
    folder.create()
    root_uri = to_arrow_uri(folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(root_uri)
        create_dir = lru_cache(maxsize=4096)(file_system.create_dir)
        for batch in batches:
            for file_path, text in zip(
                batch["file_path"].to_pylist(), batch["file_text"]
            ):
                if any(
                    not part or part.startswith(("_", "."))
                    for part in file_path.split("/")
                ):
                    raise ValueError(
                        f"{file_path!r} is hidden or lies outside the drop folder"
                    )
                target_path = f"{base_path}/{file_path}"
                create_dir(target_path.rpartition("/")[0])
                with file_system.open_output_stream(
                    target_path, compression=None
                ) as stream:
                    stream.write(text.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    files_df.select("file_path", "file_text").mapInArrow(
        write_files, "files long"
    ).write.save(format="noop", mode="append")
