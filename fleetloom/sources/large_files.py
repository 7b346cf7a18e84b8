"""Read delimited files line by line, so that a single file can be split across tasks.

The parsing rules match :mod:`fleetloom.sources.drop_files`. Two of them need file-level context: which line is the
header, and whether a carriage return (CR) at the end of the last line was part of a CRLF or is data.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    octet_length,
    struct,
    substring,
    trim,
    when,
)

from fleetloom.functions.paths import is_compressed
from fleetloom.storage.workspace import materialize

_SPLIT_KEYS = ["uri", "split"]


def number_lines_by_split(scan_df: DataFrame) -> DataFrame:
    """Materialize each line of an LF-delimited scan with its file, its ``split`` and its ``number`` within that split.

    Numbering depends on read order, which no built-in function provides without a shuffle.
    """

    def add_line_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line_counts = Counter()
        for batch in batches:
            line_numbers = np.arange(len(batch))
            run_ends = {
                end
                for name in ("uri", "split")
                for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
            }
            for start, end in pairwise([0, *sorted(run_ends)]):
                split_key = batch["uri"][start].as_py(), batch["split"][start].as_py()
                line_numbers[start:end] += line_counts[split_key] - start
                line_counts[split_key] += end - start
            yield batch.append_column("number", pa.array(line_numbers))

    # Cast to binary so that lines with invalid UTF-8 pass through unchanged.
    lines_df = scan_df.selectExpr(
        "_metadata.file_path AS uri",
        "unix_micros(_metadata.file_modification_time) AS modified",
        "_metadata.file_size AS size",
        "_metadata.file_block_start AS split",
        "binary(value) AS line",
    )
    return materialize(
        lines_df.mapInArrow(
            add_line_numbers, f"{lines_df.schema.toDDL()}, number bigint"
        ),
        "lines",
    )


def describe_splits(
    lines_df: DataFrame, scan_by_cr: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row per split with its line offset (``lines_before``), the file's ``header`` and its position
    (``header_place``), and the position of a last line that ends in CR with no LF after it (``unended_place``).

    For an uncompressed file, the size shows whether the last line was terminated. Ambiguous compressed files are passed
    as ``uri`` and ``modified`` to ``scan_by_cr``, which must return a scan of them with CR as the line separator.
    """
    position = _place().alias("place")
    text = _strip_carriage_return()
    splits_df = lines_df.groupBy(*_SPLIT_KEYS, "modified", "size").agg(
        F.min(when(trim(text) != "", struct(position, text.alias("text")))).alias(
            "first"
        ),
        F.max(struct(position, _line_text().endswith("\r").alias("has_return"))).alias(
            "last"
        ),
        F.sum(octet_length("line") + 1).alias("ended_size"),
        count("*").alias("lines"),
    )
    agg_funcs = {"first": F.min, "last": F.max, "ended_size": F.sum}
    file_aggs = {
        name: agg_func(name).over(Window.partitionBy("uri"))
        for name, agg_func in agg_funcs.items()
    }
    lines_before = F.sum("lines").over(
        Window.partitionBy("uri").orderBy("split")
    ) - col("lines")
    splits_df = materialize(
        splits_df.withColumns({**file_aggs, "lines_before": lines_before}), "splits"
    )

    # Allow for the three-byte byte order mark, which the reader strips.
    is_unterminated = (col("ended_size") - 1 - col("size")).isin(0, -3)
    ambiguous_df = splits_df.filter(
        col("last.has_return") & is_compressed(col("uri"))
    ).select("uri", "modified")
    if not ambiguous_df.isEmpty():
        # Counting one separator per segment gives the true uncompressed size only if the file ends with that separator.
        segments_by_file = scan_by_cr(ambiguous_df).groupBy(
            col("_metadata.file_path").alias("uri")
        )
        uncompressed_sizes_df = segments_by_file.agg(
            F.sum(octet_length("value") + 1).alias("unpacked")
        )
        splits_df = splits_df.join(uncompressed_sizes_df, "uri", "left").withColumn(
            "size", coalesce("unpacked", "size")
        )
    return splits_df.select(
        *_SPLIT_KEYS,
        "modified",
        "lines_before",
        col("first.text").alias("header"),
        col("first.place").alias("header_place"),
        when(col("last.has_return") & is_unterminated, col("last.place")).alias(
            "unended_place"
        ),
    )


def with_file_line_numbers(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Return each non-blank ``raw_line`` with its ``line_number`` in the file, an ``is_header`` flag, and all
    columns of its split from :func:`describe_splits`.
    """
    line_columns = {
        "raw_line": when(_place() == col("unended_place"), _line_text()).otherwise(
            _strip_carriage_return()
        ),
        "line_number": col("lines_before") + col("number") + 1,
        "is_header": _place() == col("header_place"),
    }
    joined_df = (
        lines_df.drop("modified")
        .join(splits_df, _SPLIT_KEYS)
        .filter(_place() >= col("header_place"))
    )
    return joined_df.withColumns(line_columns).filter(trim("raw_line") != "")


def _place() -> Column:
    return struct("split", "number")


def _line_text() -> Column:
    return col("line").cast("string")


def _strip_carriage_return() -> Column:
    stripped = substring("line", 1, length("line") - 1).cast("string")
    return when(_line_text().endswith("\r"), stripped).otherwise(_line_text())
