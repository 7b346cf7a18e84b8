"""Helpers for running Python functions in Spark tasks on size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is already configured, since text processing is memory-intensive."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def slice_batch(
    batch: pa.RecordBatch, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices with about ``target_bytes`` bytes in ``column``."""
    slice_ids = (
        np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
        // target_bytes
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(slice_ids)]
    ):
        yield batch.slice(start, end - start)


def map_values(
    func_factory: Callable[[], Callable[..., tuple]], schema: str, *columns: Column
) -> Column:
    """Compute a struct from each row's ``columns`` using a function that ``func_factory`` creates once per task."""
    limit_arrow_batch_size(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield pa.array(
                [func(*values) for values in _iter_rows(batch.flatten())], arrow_type
            )

    arguments = struct(
        *(column.alias(f"_{index}") for index, column in enumerate(columns))
    )
    # Mark the UDF nondeterministic so the optimizer doesn't duplicate the call in a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(arguments)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and return the rows ``func`` produces from an iterator over each group's non-key values.

    Many groups share one batch, which suits small groups better than ``applyInArrow``.
    """
    limit_arrow_batch_size(df.sparkSession)
    arrow_type = to_arrow_type(StructType.fromDDL(schema))
    n_keys = len(keys)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in _iter_rows(batch.columns)),
            lambda row: row[:n_keys],
        )
        results = (
            result
            for _, group in groups
            for result in func(row[n_keys:] for row in group)
        )
        for chunk in batched(results, 10_000):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    keyed_df = df.select(*keys, *(name for name in df.columns if name not in keys))
    return (
        keyed_df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(apply, schema)
    )


def _iter_rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in columns))
