"""Task sizing for jobs that sort full rows.

Spark sizes scan tasks by compressed input bytes and shuffles by a fixed partition count. A sort holds its rows
uncompressed, at ten times that size or more, so by default task memory grows with the table and can reach gigabytes.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetloom.session import overridden, get_shuffle_partitions
from fleetloom.storage.workspace import get_scan_size_bytes

# Maximum input bytes for a task that sorts its rows, unless a single Parquet row group is larger.
SORT_BYTES_PER_TASK = 16 * 1024 * 1024

# File open cost for scans of many small files. It limits each task to 256 files.
SMALL_FILE_OPEN_COST_BYTES = 64 * 1024

_SPLIT = "spark.sql.files.maxPartitionBytes"
_OPEN_COST = "spark.sql.files.openCostInBytes"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


@contextmanager
def bounded_sorts(
    spark: SparkSession, shuffled: Sequence[DataFrame] = ()
) -> Iterator[None]:
    """Temporarily cap task size so that more input produces more tasks, not larger ones. Stricter settings are kept.

    Shuffles start with enough partitions for the scans in ``shuffled``; adaptive execution coalesces the small ones.
    """
    split_bytes, open_cost = (
        _get_conf_bytes(spark, name) for name in (_SPLIT, _OPEN_COST)
    )
    # Scale both settings by the same factor so that a task still reads the same number of tiny files.
    overrides = {
        _SPLIT: str(SORT_BYTES_PER_TASK),
        _OPEN_COST: str(open_cost * SORT_BYTES_PER_TASK // split_bytes),
    }
    with overridden(spark, overrides if split_bytes > SORT_BYTES_PER_TASK else {}):
        required = sum(map(_estimate_task_count, shuffled))
        configured = int(
            spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
            or get_shuffle_partitions(spark)
        )
        with overridden(
            spark,
            (
                {_INITIAL_PARTITIONS_SETTING: str(required)}
                if required > configured
                else {}
            ),
        ):
            yield


@contextmanager
def packed_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily pack many small files into each task, up to ``SORT_BYTES_PER_TASK``. Lower settings are kept.

    Spark's default file open cost is 4 MB, so tiny files produce tasks that take longer to launch than to run.
    """
    limits = {_SPLIT: SORT_BYTES_PER_TASK, _OPEN_COST: SMALL_FILE_OPEN_COST_BYTES}
    with overridden(
        spark,
        {
            name: str(limit)
            for name, limit in limits.items()
            if _get_conf_bytes(spark, name) > limit
        },
    ):
        yield


def _get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(spark.conf.get(conf_key))


def _estimate_task_count(scan: DataFrame) -> int:
    """Estimate tasks from the scan size, capped at its partition count since Spark treats unknown sizes as huge."""
    tasks_by_size = get_scan_size_bytes(scan) // SORT_BYTES_PER_TASK + 1
    return min(tasks_by_size, scan.rdd.getNumPartitions()) if tasks_by_size > 1 else 1
