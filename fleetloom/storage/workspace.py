"""Scratch storage that is shared by all executors and survives executor loss."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetloom.session import overridden
from fleetloom.storage.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Shuffle files of a materialized result are never read again, so remove them without waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame, str], DataFrame]


def get_workspace_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session that names none gets a temporary folder; on a cluster that would lose data, so it is an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="fleetloom-")
    if not checkpoint_dir:
        sc.setCheckpointDir(root)
    return root


def unique_name(label: str) -> str:
    """Return ``label`` with a random suffix that is valid in both directory and catalog object names."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def new_workspace_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path under the workspace root."""
    return posixpath.join(get_workspace_root(spark), "fleetloom", unique_name(label))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage with a reliable checkpoint, which survives executor loss."""
    get_workspace_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet files that are kept until the application exits.

    Downstream steps then benefit from column pruning, and Spark knows the actual size when it picks a join strategy.
    """
    return _ScratchDataset(rows, label).rows


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the block exits. Intended for long-running applications."""
    scratch = _ScratchDataset(rows, label)
    try:
        yield scratch.rows
    finally:
        scratch.discard()


@contextmanager
def intermediates() -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose results are all deleted when the block exits."""
    with ExitStack() as stack:
        yield lambda rows, label: stack.enter_context(materialized(rows, label))


def iterate_until_converged(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    has_converged: Callable[[DataFrame], bool],
    label: str,
) -> DataFrame:
    """Apply ``step`` to ``rows`` until ``has_converged``, materializing each result and deleting the previous one."""
    current = _ScratchDataset(rows, label)
    while not has_converged(current.rows):
        previous = current
        current = _ScratchDataset(step(current.rows), label)
        previous.discard()
    return current.rows


def get_scan_size_bytes(scan: DataFrame) -> int:
    """Return the size of a scan's input files from plan statistics, without running the scan."""
    return int(str(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


class _ScratchDataset(Folder):
    """A DataFrame materialized in its own scratch directory, the only kind of directory the library ever deletes."""

    def __init__(self, rows: DataFrame, label: str) -> None:
        spark = rows.sparkSession
        super().__init__(spark, new_workspace_path(spark, label))
        with overridden(spark, SHUFFLE_CLEANUP_SETTINGS):
            rows.write.parquet(self.uri, mode="errorifexists")
        self._fs.deleteOnExit(self._path())
        self.rows = spark.read.schema(rows.schema).parquet(self.uri)

    def discard(self) -> None:
        self._fs.delete(self._path(), True)
        self._fs.cancelDeleteOnExit(self._path())
