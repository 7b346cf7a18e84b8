"""Test that operators recover from lost shuffle output, as happens when an executor fails."""

from contextlib import contextmanager
from threading import Event, Thread

import pytest

from fleetloom.llm import queries
from fleetloom.session import overridden
from tests.support import to_multiset

MAX_ATTEMPTS = 3
MANY_TASKS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
}


@contextmanager
def losing_shuffles(spark):
    """Discard all shuffle output until a task fails, and yield a function that returns the failed task count.

    Spark aborts a stage after four consecutive failures, so the fault injection cannot run indefinitely.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    status_store = spark.sparkContext._jsc.sc().statusStore()
    initial_failures = status_store.executorList(True).head().failedTasks()
    stop_event = Event()

    def count_failed_tasks():
        return status_store.executorList(True).head().failedTasks() - initial_failures

    def discard_shuffle_output():
        while not stop_event.wait(0.3) and not count_failed_tasks():
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = Thread(target=discard_shuffle_output)
    thread.start()
    try:
        yield count_failed_tasks
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicates, queries.deduplicated_lines, queries.repeated_passages],
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, sample_data, query):
    expected = to_multiset(query(spark, sample_data))
    with overridden(spark, MANY_TASKS_SETTINGS), losing_shuffles(
        spark
    ) as count_failed_tasks:
        for _ in range(MAX_ATTEMPTS):
            assert to_multiset(query(spark, sample_data)) == expected
            if count_failed_tasks():
                return
    pytest.skip("no loss happened to hit a running stage")
