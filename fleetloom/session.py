"""Build a SparkSession with the configuration that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile methods above this size, and conforming about thirty string columns generates one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming and iterative jobs rerun the same plans, so keep their generated classes cached between iterations.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression takes longer than planning the wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Only values that were changed are restored, so contexts may overlap."""
    original_values = {
        key: current
        for key, value in settings.items()
        if (current := spark.conf.get(key, None)) != value
    }
    for key in original_values:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
