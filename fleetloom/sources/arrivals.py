"""Split stored rows into batches by arrival time, to replay incremental loads."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from fleetloom.functions.dates import timestamp_literal


def split_by_arrival(
    df: DataFrame, time_column: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split rows into one batch before each ascending cutoff, plus a final batch with the rest, including null times."""
    batches = []
    for cutoff in cutoffs:
        is_before_cutoff = coalesce(
            col(time_column) < timestamp_literal(cutoff), lit(False)
        )
        batches.append(df.filter(is_before_cutoff))
        df = df.filter(~is_before_cutoff)
    return [*batches, df]
