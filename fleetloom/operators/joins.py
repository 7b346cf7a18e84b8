"""Null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetloom.functions.text import quote_name


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left (outer, semi, anti) equi-join on ``keys``, returning the key columns once.

    Also use this to join a DataFrame to its own per-key aggregate. A regular join would reuse the aggregate's shuffle,
    and adaptive query execution (AQE) can't split a skewed partition of a shuffle that an aggregate depends on.
    Null-safe join keys get a separate shuffle, which AQE can split.
    """
    right_key_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quote_name(key)} <=> {alias}" for key, alias in right_key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_key_aliases), expr(join_condition), how
    ).drop(*right_key_aliases.values())
