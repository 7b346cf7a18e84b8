"""Optimizer barrier that prevents an expensive expression from being evaluated several times per row."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row. Use the result as a top-level column in ``select`` or ``withColumn``.

    Predicate pushdown inlines a projected expression everywhere a filter references it. The optimizer doesn't inline
    through a generator, so this wraps the expression in one that yields exactly one row.
    """
    return explode(array(value))
