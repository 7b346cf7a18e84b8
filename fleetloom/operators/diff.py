"""Null-safe, field-by-field comparison of two structs with the same schema."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, explode, expr, lit, when

from fleetloom.functions.casts import to_text
from fleetloom.functions.text import quote_name


def explode_changed_fields(df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Replace the two struct columns with one row per changed field: ``column_name``, ``old_value``, ``new_value``."""
    changes = []
    for field in df.schema[new_col].dataType:
        old_value = col(old_col)[field.name]
        new_value = col(new_col)[field.name]
        change = array(
            lit(field.name),
            to_text(old_value, field.dataType),
            to_text(new_value, field.dataType),
        )
        changes.append(when(~old_value.eqNullSafe(new_value), change))
    exploded = df.filter(col(old_col) != col(new_col)).withColumn(
        "_change", explode(array(*changes))
    )
    change_cols = {
        name: col("_change")[index]
        for index, name in enumerate(("column_name", "old_value", "new_value"))
    }
    return (
        exploded.filter(col("_change").isNotNull())
        .withColumns(change_cols)
        .drop(old_col, new_col, "_change")
    )


def changed_field_names(
    old_col: str, new_col: str, field_names: Iterable[str]
) -> Column:
    """Return the sorted, comma-separated names of the fields that differ between two struct columns."""
    changed_names = (
        when(
            expr(
                f"{old_col}.{quote_name(name)} IS DISTINCT FROM {new_col}.{quote_name(name)}"
            ),
            name,
        )
        for name in sorted(field_names)
    )
    return concat_ws(",", *changed_names)
