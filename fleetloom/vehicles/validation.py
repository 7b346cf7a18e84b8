"""Data quality checks for staged vehicles that would corrupt the dimension or overflow its text columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    octet_length,
    split,
    when,
)
from pyspark.sql.types import StringType

from fleetloom.functions.text import is_blank
from fleetloom.operators.conform import require_schema
from fleetloom.operators.latest import require_unique
from fleetloom.storage.refresh import RefreshTarget
from fleetloom.vehicles.schema import VEHICLE_KEY, MEASURE_FIELDS, STAGING_SCHEMA

# Maximum length of the warehouse's text columns, in UTF-8 bytes.
MAX_TEXT_BYTES = 256


def validate(
    staged_df: DataFrame,
    quarantine: RefreshTarget,
    accepted: RefreshTarget,
    max_text_bytes: int = MAX_TEXT_BYTES,
) -> None:
    """Write invalid rows, with their ``broken_rules``, to ``quarantine`` and valid rows to ``accepted``.

    A schema mismatch or duplicate key fails the job before anything is written.
    """
    valid_df, invalid_df = split_by_rules(staged_df, max_text_bytes)
    quarantine.replace(invalid_df)
    accepted.replace(valid_df)


def split_by_rules(
    staged_df: DataFrame, max_text_bytes: int = MAX_TEXT_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Check the schema and key uniqueness, then return the valid rows and the invalid rows with their ``broken_rules``."""
    require_schema(staged_df, STAGING_SCHEMA)
    require_unique(staged_df, [VEHICLE_KEY.name])
    violations = concat_ws(
        " ",
        *(
            when(condition, name)
            for name, condition in _build_validation_rules(max_text_bytes).items()
        )
    )
    return staged_df.filter(violations == ""), staged_df.filter(
        violations != ""
    ).withColumn("broken_rules", split(violations, " "))


def _build_validation_rules(max_text_bytes: int) -> dict[str, Column]:
    """Map each rule name to its violation condition. A condition that evaluates to null is not a violation."""
    string_columns = [
        column.name
        for column in STAGING_SCHEMA
        if isinstance(column.dataType, StringType)
    ]
    return {
        "missing_key_part": is_blank("company_id") | is_blank("code"),
        "no_dates": coalesce("creation_date", "last_modified_date").isNull(),
        "modified_before_created": col("last_modified_date") < col("creation_date"),
        "negative_measure": least(*(field.target for field in MEASURE_FIELDS)) < 0,
        "odometer_below_initial": col("last_odometer") < col("initial_odometer"),
        "text_too_long": greatest(*map(octet_length, string_columns)) > max_text_bytes,
    }
