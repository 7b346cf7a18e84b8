"""Conform DataFrames of any schema to a declared column mapping."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, stack, when
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from fleetloom.functions import casts
from fleetloom.functions.evaluation import evaluate_once
from fleetloom.functions.text import composite_key, empty_to_null, quote_name
from fleetloom.sources.parquet import SchemaConflictError


class FieldType(StrEnum):
    """The logical type used to parse a source value."""

    STRING = "string"
    INT = "int"
    BIGINT = "bigint"
    TIMESTAMP = "timestamp"
    EPOCH_MILLIS = "epoch_millis"

    def read(self, value: Column, source_type: DataType) -> Column:
        """Cast ``value`` from ``source_type`` to the target type, returning null if it can't be parsed."""
        if self is FieldType.EPOCH_MILLIS:
            return casts.from_epoch_millis(value, source_type)
        if source_type == _TARGET_TYPES[self]:
            return value
        if self is FieldType.TIMESTAMP:
            return casts.to_timestamp(value, source_type)
        if self is FieldType.STRING:
            return value.cast("string")
        return casts.to_integer(value, source_type, self.value)


_TARGET_TYPES = {
    FieldType.STRING: StringType(),
    FieldType.INT: IntegerType(),
    FieldType.BIGINT: LongType(),
    FieldType.TIMESTAMP: TimestampNTZType(),
    FieldType.EPOCH_MILLIS: TimestampNTZType(),
}
_SOURCE_TYPES = {**_TARGET_TYPES, FieldType.EPOCH_MILLIS: LongType()}


@dataclass(frozen=True)
class FieldMapping:
    """Maps a source column to a target column and type."""

    source: str
    target: str
    kind: FieldType


@dataclass(frozen=True)
class CompositeKey:
    """A key concatenated from source columns. It is built before empty strings become null, so empty parts are kept."""

    name: str
    parts: tuple[str, ...]


def source_schema(fields: Iterable[FieldMapping]) -> StructType:
    """Return the schema of a correctly typed source for these fields."""
    return StructType(
        [StructField(field.source, _SOURCE_TYPES[field.kind]) for field in fields]
    )


def target_schema(fields: Iterable[FieldMapping]) -> StructType:
    """Return the schema that :func:`conform` produces for these fields."""
    return StructType(
        [StructField(field.target, _TARGET_TYPES[field.kind]) for field in fields]
    )


def conform(
    df: DataFrame, fields: Sequence[FieldMapping], key: CompositeKey | None = None
) -> DataFrame:
    """Select the key and the mapped fields, renamed and cast, in a single projection.

    Source names are matched ignoring case and underscores. Missing columns become typed nulls, unmapped columns are
    dropped, and empty strings become null.
    """
    return df.select(
        *(
            column.alias(name)
            for name, column in conformed_columns(df.schema, fields, key).items()
        )
    )


def conformed_columns(
    schema: StructType, fields: Sequence[FieldMapping], key: CompositeKey | None = None
) -> dict[str, Column]:
    """Return the column expressions that :func:`conform` selects for this schema, keyed by output name."""
    columns = {}
    if key:
        columns[key.name] = composite_key(
            *(
                _resolve_field_value(schema, FieldMapping(part, part, FieldType.STRING))
                for part in key.parts
            )
        )
    for field in fields:
        value = _resolve_field_value(schema, field)
        columns[field.target] = (
            empty_to_null(value) if field.kind is FieldType.STRING else value
        )
    return columns


def find_missing_fields(
    schema: StructType, fields: Sequence[FieldMapping]
) -> list[FieldMapping]:
    """Return the fields that have no matching column in ``schema``."""
    return [field for field in fields if not _find_matching_columns(schema, field)]


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    string_cols = [
        column.name for column in df.schema if isinstance(column.dataType, StringType)
    ]
    return df.withColumns(
        {name: empty_to_null(quote_name(name)) for name in string_cols}
    )


def find_lossy_casts(
    df: DataFrame, fields: Sequence[FieldMapping], id_col: str
) -> DataFrame:
    """Return the distinct string values that :func:`conform` can't cast losslessly, per row id and column.

    ``problem`` is ``unreadable`` if the value becomes null and ``truncated`` if it loses its fractional part.
    Whitespace-only values are treated as missing and aren't reported.
    """
    string_sources = [
        (field, column)
        for field in fields
        for column in _find_matching_columns(df.schema, field)
        if field.kind is not FieldType.STRING
        and isinstance(column.dataType, StringType)
    ]
    stack_args = [
        (lit(field.source), lit(field.kind.value), col(quote_name(column.name)))
        for field, column in string_sources
    ]
    stack_args = stack_args or [(lit(None).cast("string"),) * 3]
    stacked = stack(lit(len(stack_args)), *chain(*stack_args)).alias(
        "column_name", "expected_type", "raw_value"
    )

    raw_value = col("raw_value")
    expected_type = col("expected_type")
    cast_failures = [
        (expected_type == field_type.value)
        & field_type.read(raw_value, StringType()).isNull()
        for field_type in FieldType
    ]
    is_truncated = expected_type.isin(
        FieldType.INT.value, FieldType.BIGINT.value
    ) & casts.loses_fraction(raw_value)
    problem = when(
        reduce(or_, cast_failures) & raw_value.rlike(r"\S"), "unreadable"
    ).when(is_truncated, "truncated")
    unpivoted = df.select(id_col, stacked).filter(raw_value != "")
    return (
        unpivoted.withColumn("problem", evaluate_once(problem))
        .dropna(subset="problem")
        .distinct()
    )


def require_schema(df: DataFrame, expected: StructType) -> None:
    """Raise :class:`SchemaConflictError` unless ``df`` has exactly the expected names and types, in any order."""
    actual_cols, expected_cols = (
        [column.simpleString() for column in schema] for schema in (df.schema, expected)
    )
    if sorted(actual_cols) != sorted(expected_cols):
        missing = sorted(set(expected_cols) - set(actual_cols))
        unexpected = sorted(set(actual_cols) - set(expected_cols))
        raise SchemaConflictError(
            f"missing columns: {missing}; unexpected columns: {unexpected}"
        )


def _find_matching_columns(
    schema: StructType, field: FieldMapping
) -> list[StructField]:
    normalised_name = field.source.replace("_", "").lower()
    return [
        column
        for column in schema
        if column.name.replace("_", "").lower() == normalised_name
    ]


def _resolve_field_value(schema: StructType, field: FieldMapping) -> Column:
    """Return the field's cast value, coalescing all matching columns since files may spell its name differently."""
    values = [
        field.kind.read(col(quote_name(column.name)), column.dataType)
        for column in _find_matching_columns(schema, field)
    ]
    if not values:
        return lit(None).cast(_TARGET_TYPES[field.kind].simpleString())
    return values[0] if len(values) == 1 else coalesce(*values)
