"""Schemas for card sales and their corrections journal."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from fleetloom.functions.text import tidy_code

LITRES, KILOWATT_HOURS = "L", "KWH"

SALES_SCHEMA = (
    StructType()
    .add("sale_id", "long")
    .add("sold_at", "timestamp_ntz")
    .add("vendor_station_id", "string")
    .add("companyid", "string")
    .add("code", "string")
    .add("quantity_milli", "integer")
    .add("unit", "string")
    .add("amount_cents", "integer")
)

# ``facts_version`` is the fact table version that a correction applies to.
JOURNAL_SCHEMA = (
    StructType([SALES_SCHEMA[name] for name in ("sale_id", "sold_at", "amount_cents")])
    .add("old_erp_station_number", "string")
    .add("new_erp_station_number", "string")
    .add("old_version_id", "long")
    .add("new_version_id", "long")
    .add("facts_version", "integer")
)


def additive_measures(amount_alias: str) -> dict[str, Column]:
    """Return a sale's non-null additive measures: a count, its amount as ``amount_alias``, and its quantity by unit."""
    quantity_units = {"millilitres": LITRES, "watt_hours": KILOWATT_HOURS}
    measures = {"sale_count": lit(1), amount_alias: col("amount_cents")}
    measures |= {
        name: when(tidy_code("unit") == unit, col("quantity_milli"))
        for name, unit in quantity_units.items()
    }
    return {
        name: coalesce(value, lit(0)).cast("long") for name, value in measures.items()
    }
