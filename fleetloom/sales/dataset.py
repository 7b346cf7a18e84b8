"""Definition of the dataset's sales table."""

from fleetloom.sales.schema import SALES_SCHEMA
from fleetloom.sources.dataset import DatasetTable

SALES = DatasetTable("fuel_sales", SALES_SCHEMA)
