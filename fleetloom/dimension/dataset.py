"""Dataset table definition for the vehicle dimension."""

from fleetloom.dimension.schema import DIMENSION_SCHEMA
from fleetloom.sources.dataset import DatasetTable

DIMENSION = DatasetTable("vehicle_dimension", DIMENSION_SCHEMA)
