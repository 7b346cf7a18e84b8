"""Spark ETL jobs that load a fuel and fleet business's feeds from drop files into a versioned dimension."""

__version__ = "0.1.0"
