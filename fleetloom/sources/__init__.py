"""Readers for drop folders, Parquet folders with schema drift, and catalog tables."""
