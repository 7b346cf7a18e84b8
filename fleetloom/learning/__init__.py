"""Models that impute missing vehicle data and flag records for review."""
