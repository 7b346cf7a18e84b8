"""Generic DataFrame transformations with no station- or vehicle-specific logic."""
