"""Validate, conform and stage the vehicle feed, which delivers full snapshots of a vehicle register."""
