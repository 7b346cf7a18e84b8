"""Fuel and electricity card sales, joined to stations and vehicles as of the time of sale."""
