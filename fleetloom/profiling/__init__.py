"""Data profiling for the vehicle landing data, using bounded-size sketches."""
