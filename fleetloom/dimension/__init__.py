"""Loading, history maintenance and reporting for the SCD Type 2 vehicle dimension."""
