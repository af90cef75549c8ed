"""Read-only data quality checks for the input data and the star schema."""
