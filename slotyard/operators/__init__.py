"""Table-level operators: delivery state, calendars, metrics and data quality."""
