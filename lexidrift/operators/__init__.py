"""Table-in, table-out steps of the analysis, built from Spark joins, windows and aggregates."""
