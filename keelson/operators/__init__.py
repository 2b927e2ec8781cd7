"""DataFrame -> DataFrame operators, grouped by the data they serve."""
