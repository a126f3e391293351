"""Column expressions for log text, implemented using only built-in Spark functions."""
