"""Column expressions for cleaning and parsing values, using only built-in Spark functions."""
