"""Column expressions for money, calendar periods and typed parsing, using only Spark built-in functions."""
