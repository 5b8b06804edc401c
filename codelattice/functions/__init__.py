"""Column expressions for ids, text, paths and timestamps, using only Spark built-ins."""
