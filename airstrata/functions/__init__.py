"""Column expressions that use only Spark built-in functions, so they run inside Spark's generated code."""
