"""Column expressions, all built from native Spark SQL functions (no Python UDFs)."""
