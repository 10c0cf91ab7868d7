"""Column expressions composed of built-in Spark functions; the library uses no UDFs."""
