"""Column expressions composed of Spark built-in functions. All run in the JVM, with no Python UDFs."""
