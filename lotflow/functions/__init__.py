"""Column expressions. All use built-in Spark SQL functions and run in generated JVM code."""
