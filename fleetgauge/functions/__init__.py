"""Column expressions. All use Spark's built-in functions, so rows never leave the JVM."""
