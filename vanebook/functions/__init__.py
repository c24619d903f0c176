"""Column expressions. All use Spark's built-in functions and are independent of the session time zone."""
