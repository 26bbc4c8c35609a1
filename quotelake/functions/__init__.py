"""Column expressions. All use built-in Spark SQL and are independent of the session time zone and locale."""
