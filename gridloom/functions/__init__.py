"""Column expressions using Spark built-ins. Arguments are column names or SQL expressions."""
