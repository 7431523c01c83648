"""Column expressions that clean order-line values, built from Spark built-ins only."""
