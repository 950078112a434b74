"""Column-level building blocks: Spark SQL expressions and two small Arrow UDFs."""
