"""Column expressions. All use built-in Spark functions except the geometry parser, a UDF."""
