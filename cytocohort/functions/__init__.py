"""Column-level expressions.

Most functions here take and return Spark SQL expression strings, for `selectExpr`, `where` and
`expr`. Spark parses a string in one call, whereas building the same expression from `Column`
objects takes a dozen JVM calls per operator.
"""
