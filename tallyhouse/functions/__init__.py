"""Column expression helpers shared by all jobs.

Every helper takes and returns Spark SQL expression strings, so it works with `where`, `selectExpr`, `cols` and
`spark.sql`. The expressions are evaluated entirely in the JVM.
"""
