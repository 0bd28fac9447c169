"""Scalar SQL expression builders.

Each function takes and returns Spark SQL expression strings, for use in `selectExpr`, `where` and
`pyspark.sql.functions.expr`. All of them compile to built-in expressions.
"""
