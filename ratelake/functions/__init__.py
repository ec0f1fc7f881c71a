"""Scalar SQL expression builders.

Each takes column names or SQL expressions and returns a Spark SQL expression for `selectExpr`, `where`
or `expr`. They can be nested and are compiled by whole-stage code generation.
"""
