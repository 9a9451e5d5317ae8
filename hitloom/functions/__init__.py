"""Row-level logic, written as Spark SQL expressions.

Each function takes a SQL string, usually a column name, and returns a SQL string. Strings work with
`selectExpr`, `where`, `F.expr` and `spark.sql`, and can be saved with a model. No expression depends on
the session time zone or on ANSI mode.
"""
