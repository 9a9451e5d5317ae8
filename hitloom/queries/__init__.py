"""Built-in queries over a site's tables; see `hitloom.sources.datasets` for the tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries never modify their inputs: any
output is written to a new directory under `spark.checkpoint.dir`.

A `*_SQL` constant after a query is its reference implementation in plain DuckDB SQL, which uses
unpartitioned windows and is not meant to scale. The tests compare the two results.
"""
