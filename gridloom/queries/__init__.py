"""Predefined queries over a directory of Parquet tables. Each takes `(spark, data_dir)`.

Queries write their output to a new directory under `spark.checkpoint.dir`, which is kept until
the application ends. Each module has a companion `<module>_sql` with independent DuckDB SQL
reference queries, which the tests use to verify the results.
"""
