"""Entry points for every job and report, each callable with ``(spark, data_dir)``.

``data_dir`` contains the input tables described in ``wattloom.sources.tables``. Queries that
persist output write it to a new folder under ``spark.checkpoint.dir``.

Each module has a companion ``*_sql`` module that computes the same results in DuckDB SQL. The
statements are written independently of the Spark code, and the tests compare the two.
"""
