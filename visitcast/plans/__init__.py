"""Predefined jobs that run on a directory of tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also
take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``*_sql`` module with equivalent DuckDB reference queries. The tests
compare their results.
"""
