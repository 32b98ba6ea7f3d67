"""Predefined jobs. Each takes a SparkSession and an input table directory, and returns a result.

Jobs that write tables also take a ``target`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Alongside each job module, ``<module>_sql.py`` provides a reference
implementation in DuckDB SQL that is not designed to scale; the tests compare the two.
"""
