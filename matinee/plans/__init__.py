"""Predefined queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

Intermediate results are written to a new directory under `spark.checkpoint.dir`. Most modules have
a companion `_sql` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
