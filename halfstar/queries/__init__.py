"""Predefined jobs and reports over a data folder, each a function of ``(spark, data)``.

The folder contains the tables defined in ``halfstar.sources.tables``. Jobs that write data take an
``output`` folder; if it is omitted, they create a new folder under ``spark.checkpoint.dir``.

Each module has a matching ``*_sql`` module with reference implementations in DuckDB SQL, written
for clarity rather than scale. The tests check that both produce the same results.
"""
