"""Predefined queries over a folder of tables. Each takes ``(spark, folder)`` and returns a DataFrame.

Queries that write data use a new directory under ``spark.checkpoint.dir``. Most queries have an
accompanying ``.sql`` file with a naive reference implementation; see `tickloom.plans.sql`.
"""
