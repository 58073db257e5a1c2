"""Structured Streaming jobs.

Each job takes streaming DataFrames from any source and returns a `StreamJob`. Ticks are processed
no matter how late they arrive, which rules out watermarks, and without them Spark's state store
would grow without bound. The jobs therefore keep their state in the Parquet table they maintain,
and each micro-batch reads only the partitions that its rows can affect.
"""
