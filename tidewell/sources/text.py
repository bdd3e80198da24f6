"""Raw text lines, one row per line, in a column named ``value``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_log_lines(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Read log lines from text files, or from a Parquet table with a ``value`` column.

    Lines are returned as given; operators decide how to strip them.
    """
    if fmt == "text":
        return spark.read.text(path)
    if fmt == "parquet":
        return spark.read.parquet(path).select("value")
    raise ValueError(f"unknown log format {fmt!r}; use 'text' or 'parquet'")
