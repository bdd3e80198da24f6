"""Batch tables: one Parquet table per name under a data folder, and delimited point files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name``; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_points(spark: SparkSession, path: str, sep: str = ",", header: bool = False) -> DataFrame:
    """A two-column training file of ``x`` and ``y`` under a declared schema (no inference)."""
    return (
        spark.read.schema("x double, y double")
        .option("sep", sep)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
