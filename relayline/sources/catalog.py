"""Catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a table of the session catalog (``db.table`` or ``table``)."""
    return spark.table(name)
