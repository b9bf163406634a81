"""Shared job settings and table access."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from relayline.session import new_work_dir, spread, use_utc

# The fixed run time of the jobs: stamps snapshots, names their folders and
# closes runs. Passed explicitly so reruns give the same output.
RUN_TS = datetime(2026, 3, 29, 12, 0, 0, tzinfo=timezone.utc)

ROSTER_SCHEMA = "id BIGINT, name STRING, age INT, score DOUBLE"
ROSTER_JSON_SCHEMA = (
    "id BIGINT, name STRING, age BIGINT, score DOUBLE, "
    "address STRUCT<city: STRING, zip: STRING>, tags ARRAY<STRING>"
)

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


# Tables whose rows need CPU-heavy parsing (JSON, delimited text).
PARSED_TABLES = {"goods_feed", "logistics_feed", "transfer_feed", "roster_lines", "roster_json"}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table ``<data_dir>/<name>.parquet``; text-bearing tables are
    spread over every core when their scan is narrow."""
    use_utc(spark)
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if name in PARSED_TABLES else df


def work_dir(spark: SparkSession, name: str) -> str:
    use_utc(spark)
    return new_work_dir(spark, name)


def local_database(spark: SparkSession) -> tuple[str, dict[str, str]]:
    """An embedded Derby database under the work root, for single-machine runs.

    Embedded Derby lives inside the Spark JVM; on a cluster pass the URL and
    properties of a real database instead.
    """
    folder = work_dir(spark, "database")
    return f"jdbc:derby:{folder};create=true", {"driver": DERBY_DRIVER}
