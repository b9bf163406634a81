"""Audit jobs over the run table, the batch log and the count log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from relayline.jobs.common import RUN_TS, table, work_dir
from relayline.operators.audit import (
    close_runs,
    counts_by_source,
    daily_volumes,
    dedup_batches,
    latest_row,
    orphan_rows,
    reconcile_runs,
    total_rows,
)

# Reference SQL over the input tables, used by the tests as an independent
# statement of each audit result.
TOTAL_RUN_COUNTS_SQL = "SELECT run_id, sum(amount) AS amount FROM run_counts GROUP BY run_id"
LATEST_RUN_SQL = "SELECT * FROM runs WHERE id = (SELECT max(id) FROM runs)"
RUN_BATCHES_DEDUP_SQL = """
SELECT id, run_id, batch_id, ts, amount FROM run_batches b
WHERE batch_id IS NULL
   OR id = (SELECT min(id) FROM run_batches c WHERE c.run_id = b.run_id AND c.batch_id = b.batch_id)
"""
ORPHAN_AUDIT_ROWS_SQL = """
SELECT 'run_batches' AS source_table, run_id, count(*) AS rows FROM run_batches
WHERE run_id NOT IN (SELECT id FROM runs) GROUP BY run_id
UNION ALL
SELECT 'run_counts', run_id, count(*) FROM run_counts
WHERE run_id NOT IN (SELECT id FROM runs) GROUP BY run_id
"""
RUN_RECONCILIATION_SQL = """
WITH c AS (SELECT run_id, sum(amount) AS t FROM run_counts GROUP BY run_id),
     d AS (SELECT * FROM run_batches b WHERE batch_id IS NULL OR id = (
             SELECT min(id) FROM run_batches x WHERE x.run_id = b.run_id AND x.batch_id = b.batch_id)),
     bt AS (SELECT run_id, sum(amount) AS t FROM d GROUP BY run_id)
SELECT r.id, r.state, r.amount, c.t AS count_total, bt.t AS batch_total, r.amount = c.t AS matches
FROM runs r LEFT JOIN c ON c.run_id = r.id LEFT JOIN bt ON bt.run_id = r.id
"""
CLOSE_OPEN_RUNS_SQL = """
WITH t AS (SELECT run_id, sum(amount) AS total FROM run_counts GROUP BY run_id)
SELECT r.id,
       CASE WHEN r.state = 1 THEN 0 ELSE r.state END AS state,
       r.job_name, r.time_start,
       CASE WHEN r.state = 1 THEN TIMESTAMPTZ '2026-03-29 12:00:00+00' ELSE r.time_end END AS time_end,
       CASE WHEN r.state = 1 THEN coalesce(t.total, 0) ELSE r.amount END AS amount
FROM runs r LEFT JOIN t ON t.run_id = r.id
"""
RUN_VOLUME_TREND_SQL = """
WITH t AS (SELECT run_id, sum(amount) AS total FROM run_counts GROUP BY run_id)
SELECT job_name, CAST(time_start AS DATE) AS day, count(*) AS runs, CAST(sum(coalesce(amount, total, 0)) AS BIGINT) AS rows_moved
FROM runs LEFT JOIN t ON run_id = id WHERE state = 0 GROUP BY 1, 2
"""


def run_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed runs and the rows they moved, per job and day."""
    return daily_volumes(table(spark, data_dir, "runs"), table(spark, data_dir, "run_counts"))


def run_batches_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch log without replayed rows (first row per run and batch kept)."""
    return dedup_batches(table(spark, data_dir, "run_batches"))


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's recorded amount against its count-log and batch-log totals."""
    return reconcile_runs(
        table(spark, data_dir, "runs"),
        table(spark, data_dir, "run_counts"),
        table(spark, data_dir, "run_batches"),
    )


def orphan_audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows naming runs that do not exist, counted per table and run id."""
    return orphan_rows(
        table(spark, data_dir, "runs"),
        {"run_batches": table(spark, data_dir, "run_batches"), "run_counts": table(spark, data_dir, "run_counts")},
    )


def count_log_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count log totalled per source, credentials removed first."""
    return counts_by_source(table(spark, data_dir, "run_counts"))


def total_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One total per run id of the count log."""
    return total_rows(table(spark, data_dir, "run_counts"), "run_id")


def close_open_runs(
    spark: SparkSession, data_dir: str, end_ts: datetime = RUN_TS, path: str | None = None
) -> DataFrame:
    """Close every open run with its count-log total, as a new runs version."""
    runs = table(spark, data_dir, "runs")
    closed = close_runs(runs, total_rows(table(spark, data_dir, "run_counts"), "run_id"), end_ts)
    target = path or work_dir(spark, "runs_version")
    closed.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run with the highest id."""
    return latest_row(table(spark, data_dir, "runs"), "id")
COUNT_LOG_BY_TARGET_SQL = r"""
WITH c AS (
  SELECT CASE WHEN source LIKE '%?%' THEN
      CASE WHEN len(list_filter(string_split(split_part(source, '?', 2), '&'),
                                lambda p: NOT regexp_matches(p, '^(user|password)(=|$)'))) > 0
           THEN split_part(source, '?', 1) || '?' || array_to_string(list_filter(string_split(split_part(source, '?', 2), '&'),
                                lambda p: NOT regexp_matches(p, '^(user|password)(=|$)')), '&')
           ELSE split_part(source, '?', 1) END
    ELSE source END AS source, amount FROM run_counts)
SELECT source, sum(amount) AS amount FROM c GROUP BY source
"""
