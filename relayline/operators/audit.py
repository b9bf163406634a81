"""Load auditing over the run table, the batch log and the count log.

* ``runs``: one row per load run (``id, state, job_name, time_start,
  time_end, amount``); state 1 is open, 0 closed.
* ``run_batches``: one row per logged stream batch (``id, run_id, batch_id,
  ts, amount``); a replayed batch appears again with a new id.
* ``run_counts``: the count log (``run_id, source, amount``), append-only.

Everything is set-based: any number of runs is handled in one pass, and the
aggregates are partial (map-side) so a run holding most of the log does not
pile onto one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from relayline.functions.credentials import strip_credentials
from relayline.session import checkpoint_root


def count_rows(sources: dict[str, DataFrame]) -> DataFrame:
    """One ``(source, amount)`` row per source: its row count.

    Each source is scanned once, by its own aggregate; duplicate and all-NULL
    rows count.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("amount")).select(
            F.lit(name).alias("source"), F.col("amount").cast("bigint")
        )
        for name, df in sources.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def total_rows(counts: DataFrame, by: str | list[str] = "run_id", amount: str = "amount") -> DataFrame:
    """Sum the logged amounts per key; every line counts, repeats included."""
    keys = [by] if isinstance(by, str) else list(by)
    return counts.groupBy(*keys).agg(F.sum(amount).cast("bigint").alias(amount))


def counts_by_source(counts: DataFrame) -> DataFrame:
    """Total the count log per source, credentials removed before grouping."""
    return (
        counts.select(strip_credentials(F.col("source")).alias("source"), "amount")
        .groupBy("source")
        .agg(F.sum("amount").cast("bigint").alias("amount"))
    )


def latest_row(df: DataFrame, id_column: str = "id") -> DataFrame:
    """The row with the highest id (top-1, no global sort)."""
    return df.orderBy(F.col(id_column).desc()).limit(1)


def dedup_batches(batches: DataFrame) -> DataFrame:
    """Drop replayed batch rows: per ``(run_id, batch_id)`` keep the smallest id.

    Rows without a batch id are never replays and pass through without a
    shuffle. For the others the first id per batch is a partial ``min``
    aggregate, and rows are kept by a semi join on batch and that id (ids
    are nearly unique, so the join keys spread evenly): even a batch replayed
    very many times never gathers in one task.
    """
    unnumbered = batches.where(F.col("batch_id").isNull())
    numbered = batches.where(F.col("batch_id").isNotNull())
    firsts = numbered.groupBy("run_id", "batch_id").agg(F.min("id").alias("id"))
    return unnumbered.unionByName(numbered.join(firsts, ["run_id", "batch_id", "id"], "left_semi"))


def reconcile_runs(runs: DataFrame, counts: DataFrame, batches: DataFrame) -> DataFrame:
    """Each run's recorded amount beside its count-log and batch-log totals.

    ``matches`` is NULL when the amount or the count total is NULL.
    """
    count_totals = counts.groupBy("run_id").agg(F.sum("amount").cast("bigint").alias("count_total"))
    batch_totals = dedup_batches(batches).groupBy("run_id").agg(
        F.sum("amount").cast("bigint").alias("batch_total")
    )
    joined = (
        runs.select("id", "state", "amount")
        .join(count_totals.withColumnRenamed("run_id", "id"), "id", "left")
        .join(batch_totals.withColumnRenamed("run_id", "id"), "id", "left")
    )
    return joined.select(
        "id", "state", "amount", "count_total", "batch_total",
        (F.col("amount") == F.col("count_total")).alias("matches"),
    )


def orphan_rows(runs: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per audit table, the run ids it names that are not in ``runs``, with
    how many of its rows name each."""
    known = runs.select(F.col("id").alias("run_id"))
    parts = []
    for name, df in tables.items():
        per_run = df.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            per_run.join(known, "run_id", "left_anti").select(
                F.lit(name).alias("source_table"), "run_id", "rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def close_runs(runs: DataFrame, totals: DataFrame, end_ts: datetime | Column) -> DataFrame:
    """Close every open run: state 0, ``time_end = end_ts`` and ``amount`` its
    total (0 without count lines). Closed runs keep all their values.

    ``totals`` has ``run_id, amount`` (see ``total_rows``).
    """
    end = end_ts if isinstance(end_ts, Column) else F.lit(end_ts).cast("timestamp")
    t = totals.select(F.col("run_id").alias("_rid"), F.col("amount").alias("_total"))
    joined = runs.join(t, runs["id"] == t["_rid"], "left")
    is_open = F.col("state") == 1
    return joined.select(
        "id",
        F.when(is_open, F.lit(0)).otherwise(F.col("state")).cast("int").alias("state"),
        "job_name",
        "time_start",
        F.when(is_open, end).otherwise(F.col("time_end")).alias("time_end"),
        F.when(is_open, F.coalesce(F.col("_total"), F.lit(0))).otherwise(F.col("amount")).cast("bigint").alias("amount"),
    )


def daily_volumes(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """Per job and UTC day of start, the closed runs and the rows they moved:
    their recorded amount or, without one, their total in the count log."""
    closed = runs.where("state = 0")
    missing = closed.where("amount IS NULL").select(F.col("id").alias("run_id"))
    totals = total_rows(counts.join(missing, "run_id", "left_semi")).select(F.col("run_id").alias("id"), F.col("amount").alias("_total"))
    return (
        closed.join(totals, "id", "left")
        .groupBy("job_name", F.to_date("time_start").alias("day"))
        .agg(F.count("*").alias("runs"), F.sum(F.coalesce("amount", "_total", F.lit(0))).alias("rows_moved"))
    )


def consecutive_ids(
    df: DataFrame,
    order_by: list[str],
    start_after: int | Column,
    id_column: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start_after + 1, + 2, ...`` in ``order_by`` order, without
    sending every row through one task.

    Rows are range partitioned on the order and sorted within partitions; each
    partition's row count (one small row per partition) gives its offset, and
    a row's id is its partition's offset plus its position in the partition.
    The range-partitioned data is checkpointed so both passes see the same
    partitions. Rows with equal ``order_by`` values share a range partition,
    so order by columns that (nearly) identify a row; ties are numbered in no
    particular order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    mask = (1 << 33) - 1
    ranged = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    ranged = ranged.checkpoint(eager=True)
    parts = ranged.select(F.shiftright(F.col("_mono"), 33).alias("_part"))
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    # one row per partition: its size is bounded by the partition count
    numbered = ranged.join(
        F.broadcast(offsets), F.shiftright(ranged["_mono"], 33) == offsets["_part"], "inner"
    )
    return numbered.withColumn(
        id_column,
        (start + F.coalesce(F.col("_off"), F.lit(0)) + F.col("_mono").bitwiseAND(F.lit(mask)) + F.lit(1)).cast("bigint"),
    ).drop("_mono", "_part", "_off")


def append_with_ids(
    existing: DataFrame, new: DataFrame, order_by: list[str], id_column: str = "id"
) -> DataFrame:
    """``new`` rows numbered after ``existing``: ids ``max(id) + 1, + 2, ...`` in
    ``order_by`` order (from 1 when ``existing`` is empty), ready to append.

    The highest id is a scalar subquery; numbering is distributed (see
    ``consecutive_ids``).
    """
    start = existing.select(F.coalesce(F.max(id_column), F.lit(0))).scalar()
    return consecutive_ids(new, order_by, start, id_column)
