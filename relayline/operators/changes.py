"""Keyed change feeds: decode, quarantine, and apply to a table.

A change body is valid when it is one JSON object whose key and ``seq`` are
JSON integers and whose ``op``, trimmed and lower-cased, is ``insert``,
``update`` or ``delete``. ``seq`` orders the changes of a key and a change
keeps its ``seq`` when delivered again, so "latest change wins" is a max over
``seq``: the result does not depend on arrival order, batching or repeats.

The table state keeps a row for every key ever seen. A delete leaves a
tombstone (``deleted = true`` with its ``seq``), so a late, older change can
neither revive nor overwrite it. The live table is the state without
tombstones.

All per-key work is a ``max`` over a struct led by ``seq``: a partial
aggregate, so even a key carrying a large share of the feed is pre-reduced on
every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from relayline.functions.json import json_int, json_long, json_string, with_json_object
from relayline.operators.audit import consecutive_ids

OPS = ("insert", "update", "delete")
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def decode_changes(
    feed: DataFrame, body: str = "body", key: str = "goods_id", keep_object_flag: bool = False
) -> DataFrame:
    """The feed with its bodies decoded and a ``valid`` flag.

    Adds ``seq, op, <key>, name, qty, depot, event_ts, valid``; the received
    columns stay. Each body is parsed once and each field taken once from the
    parsed object; the typed fields come out of a one-row ``inline``, which
    keeps later filters on them from being rewritten into repeated parses at
    the scan.
    """
    carried = [F.col(f"`{c}`") for c in feed.columns]
    parsed = with_json_object(feed, body, "_obj", barrier=False)
    names = ["seq", "op", key, "name", "qty", "depot", "ts"]
    # each field's VARIANT is taken once; the typed reads below use it twice
    parts = parsed.select(
        *carried,
        F.col("_obj").isNotNull().alias("_is_object"),
        *[F.variant_get(F.col("_obj"), f"$.{n}", "variant").alias(f"_v_{n}") for n in names],
    )

    def v(n: str):
        return F.col(f"_v_{n}")

    fields = F.struct(
        json_long(v("seq"), "$").alias("seq"),
        F.lower(F.trim(json_string(v("op"), "$"))).alias("op"),
        json_long(v(key), "$").alias(key),
        json_string(v("name"), "$").alias("name"),
        json_int(v("qty"), "$").alias("qty"),
        json_string(v("depot"), "$").alias("depot"),
        F.try_to_timestamp(json_string(v("ts"), "$"), F.lit(EVENT_TIME_FORMAT)).alias("event_ts"),
        F.col("_is_object"),
    )
    decoded = parts.select(*carried, F.inline(F.array(fields)))
    valid = (
        F.col("_is_object") & F.col("seq").isNotNull() & F.col(key).isNotNull() & F.col("op").isin(*OPS)
    )
    flagged = decoded.withColumn("valid", F.coalesce(valid, F.lit(False)))
    return flagged if keep_object_flag else flagged.drop("_is_object")


def reject_reason(body: str = "body", key: str = "goods_id") -> Column:
    """Why a decoded delivery is not a valid change, NULL when it is valid.

    One of ``empty``, ``not_one_object``, ``missing_seq``, ``missing_key``,
    ``unknown_op``, checked in that order. Works on ``decode_changes`` output.
    """
    return (
        F.when(F.col("valid"), F.lit(None).cast("string"))
        .when(F.trim(F.col(body)) == "", F.lit("empty"))
        .when(F.col("_is_object").isNull() | ~F.col("_is_object"), F.lit("not_one_object"))
        .when(F.col("seq").isNull(), F.lit("missing_seq"))
        .when(F.col(key).isNull(), F.lit("missing_key"))
        .otherwise(F.lit("unknown_op"))
    )


def quarantine_summary(feed: DataFrame, key: str = "goods_id") -> DataFrame:
    """Rejected deliveries per relay, UTC arrival day and reason."""
    decoded = decode_changes(feed, key=key, keep_object_flag=True)
    return (
        decoded.where(~F.col("valid"))
        .groupBy("host", F.to_date("recv_ts").alias("day"), reject_reason(key=key).alias("reason"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def valid_changes(feed: DataFrame, key: str = "goods_id") -> DataFrame:
    """Typed change rows, one per delivery whose body is a valid change."""
    return (
        decode_changes(feed, key=key)
        .where("valid")
        .select("recv_ts", "host", "seq", "op", key, "name", "qty", "depot", "event_ts")
    )


def rejected_changes(feed: DataFrame, key: str = "goods_id") -> DataFrame:
    """Deliveries whose body is not a valid change, as received."""
    return decode_changes(feed, key=key).where(~F.col("valid")).select("recv_ts", "host", "body")


def latest_changes(changes: DataFrame, key: str = "goods_id") -> DataFrame:
    """Per key, the change with the greatest ``seq``: ``key, seq, op, name, qty, depot``."""
    top = changes.groupBy(key).agg(
        F.max(F.struct("seq", "op", "name", "qty", "depot")).alias("c")
    )
    return top.select(key, "c.seq", "c.op", "c.name", "c.qty", "c.depot")


def initial_state(stock: DataFrame) -> DataFrame:
    """The table as a state with no tombstones."""
    return stock.select(
        "goods_id", "name", "qty", "depot", "last_seq", F.lit(False).alias("deleted")
    )


def merge_changes(state: DataFrame, latest: DataFrame, key: str = "goods_id") -> DataFrame:
    """Apply per-key latest changes to a state; returns the new state.

    A change wins when its seq exceeds the key's last seq or the key is new. A
    winning delete keeps a tombstone; insert and update set every field and
    ``last_seq``.
    """
    s = state.alias("s")
    c = latest.alias("c")
    joined = s.join(c, F.col(f"s.{key}") == F.col(f"c.{key}"), "full_outer")
    wins = F.col(f"c.{key}").isNotNull() & (
        F.col(f"s.{key}").isNull() | (F.col("c.seq") > F.col("s.last_seq"))
    )
    is_delete = F.col("c.op") == "delete"

    def pick(change: Column, kept: Column) -> Column:
        return F.when(wins, F.when(is_delete, F.lit(None)).otherwise(change)).otherwise(kept)

    return joined.select(
        F.coalesce(F.col(f"s.{key}"), F.col(f"c.{key}")).alias(key),
        pick(F.col("c.name"), F.col("s.name")).cast("string").alias("name"),
        pick(F.col("c.qty"), F.col("s.qty")).cast("int").alias("qty"),
        pick(F.col("c.depot"), F.col("s.depot")).cast("string").alias("depot"),
        F.when(wins, F.col("c.seq")).otherwise(F.col("s.last_seq")).alias("last_seq"),
        F.when(wins, is_delete).otherwise(F.col("s.deleted")).alias("deleted"),
    )


def live_rows(state: DataFrame) -> DataFrame:
    """The table a state describes: tombstones removed."""
    return state.where(~F.col("deleted")).drop("deleted")


def sync_table(stock: DataFrame, changes: DataFrame) -> DataFrame:
    """The table after applying a set of valid changes (latest per key wins)."""
    return live_rows(merge_changes(initial_state(stock), latest_changes(changes)))


def tombstones(stock: DataFrame, changes: DataFrame, key: str = "goods_id") -> DataFrame:
    """Keys whose latest valid change is a delete that applies: ``key, seq``."""
    latest = latest_changes(changes.select(key, "seq", "op", "name", "qty", "depot"), key)
    known = stock.select(F.col(key).alias("_k"), "last_seq")
    joined = latest.join(known, latest[key] == known["_k"], "left")
    return joined.where(
        (F.col("op") == "delete") & (F.col("_k").isNull() | (F.col("seq") > F.col("last_seq")))
    ).select(key, "seq")


def daily_sync_stats(stock: DataFrame, feed: DataFrame, changes: DataFrame, key: str = "goods_id") -> DataFrame:
    """Apply changes one arrival day at a time: ``day, live_rows, applied``.

    Set-based rather than a loop over days. For a key, day d's latest change
    applies when its seq exceeds both the stock's last seq and every earlier
    day's latest seq (an applied change raises the key's last seq to its own
    seq, a skipped one is below it already). Live-row counts follow from the
    applied changes' live/deleted transitions, summed over days.
    """
    daily = (
        changes.withColumn("day", F.to_date("recv_ts"))
        .groupBy(key, "day")
        .agg(F.max(F.struct("seq", "op")).alias("c"))
        .select(key, "day", "c.seq", "c.op")
    )
    known = stock.select(F.col(key).alias("_k"), F.col("last_seq").alias("_stock_seq"))
    joined = daily.join(known, daily[key] == known["_k"], "left")
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    threshold = F.greatest(F.col("_stock_seq"), F.max("seq").over(before))
    applied = threshold.isNull() | (F.col("seq") > threshold)
    live_after = F.col("op") != "delete"
    steps = joined.withColumn("applied", applied).withColumn("live_after", live_after)
    prior_live = F.last(F.when(F.col("applied"), F.col("live_after")), ignorenulls=True).over(before)
    live_before = F.coalesce(prior_live, F.col("_k").isNotNull())
    delta = F.when(
        F.col("applied"), F.col("live_after").cast("int") - live_before.cast("int")
    ).otherwise(F.lit(0))
    per_day = steps.withColumn("delta", delta).groupBy("day").agg(
        F.sum(F.col("applied").cast("int")).alias("applied"), F.sum("delta").alias("delta")
    )
    days = feed.select(F.to_date("recv_ts").alias("day")).distinct()
    stock_rows = stock.select(F.count(F.lit(1))).scalar()
    # one row per day: the running sum runs over a handful of rows
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        days.join(per_day, "day", "left")
        .select(
            "day",
            (stock_rows + F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running)).cast("bigint").alias("live_rows"),
            F.coalesce(F.col("applied"), F.lit(0)).cast("bigint").alias("applied"),
        )
    )


def window_change_counts(changes: DataFrame, width: str = "10 minutes") -> DataFrame:
    """Distinct changes (one per seq) per event-time window, by op."""
    once = (
        changes.where(F.col("event_ts").isNotNull())
        .groupBy("seq")
        .agg(F.min(F.struct("event_ts", "op")).alias("c"))
        .select("c.event_ts", "c.op")
    )
    return once.groupBy(F.window("event_ts", width).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("op") == "insert").alias("inserts"),
        F.count_if(F.col("op") == "update").alias("updates"),
        F.count_if(F.col("op") == "delete").alias("deletes"),
    )


def top_changed_keys(changes: DataFrame, n: int = 10, key: str = "goods_id") -> DataFrame:
    """The ``n`` keys with the most distinct changes, ranked; ties to the smaller key."""
    per_key = changes.select(key, "seq").distinct().groupBy(key).agg(F.count(F.lit(1)).alias("changes"))
    top = per_key.orderBy(F.col("changes").desc(), F.col(key).asc()).limit(n)
    # ranks over the n rows kept, not over the table
    order = Window.orderBy(F.col("changes").desc(), F.col(key).asc())
    return top.select(key, "changes", F.row_number().over(order).alias("rank"))


def change_history(changes: DataFrame, key: str = "goods_id") -> DataFrame:
    """Every distinct change of each key in ``seq`` order with the ``seq`` of
    the version that replaced it (``next_seq``, NULL for the current one).

    A window ``lead`` over each key would put a key carrying a large share of
    the feed into one task. Instead the versions get consecutive positions in
    (key, seq) order, numbered without a single-task sort, and each is joined
    to the version at the next position: an equi-join on a unique key, so it
    spreads evenly however skewed the keys are.
    """
    versions = (
        changes.groupBy(key, "seq")
        .agg(F.max(F.struct("op", "name", "qty", "depot", "event_ts")).alias("c"))
        .select(key, "seq", "c.*")
    )
    numbered = consecutive_ids(versions, [key, "seq"], 0, "_pos")
    following = numbered.select(
        (F.col("_pos") - 1).alias("_pos"), F.col(key).alias("_next_key"), F.col("seq").alias("_next_seq")
    )
    joined = numbered.join(following, "_pos", "left")
    next_seq = F.when(F.col("_next_key") == F.col(key), F.col("_next_seq"))
    return joined.select(
        key, "seq", "op", "name", "qty", "depot", "event_ts",
        next_seq.alias("next_seq"), next_seq.isNull().alias("is_current"),
    )
