"""Exact deduplication against a persistent digest index.

The index is a catalog table of text digests, bucketed and sorted by digest.
A new batch is aggregated to one row per distinct text, anti-joined with the
index by sort-merge, and what the index did not know is appended to it. Only
digests and ids are shuffled, never texts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relayline.session import new_work_dir


class DigestIndex:
    """A catalog table ``(digest BINARY, keep_id, batch STRING)`` of every text seen so far.

    ``buckets`` is fixed when the table is created; choose it so that a
    bucket of the full index fits a task. One batch is added at a time.
    """

    def __init__(self, spark: SparkSession, table: str, buckets: int = 64):
        self.spark, self.table, self.buckets = spark, table, buckets

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batch: str | None = None) -> DataFrame:
        """Decide which rows of a batch stay, and add their texts to the index.

        Returns one row per input row: the id, ``keep_id`` (the row that stands
        for the text), ``group_size`` (rows of this batch with the text),
        ``kept`` and ``text_sha256``. Texts are equal when byte for byte
        identical; a null text counts as empty. The largest id of a new text
        stays; a text the index already holds keeps its earlier row, so no row
        of the batch does. Rows that repeat an id with the same text share one
        decision. A null id stays only where all ids of the text are null. An
        empty batch gives no rows and leaves the index as it is.

        Name the ``batch`` to be able to repeat it: a batch added again under
        its name, after a failure or not, gets the same decisions as at first.
        """
        batch = batch or uuid.uuid4().hex
        self._create(docs.schema[id_col].dataType.simpleString())
        digests = self._written(
            docs.select(F.col(id_col).alias("id"), F.unhex(_text_sha256(text_col)).alias("digest")),
            "digests",
        )
        groups = digests.groupBy("digest").agg(F.max("id").alias("batch_id"), F.count(F.lit(1)).alias("group_size"))
        # Dealt like the index, so that only the batch is shuffled.
        groups = self._written(groups, "groups")
        dealt = groups.repartition(self.buckets, "digest")
        index = self.spark.table(self.table)
        earlier = index.where(F.col("batch") != batch).hint("merge")
        fresh = self._written(dealt.join(earlier, "digest", "left_anti").select("digest", F.col("batch_id").alias("keep_id")), "fresh")
        known = dealt.join(earlier, "digest").select("digest", "keep_id", F.lit(False).alias("fresh"))
        standing = self._written(fresh.withColumn("fresh", F.lit(True)).unionByName(known), "standing")
        # What a broken-off attempt at this batch has added is not added again.
        own = index.where(F.col("batch") == batch).hint("merge")
        missing = fresh.repartition(self.buckets, "digest").join(own, "digest", "left_anti")
        self._append(self._written(missing.withColumn("batch", F.lit(batch)), "missing"))
        return digests.join(groups.join(standing, "digest"), "digest").select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            (F.col("fresh") & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def _create(self, id_type: str) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
        )

    def _append(self, fresh: DataFrame) -> None:
        (
            fresh.repartition(self.buckets, "digest")
            .write.bucketBy(self.buckets, "digest")
            .sortBy("digest")
            .mode("append")
            .format("parquet")
            .saveAsTable(self.table)
        )

    def _written(self, df: DataFrame, name: str) -> DataFrame:
        path = new_work_dir(self.spark, name)
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def _text_sha256(text_col: str) -> Column:
    return F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)


def drop_exact_copies(index: DigestIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one of each new text.

    Of rows that repeat both id and text, any one stays.
    """
    kept = index.add(docs, id_col, text_col).filter("kept")
    kept = kept.groupBy(F.col(id_col).alias("_kept_id"), F.col("text_sha256").alias("_kept_text")).agg(F.count(F.lit(1)).alias("_rows"))
    kept = index._written(kept, "kept")

    def matching(some: DataFrame) -> DataFrame:
        rows = docs.withColumn("_text_sha256", _text_sha256(text_col))
        return rows.join(some, F.col(id_col).eqNullSafe(F.col("_kept_id")) & (F.col("_text_sha256") == F.col("_kept_text")), "left_semi")

    # Only rows that repeat are gathered by their text.
    repeated = kept.filter("_rows > 1")
    single = matching(kept.filter("_rows = 1"))
    if not repeated.isEmpty():
        single = single.unionByName(matching(repeated).dropDuplicates(["_text_sha256"]))
    return single.drop("_text_sha256")
