"""Quality selection by importance resampling.

Two hashed n-gram models are counted: one over texts known to be good, one
over all texts. A document's log weight is how much likelier the good model
makes its n-grams than the raw one. Documents are then sampled without
replacement in proportion to their weights by the Gumbel top-k rule: add
Gumbel noise to each log weight and keep the k largest sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayline.llm.hashing import ALPHANUMERIC, byte_codes, hash_words, mix, text_bytes
from relayline.session import new_work_dir

BUCKET_BITS = 20
LABELLED_ROWS = 20_000
# Runs of signs: neither white space nor letters, digits or non-ASCII characters.
SIGNS = byte_codes(bytes(b for b in range(256) if b > 127 or chr(b).isalnum() or chr(b).isspace()))


def ngram_buckets(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram buckets of each row of a text column, and their rows.

    The n-grams are single words, runs of signs, and pairs of neighbouring
    words; the share of pairs that say a word twice, in sixteenths, counts as
    one more. Pairs are many and rare, so they have a half of the buckets to
    themselves.
    """
    data, offsets = text_bytes(texts)
    shift, pair = np.uint64(65 - bits), np.uint64(1 << (bits - 1))
    keys = []
    for codes in (ALPHANUMERIC, SIGNS):
        _, hashes, bounds = hash_words(data, offsets, codes)
        row = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64) << np.uint64(bits), np.diff(bounds))
        keys.append(row | hashes >> shift)
        if codes is ALPHANUMERIC and len(hashes) > 1:
            near = np.flatnonzero(row[1:] == row[:-1])
            keys.append(row[near] | pair | mix(hashes[near] * np.uint64(3) + hashes[near + 1]) >> shift)
            rows = (row[near] >> np.uint64(bits)).astype(np.int64)
            same = np.bincount(rows, hashes[near] == hashes[near + 1], len(bounds) - 1)[rows] / np.bincount(rows)[rows]
            keys.append(row[near] | pair | (same * 16).astype(np.uint64))
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.concatenate((np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]))]
    return (keys & np.uint64((1 << bits) - 1)).astype(np.int64), (keys >> np.uint64(bits)).astype(np.int64)


def count_ngrams(docs: DataFrame, bits: int) -> DataFrame:
    """Per n-gram bucket, the rows that have it, over all rows of ``text`` and over those that are ``good``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(1 << bits, np.int64), np.zeros(1 << bits, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                buckets, rows = ngram_buckets(some.column(0), bits)
                raw += np.bincount(buckets, minlength=1 << bits)
                good += np.bincount(buckets[some.column(1).to_numpy(zero_copy_only=False)[rows]], minlength=1 << bits)
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(good[used])], names=["bucket", "raw", "good"])

    counts = docs.select("text", "good").mapInArrow(count, "bucket BIGINT, raw BIGINT, good BIGINT")
    return counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good"))


def log_ratios(raw: np.ndarray, good: np.ndarray, smoothing: float, least: float, z: float) -> np.ndarray:
    """Per bucket, the log of its share among good n-grams over its share among all.

    Counts are smoothed on the
    good model's scale, so a rare n-gram that the good texts happen to lack
    says little. A ratio is relative to the typical n-gram's, and counts only
    if it is at least ``least`` and ``z`` standard errors away from it;
    otherwise long texts would gather chance and topic drift as if it were quality.
    """
    expected = raw * good.sum() / max(raw.sum(), 1)
    ratios = np.log((good + smoothing) / (expected + smoothing))
    if expected.any():
        order = np.argsort(ratios)
        typical = np.exp(ratios[order[np.searchsorted(np.cumsum(expected[order]), expected.sum() / 2)]])
        expected *= typical
        ratios = np.log((good + smoothing) / (expected + smoothing))
    ratios[(np.abs(ratios) < least) | (np.abs(good - expected) < z * np.sqrt(expected + 1))] = 0
    return ratios.astype(np.float32)


def weigh(docs: DataFrame, ratios: np.ndarray, bits: int) -> DataFrame:
    """Replace ``text`` by ``log_weight``, the sum of its n-grams' log ratios."""
    ratios = docs.sparkSession.sparkContext.broadcast(ratios)
    names = [name for name in docs.columns if name != "text"]
    schema = ", ".join([*(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in names), "log_weight DOUBLE"])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                buckets, rows = ngram_buckets(some.column("text"), bits)
                weights = np.bincount(rows, ratios.value[buckets], minlength=some.num_rows)
                yield pa.RecordBatch.from_arrays([*(some.column(name) for name in names), pa.array(weights)], names=[*names, "log_weight"])

    return docs.mapInArrow(score, schema)


def best_cut(labelled: list[tuple[float, bool]]) -> tuple[float, float]:
    """The log weight that best parts good rows from bad ones, and how well it does.

    That is the share of bad rows below it less the share of good ones.
    """
    labelled = sorted(labelled)
    good = sum(is_good for _, is_good in labelled)
    bad = len(labelled) - good
    if not good or not bad:
        return 0.0, -np.inf
    best, cut, good_below, bad_below = 0.0, -np.inf, 0, 0
    for (weight, is_good), (after, _) in zip(labelled, [*labelled[1:], (np.inf, True)], strict=True):
        good_below, bad_below = good_below + is_good, bad_below + (not is_good)
        gain = bad_below / bad - good_below / good
        if after > weight and gain > best:
            best, cut = gain, (weight + after) / 2 if after < np.inf else np.inf
    return best, float(cut)


def sample_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    is_good: str = "quality = 1 AND toxic = 0",
    k: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    bits: int = BUCKET_BITS,
    smoothing: float = 2.0,
    least: float = 0.4,
    z: tuple[float, ...] = (2.0, 3.0, 4.0, 5.0, 7.0),
    temperature: float = 0.2,
    labelled_rows: int = LABELLED_ROWS,
    seed: int = 0,
) -> DataFrame:
    """The ids of the ``k`` sampled documents, with ``log_weight`` and ``sample_key``.

    The good model is fitted on at most ``labelled_rows`` rows of ``labels``,
    those of the lowest id hash; ``is_good`` is an SQL condition on them. A
    fifth of them is held out to choose among the significance levels ``z`` and
    to find the log weight that best parts good rows from bad ones. The raw
    model counts every document. By default ``k`` is the number of documents
    above that log weight. ``temperature`` scales the noise: 1 samples in proportion to
    the weights, towards 0 the heaviest documents win. Noise depends on id and seed alone, so reruns agree.

    Null and empty texts have log weight 0. Labels with a null id are ignored,
    a null condition counts as not good. Without labels of both kinds every
    document is kept. Rows that share an id share their noise.
    """
    labels = labels.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("label_id"), F.coalesce(F.expr(is_good), F.lit(False)).alias("good"))
    labels = labels.orderBy(F.xxhash64("label_id"), "label_id").limit(labelled_rows).groupBy("label_id").agg(F.min("good").alias("good"))
    # At most 2 ** bits counts and labelled_rows weights come to the driver.
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    # The labels' size is bounded by labelled_rows.
    known = texts.join(F.broadcast(labels), F.col("id") == F.col("label_id"), "left")
    held_out = F.pmod(F.xxhash64("label_id", F.lit("held out")), F.lit(5)) == 0
    counts = count_ngrams(known.withColumn("good", F.coalesce(F.col("good") & ~held_out, F.lit(False))), bits).toArrow()
    raw, good = np.zeros(1 << bits), np.zeros(1 << bits)
    raw[counts["bucket"]], good[counts["bucket"]] = counts["raw"], counts["good"]
    judged = _written(known.filter(held_out).select("good", "text"), "held-out-texts")
    fits = []
    for level in z:
        ratios = log_ratios(raw, good, smoothing, least, level)
        fits.append((*best_cut([(row["log_weight"], row["good"]) for row in weigh(judged, ratios, bits).collect()]), ratios))
    _, cut, ratios = max(fits, key=lambda fit: fit[0])
    weighed = _written(weigh(texts, ratios, bits), "log-weights")
    if k is None:
        k = weighed.filter(F.col("log_weight") >= F.lit(cut)).count()
    uniform = (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    keyed = weighed.withColumn("sample_key", F.col("log_weight") - F.lit(temperature) * F.log(-F.log(uniform)))
    return top_k(keyed, k, "sample_key", "id").select(F.col("id").alias(id_col), "log_weight", "sample_key")


def top_k(rows: DataFrame, k: int, key: str, tie: str) -> DataFrame:
    """The ``k`` rows with the largest ``key``, without a global sort.

    Rows are counted per unit of the key; whole units are taken from the top,
    and only the unit in which the k-th row lies is sorted.
    """
    unit = F.floor(F.greatest(F.least(F.col(key), F.lit(50_000.0)), F.lit(-50_000.0)))
    left = k
    for row in rows.groupBy(unit.alias("unit")).count().orderBy(F.desc("unit")).toLocalIterator():
        if row["count"] > left:
            edge = rows.filter(unit == row["unit"]).orderBy(F.desc(key), tie).limit(left)
            return rows.filter(unit > row["unit"]).unionByName(edge)
        left -= row["count"]
    return rows


def _written(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def keep_sampled(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The sampled documents, with all their columns."""
    kept = sample_by_importance(docs, labels, id_col=id_col, **options).select(F.col(id_col).alias("_kept_id")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(F.col("_kept_id")), "left_semi")
