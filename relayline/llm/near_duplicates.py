"""Near-duplicate groups by an exact Jaccard join on word shingles.

Two texts whose shingle sets have a Jaccard similarity of at least the
threshold share a shingle among their first few, in any order that is the same
for all texts. So only those prefixes are compared, with rare shingles first.

Work is shared in groups. Texts with equal sets are one class. Classes with
the same prefix and size are one group, which stands for them in the token
index; tokens that only one class has are dropped, and the groups at the
others are expanded and their members verified on whole sets.

The result needs connected texts, not all their pairs. At every token, members
are first compared with a hub only: of the texts of about their size, the one
with the fewest rarer shingles. Changes to a copy make rare shingles, so the hub
is the least changed copy, which most others are similar to. What these links
leave unconnected is then compared in full, so a large family of copies costs a
few comparisons per copy, and no link between groups is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayline.llm.hashing import SPACED, hash_words, mix, shingle_sets, text_bytes
from relayline.session import new_work_dir

SHINGLE_WORDS = 5
SIMILARITY = 80  # percent
SKETCH_BITS = 20
SLOT_BITS = 22


def _sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    _, hashes, bounds = hash_words(*text_bytes(texts), SPACED)
    return shingle_sets(hashes, bounds, words)


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            yield batch.slice(at, 1000)


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def shingle_counts(texts: DataFrame, words: int) -> np.ndarray:
    """How many texts have a shingle, counted over all texts per hash bucket.

    The sketch has a fixed size. Shingles that share a bucket share their
    count, which only makes the order of shingles a little less good.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in _slices(batches):
            counts += np.bincount(_bucket(_sets(batch.column(0), words)[0]), minlength=1 << SKETCH_BITS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    table = texts.select("text").mapInArrow(count, "bucket BIGINT, n BIGINT").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << SKETCH_BITS, np.uint32)
    counts[table["bucket"]] = np.minimum(table["n"], 0xFFFFFFFF)
    return counts


def prefixes(texts: DataFrame, counts: np.ndarray, words: int, percent: int) -> DataFrame:
    """Each text's set size, set digest and prefix: its rarest shingles, as many as the threshold needs."""
    counts = texts.sparkSession.sparkContext.broadcast(counts)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            shingles, bounds = _sets(batch.column(1), words)
            sizes = np.diff(bounds)
            common = counts.value[_bucket(shingles)]
            sums = np.concatenate((np.zeros((1, 2), np.uint64), np.cumsum(np.stack((mix(shingles), mix(~shingles)), 1), axis=0)))
            digests = (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)
            kept = np.where(sizes > 0, sizes - (percent * sizes + 99) // 100 + 1, 0)
            chosen = [a + np.argsort(common[a:b], kind="stable")[:k] for a, b, k in zip(bounds[:-1], bounds[1:], kept, strict=True) if k]
            tokens = shingles[np.concatenate(chosen)] if chosen else shingles
            offsets = pa.array(np.concatenate(([0], np.cumsum(kept))).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes),
                    pa.array(np.ascontiguousarray(digests[:, 0])),
                    pa.array(np.ascontiguousarray(digests[:, 1])),
                    pa.ListArray.from_arrays(offsets, pa.array(tokens.view(np.int64))),
                ],
                names=["id", "n", "digest", "digest2", "prefix"],
            )

    return texts.select("id", "text").mapInArrow(cut, "id BIGINT, n BIGINT, digest BIGINT, digest2 BIGINT, prefix ARRAY<BIGINT>")


def _written(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def shared_tokens(features: DataFrame, classes: DataFrame) -> DataFrame:
    """Per class and prefix token that another class may share: ``token, id, n, pos``."""
    groups = classes.groupBy("n", "prefix_hash").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("members"))
    index = (
        features.select("id", "prefix")
        .join(groups.hint("merge"), "id")
        .select("id", "n", "prefix_hash", "members", F.posexplode("prefix").alias("pos", "token"))
    )
    index = index.select("token", "n", "prefix_hash", "pos", "members")
    shared = index.groupBy("token").agg(F.sum("members").alias("all")).filter("all > 1").select("token")
    return index.join(shared.hint("merge"), "token").join(classes, ["n", "prefix_hash"]).select("token", "id", "n", "pos")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and what follows the shared token still allow the similarity."""
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    most = F.least(n_a - F.col(f"{a}.pos"), n_b - F.col(f"{b}.pos"))
    return (100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)) & ((100 + percent) * most >= percent * (n_a + n_b))


def _pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def hub_pairs(tokens: DataFrame, percent: int) -> DataFrame:
    """Every token's members (``token, id, n, pos``) paired with the hubs of their own and the next sizes."""
    # Similar texts are in the same range of sizes or in neighbouring ones.
    size_range = F.floor(F.log("n") / math.log(max(100 / percent, 1.01)))
    members = tokens.withColumn("sizes", size_range)
    hubs = members.groupBy("token", "sizes").agg(F.min(F.struct("pos", "id", "n")).alias("hub"))
    hubs = hubs.select("token", F.explode(F.array(*(F.col("sizes") + step for step in (-1, 0, 1)))).alias("sizes"), "hub.*")
    pairs = members.alias("a").join(hubs.alias("b"), ["token", "sizes"])
    return _pairs(pairs.filter((F.col("a.id") != F.col("b.id")) & _may_link("a", "b", percent)))


def verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough.

    Sets are rebuilt from the texts of ids in ``pairs`` alone, found by a
    fixed-size filter that lets a few others through.
    """

    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(1 << SLOT_BITS)).alias("slot")

    slots = np.zeros(1 << SLOT_BITS, bool)
    slots[pairs.select(F.explode(F.array("a", "b")).alias("id")).select(slot("id")).distinct().toArrow()["slot"]] = True
    slots = texts.sparkSession.sparkContext.broadcast(np.packbits(slots))

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            own = batch.column(2).to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array((slots.value[own >> 3] >> (7 - (own & 7)) & 1).astype(bool)))
            shingles, bounds = _sets(batch.column(1), words)
            short = (shingles >> np.uint64(32)).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(short))], names=["id", "shingles"]
            )

    sets = _written(texts.select("id", "text", slot("id")).mapInArrow(build, "id BIGINT, shingles ARRAY<INT>"), "shingle-sets")
    both = pairs.join(sets.toDF("a", "set_a").hint("merge"), "a").join(sets.toDF("b", "set_b").hint("merge"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.filter(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """The connected component of every id in ``links`` (``a, b``): ``id, component``, one of its ids.

    Each round, every id joins its neighbour with the most links, and the
    graph shrinks to the ids that were joined, until no link is left.
    """
    links = _written(links, "links")
    found = None
    round_number = 0
    while links.take(1):
        ends = links.select("a", "b").union(links.select("b", "a"))
        degrees = ends.groupBy("a").count()
        # Equal degrees are ordered by a hash, so chains shrink by a share of their length.
        rank = F.struct(-F.col("count"), F.xxhash64("b", F.lit(round_number)).alias("hash"), F.col("b").alias("id"))
        near = ends.join(degrees.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min(rank).alias("best"))
        own = F.struct(-F.col("count"), F.xxhash64("a", F.lit(round_number)).alias("hash"), F.col("a").alias("id"))
        joined = _written(near.join(degrees, "a").select("a", F.least("best", own)["id"].alias("to")), "joined")
        if found is None:
            found = joined.toDF("id", "component")
        else:
            onward = joined.toDF("component", "to")
            found = found.join(onward, "component", "left").select("id", F.coalesce("to", "component").alias("component"))
        found = _written(found, "components")
        links = links.join(joined.toDF("a", "to_a"), "a").join(joined.toDF("b", "to_b"), "b").filter("to_a <> to_b")
        links = _written(links.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
        round_number += 1
    return found if found is not None else links.toDF("id", "component")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, percent: int = SIMILARITY
) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    A document's set holds its distinct ``words``-word shingles; A-Z count as
    a-z, words lie between ASCII white space, and a text of fewer words is one
    shingle. Documents link when their sets' intersection is at least
    ``percent`` of their union, and groups are what links connect.

    Returns one row per document row: the id, ``n_shingles`` and
    ``component_id``, the smallest id of the group. Null, empty and blank texts
    have no shingles and are linked with nothing. Rows that share an id count
    as linked. Rows with a null id get the group of equal texts, or null.
    Shingles are compared by 64-bit hashes.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    features = _written(prefixes(texts, shingle_counts(texts, words), words, percent), "prefixes")
    classes = _written(
        features.filter("n > 0")
        .groupBy("n", "digest", "digest2", F.xxhash64("prefix").alias("prefix_hash"))
        .agg(F.min("id").alias("id")),
        "classes",
    )
    tokens = _written(shared_tokens(features, classes.filter("id IS NOT NULL").select("n", "prefix_hash", "id")), "shared-tokens")

    first = components(verified(_written(hub_pairs(tokens, percent), "hub-pairs"), texts, words, percent))

    # Members of a token's largest component need no comparison with each other.
    placed = _written(tokens.join(first, "id", "left").withColumn("component", F.coalesce("component", "id")), "placed-tokens")
    sizes = placed.groupBy("token", "component").agg(F.count(F.lit(1)).alias("count"), F.min("n").alias("least_n"))
    main = sizes.groupBy("token").agg(
        F.max(F.struct("count", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("parts"), F.min("least_n").alias("least_n")
    )
    # Members with too little left after the token for even its smallest member need none either.
    open_tokens = placed.join(main.filter("parts > 1"), "token").filter((100 + percent) * (F.col("n") - F.col("pos")) >= percent * (F.col("n") + F.col("least_n")))
    rest = open_tokens.filter("component <> main").alias("a").join(open_tokens.alias("b"), "token")
    rest = rest.filter((F.col("a.component") != F.col("b.component")) & _may_link("a", "b", percent))
    second = verified(_written(_pairs(rest), "rest-pairs"), texts, words, percent)
    merged = components(first.toDF("a", "component").unionByName(second.toDF("a", "component")).toDF("a", "b").filter("a <> b"))

    named = merged.join(merged.groupBy("component").agg(F.min("id").alias("component_id")), "component").select("id", "component_id")
    by_class = classes.join(named, "id", "left").select("n", "digest", "digest2", F.coalesce("component_id", "id").alias("component_id"))
    return features.select("id", "n", "digest", "digest2").join(by_class, ["n", "digest", "digest2"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The document with the smallest id of each group, with all its columns."""
    groups = near_duplicate_groups(docs, id_col, **options)
    kept = groups.filter(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_kept_id")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(F.col("_kept_id")), "left_semi")
