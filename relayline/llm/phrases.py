"""Multi-word phrases that hold together, counted in counting quotient filters.

A phrase is counted as the ids of its words. The ids are permuted invertibly:
the first becomes a number that depends on all of them, the others stay. Its
upper bits, the quotient, say where in a filter the phrase lies; a filter
stores only how many phrases each quotient has, and what remains of every
phrase. Nothing is lost, so counts are exact and phrases can be read back.

Tasks count their own texts into sorted filters, one per shard of the
quotients, and each shard's filters are merged in one task. The number of
shards grows with the number of words, so a shard's size doesn't.

A frequent phrase has only frequent parts. Words, then two-word phrases, then
longer ones are counted in turn, and each pass skips what cannot be frequent by
a bitmap of the last one's results, whose size is fixed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from relayline.llm.hashing import byte_codes, hash_words, mix, text_bytes
from relayline.llm.words import count_words, text_slices
from relayline.session import checkpoint_root

MIN_COUNT = 30
TOP_PHRASES = 2000
CONTAINED_SHARE = 80
BITMAP_BITS = 1 << 26
SHARD_ENTRIES = 1 << 20

PIECE_ENDS = b".,;:!?\n\v\f\r"
WORDS = byte_codes(b" \t" + PIECE_ENDS)
_ENDS_PIECE = np.isin(np.arange(256), list(PIECE_ENDS))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of ``mix``."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(pow(0xC4CEB9FE1A85EC53, -1, 1 << 64))
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(pow(0xFF51AFD7ED558CCD, -1, 1 << 64))
    return x ^ (x >> np.uint64(33))


def permute(phrases: np.ndarray) -> np.ndarray:
    """Phrases (a row of word ids each) with the first id mixed with all others."""
    result = phrases.copy()
    for k in range(1, phrases.shape[1]):
        result[:, 0] = mix(result[:, 0] + phrases[:, k] * _ODD)
    return result


def restore(keys: np.ndarray) -> np.ndarray:
    """The phrases that ``permute`` made into ``keys``."""
    result = keys.copy()
    for k in range(keys.shape[1] - 1, 0, -1):
        result[:, 0] = _unmix(result[:, 0]) - keys[:, k] * _ODD
    return result


def merge_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys[:, 0], kind="stable")
    keys, counts = keys[order], counts[order]
    same_first = keys[1:, 0] == keys[:-1, 0]
    differs = (keys[1:] != keys[:-1]).any(axis=1)
    if (same_first & differs).any():  # different phrases with the same mixed id
        order = np.lexsort(keys.T[::-1])
        keys, counts = keys[order], counts[order]
        differs = (keys[1:] != keys[:-1]).any(axis=1)
    if not len(keys):
        return keys, counts
    first = np.flatnonzero(np.concatenate(([True], differs)))
    return keys[first], np.add.reduceat(counts, first)


@dataclass
class QuotientFilter:
    """Counted phrases of one length whose keys share their upper ``shard_bits`` bits.

    ``runs`` has the number of keys per quotient, ``rest`` the low bytes of
    every first id, ``others`` the other ids, and ``counts`` every count up to
    254; ``large`` has those above, in order.
    """

    words: int
    runs: bytes
    rest: bytes
    others: bytes
    counts: bytes
    large: bytes

    @staticmethod
    def _rest_bytes(shard_bits: int, quotient_bits: int) -> int:
        return -(-(64 - shard_bits - quotient_bits) // 8)

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, shard_bits: int) -> QuotientFilter:
        """A filter of distinct keys in order."""
        bits = len(keys).bit_length() - 1
        quotients = keys[:, 0] >> np.uint64(64 - shard_bits - bits) if shard_bits + bits else np.zeros(len(keys), np.uint64)
        runs = np.bincount((quotients & np.uint64((1 << bits) - 1)).astype(np.int64), minlength=1 << bits)
        low = np.ascontiguousarray(keys[:, 0]).astype("<u8").view(np.uint8).reshape(-1, 8)
        return cls(
            words=keys.shape[1],
            runs=runs.astype("<u2" if runs.max() < 1 << 16 else "<u8").tobytes(),
            rest=low[:, : cls._rest_bytes(shard_bits, bits)].tobytes(),
            others=keys[:, 1:].astype("<u8").tobytes(),
            counts=np.minimum(counts, 255).astype(np.uint8).tobytes(),
            large=counts[counts >= 255].astype("<i8").tobytes(),
        )

    def read(self, shard: int, shard_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """The keys and counts that the filter was built from."""
        counts = np.frombuffer(self.counts, np.uint8).astype(np.int64)
        counts[counts == 255] = np.frombuffer(self.large, "<i8")
        bits = len(counts).bit_length() - 1
        runs = np.frombuffer(self.runs, "<u2" if len(self.runs) == 2 << bits else "<u8").astype(np.int64)
        quotients = np.repeat(np.arange(1 << bits, dtype=np.uint64), runs)
        width = self._rest_bytes(shard_bits, bits)
        low = np.zeros((len(counts), 8), np.uint8)
        low[:, :width] = np.frombuffer(self.rest, np.uint8).reshape(-1, width)
        first = low.view("<u8").reshape(-1).astype(np.uint64)
        if shard_bits + bits:
            high = np.uint64(64 - shard_bits - bits)
            first = (first & np.uint64((1 << int(high)) - 1)) | ((quotients | np.uint64(shard << bits)) << high)
        others = np.frombuffer(self.others, "<u8").astype(np.uint64).reshape(len(counts), self.words - 1)
        return np.column_stack([first, others]), counts


FILTER_SCHEMA = "shard int, words int, runs binary, rest binary, others binary, counts binary, large binary"
FIELDS = ("words", "runs", "rest", "others", "counts", "large")


def _shards_of(keys: np.ndarray, counts: np.ndarray, shard_bits: int) -> Iterator[tuple[int, QuotientFilter]]:
    shards = (keys[:, 0] >> np.uint64(64 - shard_bits)).astype(np.int64) if shard_bits else np.zeros(len(keys), np.int64)
    edges = np.flatnonzero(np.diff(shards, prepend=-1, append=1 << shard_bits))
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        yield int(shards[start]), QuotientFilter.build(keys[start:end], counts[start:end], shard_bits)


def _filter_rows(filters: list[tuple[int, QuotientFilter]]) -> pa.RecordBatch:
    columns = [pa.array([shard for shard, _ in filters], pa.int32())]
    for name in FIELDS:
        columns.append(pa.array([getattr(f, name) for _, f in filters], pa.int32() if name == "words" else pa.binary()))
    return pa.RecordBatch.from_arrays(columns, names=["shard", *FIELDS])


def _bitmap(phrases: DataFrame) -> Broadcast:
    """A broadcast bitmap of ``BITMAP_BITS`` bits with the low bits of every ``key`` set."""
    bit = F.pmod(F.col("key"), F.lit(BITMAP_BITS)) + 1  # Spark's bitmaps count from 1
    buckets = (
        phrases.select(bit.alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    )
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for bucket, bits in buckets.toLocalIterator():
        bitmap[(bucket - 1) * len(bits) : bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(bitmap)


def _in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = (keys & np.uint64(BITMAP_BITS - 1)).astype(np.int64)
    return (bitmap[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1


def _word_ids(part: pa.RecordBatch, column: str, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, which differ by language, and for each the number of
    rows and piece ends before it."""
    data, offsets = text_bytes(part.column(column))
    starts, hashes, bounds = hash_words(data, offsets, WORDS)
    rows = np.repeat(np.arange(part.num_rows), np.diff(bounds))
    langs = part.column("lang").dictionary_encode()
    digests = [hashlib.blake2b(f"{seed}:{lang}".encode(), digest_size=8).digest() for lang in langs.dictionary.to_pylist()]
    of_lang = np.frombuffer(b"".join(digests), "<u8").astype(np.uint64)
    ids = mix(hashes ^ of_lang[langs.indices.to_numpy(zero_copy_only=False)[rows]]) if len(rows) else hashes
    return ids, rows + np.searchsorted(np.flatnonzero(_ENDS_PIECE[data]), starts)


def _phrase_keys(part: pa.RecordBatch, length: int, bitmap: np.ndarray, seed: int) -> np.ndarray:
    """The keys of all phrases of ``length`` words whose shorter parts may be frequent."""
    ids, pieces = _word_ids(part, "text", seed)
    if len(ids) < length:
        return np.zeros((0, length), np.uint64)
    known = _in_bitmap(bitmap, permute(sliding_window_view(ids, length - 1))[:, 0])
    whole = pieces[length - 1 :] == pieces[: len(pieces) - length + 1]
    return permute(sliding_window_view(ids, length)[known[:-1] & known[1:] & whole])


def _frequent_words(words: DataFrame, min_count: int, seed: int) -> DataFrame:
    """Words with their ids; raises if one shares its id with any other word."""

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, _ = _word_ids(batch, "word", seed)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids.view(np.int64))], names=[*batch.schema.names, "key"])

    by_id = (
        words.select("lang", "word", "count")
        .mapInArrow(number, "lang string, word string, count bigint, key bigint")
        .groupBy("key")
        .agg(F.max(F.struct("count", "lang", "word")).alias("top"), F.count("*").alias("sharing"))
        .where(F.col("top.count") >= min_count)
        .select("key", "top.*", "sharing", F.array("key").alias("phrase"))
        .checkpoint()
    )
    if not by_id.where("sharing > 1").isEmpty():
        raise ValueError("two words share an id; pass another seed")
    return by_id.drop("sharing")


def _frequent_phrases(docs: DataFrame, shorter: DataFrame, length: int, min_count: int, shard_bits: int, seed: int) -> DataFrame:
    """Phrases of ``length`` words that occur ``min_count`` times or more: ``key, phrase, count``."""
    bitmap = _bitmap(shorter)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                keys = _phrase_keys(part, length, bitmap.value, seed)
                if len(keys):
                    keys, counts = merge_counts(keys, np.ones(len(keys), np.int64))
                    yield _filter_rows(list(_shards_of(keys, counts, shard_bits)))

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = [
            QuotientFilter(*(row[name] for name in FIELDS)).read(row["shard"], shard_bits) for batch in batches for row in batch.to_pylist()
        ]
        if filters:
            keys, counts = merge_counts(np.concatenate([keys for keys, _ in filters]), np.concatenate([counts for _, counts in filters]))
            keys, counts = keys[counts >= min_count], counts[counts >= min_count]
            bounds = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * length)
            phrases = pa.ListArray.from_arrays(bounds, pa.array(restore(keys).reshape(-1).view(np.int64)))
            first = pa.array(np.ascontiguousarray(keys[:, 0]).view(np.int64))
            yield pa.RecordBatch.from_arrays([first, phrases, pa.array(counts)], names=["key", "phrase", "count"])

    # One partition holds one shard.
    shards = docs.mapInArrow(count, FILTER_SCHEMA).repartitionById(1 << shard_bits, "shard")
    found = shards.mapInArrow(merge, "key bigint, phrase array<bigint>, count bigint").checkpoint()
    bitmap.unpersist()
    return found


def find_phrases(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    min_count: int = MIN_COUNT,
    top: int = TOP_PHRASES,
    seed: int = 0,
) -> DataFrame:
    """The phrases of two to four words that hold together best in each language.

    Words lie between blanks, A-Z counting as a-z; phrases don't reach over
    punctuation or line ends. A phrase that occurs ``a`` times, ``min_count``
    at least, is cut in two where its parts, with ``l`` and ``r`` occurrences,
    fit worst; its score is ``2a / (l + r)`` in millionths. Phrases are left
    out that mostly occur within a longer one. Returns ``lang, rank, phrase,
    a, l, r, n, score``, the first ``top`` of each language by score, then
    ``a``, then text; ``n`` is the language's number of words.

    Null languages count as ``und``. Null and empty texts have no words;
    languages without frequent phrases have no rows.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    all_words = count_words(docs, ["lang"], WORDS).checkpoint()
    langs = all_words.groupBy("lang").agg(F.sum("count").alias("n"))
    total = all_words.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    shard_bits = max(0, (total // SHARD_ENTRIES).bit_length())
    words = _frequent_words(all_words, min_count, seed)
    by_length = [words]
    for length in (2, 3, 4):
        by_length.append(_frequent_phrases(docs, by_length[-1], length, min_count, shard_bits, seed))
    counted = [found.select("phrase", "count") for found in by_length]
    parts = counted[0].unionByName(counted[1]).unionByName(counted[2])
    phrases = counted[1].unionByName(counted[2]).unionByName(counted[3])
    scored = _not_contained(_scored(phrases, parts), phrases)
    return _first_of_each(_with_text(scored, words), top).join(langs, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _scored(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """Every phrase with its worst cut: ``phrase, a, l, r, score``."""
    cuts = phrases.select("phrase", F.col("count").alias("a"), F.expr("explode(sequence(1, size(phrase) - 1)) AS k")).selectExpr(
        "*", "slice(phrase, 1, k) AS first", "slice(phrase, k + 1, size(phrase) - k) AS last"
    )
    return (
        cuts.join(parts.select(F.col("phrase").alias("first"), F.col("count").alias("l")), "first")
        .join(parts.select(F.col("phrase").alias("last"), F.col("count").alias("r")), "last")
        .selectExpr("phrase", "a", "struct(2000000BD * a div (l + r) AS score, k, l, r) AS cut")
        .groupBy("phrase", "a")
        .agg(F.min("cut").alias("cut"))
        .select("phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def _not_contained(scored: DataFrame, phrases: DataFrame) -> DataFrame:
    """Without the phrases that mostly occur within one longer phrase."""
    inner = "flatten(transform(sequence(2, size(phrase) - 1), n -> transform(sequence(1, size(phrase) - n + 1), i -> slice(phrase, i, n))))"
    longest = (
        phrases.where("size(phrase) > 2")
        .select(F.expr(f"explode({inner})").alias("phrase"), "count")
        .groupBy("phrase")
        .agg(F.max("count").alias("within"))
    )
    return scored.join(longest, "phrase", "left").where(f"within IS NULL OR 100 * within < {CONTAINED_SHARE} * a").drop("within")


def _with_text(scored: DataFrame, words: DataFrame) -> DataFrame:
    """The phrases as text, with their language."""
    texts = (
        scored.select("phrase", F.posexplode("phrase").alias("place", "key"))
        .join(words.select("key", "lang", "word"), "key")
        .groupBy("phrase")
        .agg(F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
        .select("phrase", "lang", F.array_join("words.word", " ").alias("text"))
    )
    return scored.join(texts, "phrase").drop("phrase").withColumnRenamed("text", "phrase")


def _first_of_each(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language, ranked.

    Each part of a language keeps its own first ones, so the last sort has a
    bounded number of rows however many phrases one language has.
    """
    best = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(256))
    within_part = Window.partitionBy("lang", "part").orderBy(*best)
    first = phrases.withColumn("part", part).withColumn("rank", F.row_number().over(within_part)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("bigint"))
    return ranked.where(F.col("rank") <= top).drop("part")
