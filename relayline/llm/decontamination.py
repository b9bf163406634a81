"""Benchmark decontamination with a generalised suffix automaton.

The automaton of all benchmark items' words recognises every word sequence
that occurs in any item. Documents stream through it word by word; at each
word it knows the longest sequence ending there that an item also has. Where
that length reaches the window length, the words belong to a copied passage.

The automaton is broadcast, so its size is bounded: items are split into
blocks of at most ``block_words`` words, and documents pass through one block
after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relayline.llm.hashing import ALPHANUMERIC, hash_words, text_bytes
from relayline.llm.words import text_slices
from relayline.session import checkpoint_root

WINDOW_WORDS = 13
BLOCK_WORDS = 500_000


class SuffixAutomaton:
    """Recognises windows of items given as word-id sequences.

    A window is ``window`` consecutive words of an item; an item of fewer words
    is one window.
    """

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.items: dict[int, set[str]] = {}
        self.whole: dict[int, list[tuple[int, str]]] = {}  # short items, with their lengths
        for item, words in items:
            state, length = 0, 0
            for word in words:
                state, length = self.step(state, length, word)
                if length == window:
                    self.items.setdefault(state, set()).add(item)
            if 0 < len(words) < window:
                self.whole.setdefault(state, []).append((length, item))
        # The nearest state up the suffix links, itself included, that ends a short item.
        self.short = [-1] * len(self.next)
        for state in sorted(range(len(self.next)), key=self.length.__getitem__):
            self.short[state] = state if state in self.whole else self.short[self.link[state]] if state else -1

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._clone(last, word, known)
        state = self._state(self.length[last] + 1, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last < 0:
            self.link[state] = 0
        else:
            after = self.next[last][word]
            self.link[state] = after if self.length[after] == self.length[last] + 1 else self._clone(last, word, after)
        return state

    def _state(self, length: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(0)
        return len(self.next) - 1

    def _clone(self, last: int, word: int, of: int) -> int:
        """A shorter copy of a state, for sequences that also occur elsewhere."""
        copy = self._state(self.length[last] + 1, dict(self.next[of]))
        self.link[copy], self.link[of] = self.link[of], copy
        while last >= 0 and self.next[last].get(word) == of:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """The state and length, up to the window's, of the longest match after one more word."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        state = self.next[state].get(word, 0)
        length = length + 1 if state else 0
        if length > self.window:
            length = self.window
        while self.length[self.link[state]] >= length > 0:
            state = self.link[state]
        return state, length

    def scan(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Copied spans (first word, word after the last), joined where they overlap, and their items."""
        state, length, spans, found = 0, 0, [], set()
        for end, word in enumerate(words, 1):
            state, length = self.step(state, length, word)
            hit = 0
            if length == self.window:
                hit = length
                found |= self.items[state]
            short = self.short[state]
            while short > 0:
                for words_of_item, item in self.whole[short]:
                    if words_of_item <= length:
                        hit = max(hit, words_of_item)
                        found.add(item)
                short = self.short[self.link[short]]
            if hit:
                start = end - hit
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        return spans, found


class BenchmarkBlock:
    """One block of items, ready to scan document batches."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        _, hashes, bounds = hash_words(*text_bytes(pa.array([text for _, text in items], pa.string())), ALPHANUMERIC)
        self.vocabulary = np.unique(hashes)
        ids = np.searchsorted(self.vocabulary, hashes).tolist()
        own = [(item, ids[a:b]) for (item, _), a, b in zip(items, bounds[:-1], bounds[1:], strict=True)]
        self.shortest = min([window, *(len(words) for _, words in own if words)])
        self.automaton = SuffixAutomaton(own, window)

    def scan(self, hashes: np.ndarray, bounds: np.ndarray) -> dict[int, tuple[list[tuple[int, int]], set[str]]]:
        """Spans and items per row; rows without any are left out.

        A match lies within a run of words that items have, so only runs of
        at least the shortest window's length go through the automaton.
        """
        if not len(self.vocabulary) or not len(hashes):
            return {}
        ids = np.searchsorted(self.vocabulary, hashes)
        ids[ids == len(self.vocabulary)] = 0
        known = self.vocabulary[ids] == hashes
        edges = np.zeros(len(hashes) + 1, dtype=bool)
        edges[1:-1] = known[1:] != known[:-1]
        edges[bounds] = True
        edges = np.flatnonzero(edges)
        runs = np.flatnonzero((np.diff(edges) >= self.shortest) & known[edges[:-1]])
        rows = np.searchsorted(bounds, edges[runs], side="right") - 1
        result: dict[int, tuple[list[tuple[int, int]], set[str]]] = {}
        for run, row in zip(runs.tolist(), rows.tolist(), strict=True):
            first = int(edges[run])
            spans, items = self.automaton.scan(ids[first : edges[run + 1]].tolist())
            if spans:
                own = result.setdefault(row, ([], set()))
                shift = first - int(bounds[row])
                own[0].extend((a + shift, b + shift) for a, b in spans)
                own[1].update(items)
        return result


def find_copied_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    coverage: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Which words of each document lie in passages copied from benchmark items.

    Words are runs of letters, digits and non-ASCII characters; A-Z count as
    a-z. Returns one row per document row, in no order: the id, ``n_words``,
    ``n_hit`` (words in copied windows), ``n_items`` and ``item_ids`` (sorted)
    of the items they come from, ``items_sha256``, ``spans`` (first word and
    the one after the last) and ``contaminated``: at least one word and the
    share ``coverage`` of the words are hit.

    Null and empty texts have no words and are never contaminated; items
    without words match nothing; items that share an id count as one; a null
    item id reads as the empty string. Without items, nothing is contaminated.
    """
    spark = docs.sparkSession
    found = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).cast("string").alias("text"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<array<bigint>>").alias("spans"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    items = items.select(
        F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("item"), F.coalesce(F.col(item_text_col), F.lit("")).alias("text")
    )
    blocks = _blocks(items, block_words)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        found = _scan(found, spark.sparkContext.broadcast(BenchmarkBlock(block, window)), last=following is None)
        if following is not None:
            checkpoint_root(spark)
            found = found.checkpoint()
        block = following
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span[1] - span[0])
    return (
        found.withColumn("n_hit", n_hit)
        .withColumn("item_ids", F.array_sort("item_ids"))
        .select(
            F.col("id").alias(id_col),
            "n_words",
            "n_hit",
            F.size("item_ids").cast("bigint").alias("n_items"),
            F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
            ((F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(coverage).cast("decimal(10,6)") * F.col("n_words"))).alias("contaminated"),
            "item_ids",
            "spans",
        )
    )


def _blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of bounded size, one at a time on the driver; one empty block if there are none."""
    block, words = [], 0
    for item, text in items.toLocalIterator():
        own = len(text) // 2 + 1  # no text has more words
        if block and words + own > block_words:
            yield block
            block, words = [], 0
        block.append((item, text))
        words += own
    yield block


def _scan(found: DataFrame, block: Broadcast, last: bool) -> DataFrame:
    """Add a block's spans and items; the last scan drops the texts."""
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in found.schema if f.name != "text" or not last])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            _, hashes, bounds = hash_words(*text_bytes(batch.column("text")), ALPHANUMERIC)
            hits = block.value.scan(hashes, bounds)
            columns = {name: batch.column(name) for name in schema.names}
            columns["n_words"] = pa.array(np.diff(bounds))
            if hits:
                spans, items = columns["spans"].to_pylist(), columns["item_ids"].to_pylist()
                for row, (own_spans, own_items) in hits.items():
                    spans[row] = joined([*spans[row], *map(list, own_spans)])
                    items[row] = sorted({*items[row], *own_items})
                columns["spans"] = pa.array(spans, pa.list_(pa.list_(pa.int64())))
                columns["item_ids"] = pa.array(items, pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return found.mapInArrow(scan, schema)


def joined(spans: list[list[int]]) -> list[list[int]]:
    """Spans in order, those that touch made one."""
    result: list[list[int]] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1][1] = max(result[-1][1], end)
        else:
            result.append([start, end])
    return result


def items_digest(item_ids: Iterable[str]) -> str:
    """The digest that ``items_sha256`` holds for a set of items."""
    return hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that are not contaminated, with all their columns and whole texts."""
    bad = find_copied_passages(docs, items, id_col=id_col, **options).filter("contaminated").select(F.col(id_col).alias("_bad_id"))
    return docs.join(bad, docs[id_col].eqNullSafe(F.col("_bad_id")), "left_anti")
