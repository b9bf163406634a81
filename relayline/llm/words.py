"""Counting the words of a text column per group of rows.

Words are hashed and counted a slice of a record batch at a time with numpy;
only the distinct words of a slice become strings. Slices are cut by bytes, so
memory is bounded by the slice size and the longest text, not by the batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayline.llm.hashing import hash_words, text_bytes

SLICE_BYTES = 8 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch, in order, whose texts hold about ``size`` bytes each."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size)) + 1
    edges = [0, *cuts.tolist(), batch.num_rows]
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def word_texts(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> pa.Array:
    """The words that begin at the bytes ``starts``, with A-Z lower-cased."""
    gaps = np.append(np.flatnonzero(codes[data] == 0), len(data))
    ends = np.minimum(gaps[np.searchsorted(gaps, starts)], offsets[np.searchsorted(offsets, starts, side="right")])
    bounds = np.concatenate(([0], np.cumsum(ends - starts)))
    taken = np.repeat(starts - bounds[:-1], ends - starts) + np.arange(bounds[-1])
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(_LOWER[data[taken]])]
    return pa.StringArray.from_buffers(len(starts), *buffers[1:])


def count_words(docs: DataFrame, by: list[str], codes: np.ndarray, text_col: str = "text") -> DataFrame:
    """Occurrences of every word in every group of rows alike in the text columns ``by``.

    ``codes`` says which bytes make up words (see ``byte_codes``). Returns the
    columns of ``by`` (null: empty), ``word``, ``count`` and ``docs``, the rows
    that hold the word. Null texts have no words.
    """
    schema = ", ".join(f"`{name}` string" for name in by) + ", word string, count bigint, docs bigint"

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield _count_slice(part, by, codes)

    chosen = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in by]
    parts = docs.select(*chosen, F.col(text_col).cast("string").alias("text")).mapInArrow(count, schema)
    return parts.groupBy(*by, "word").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _count_slice(part: pa.RecordBatch, by: list[str], codes: np.ndarray) -> pa.RecordBatch:
    groups = np.zeros(part.num_rows, dtype=np.int64)
    for name in by:
        coded = part.column(name).dictionary_encode()
        groups = groups * len(coded.dictionary) + coded.indices.to_numpy(zero_copy_only=False)
    # With the rows of a group side by side, equal words sorted stably are in order of group and row.
    by_group = np.argsort(groups, kind="stable")
    part, groups = part.take(pa.array(by_group)), groups[by_group]
    data, offsets = text_bytes(part.column("text"))
    starts, hashes, bounds = hash_words(data, offsets, codes)
    rows = np.repeat(np.arange(part.num_rows), np.diff(bounds))
    order = np.argsort(hashes, kind="stable")
    hashes, rows = hashes[order], rows[order]
    new_row = np.ones(len(order), dtype=bool)
    new_row[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    new_group = new_row.copy()
    new_group[1:] &= (hashes[1:] != hashes[:-1]) | (groups[rows[1:]] != groups[rows[:-1]])
    first = np.flatnonzero(new_group)
    columns = [part.column(name).take(pa.array(rows[first])) for name in by]
    columns.append(word_texts(data, offsets, starts[order[first]], codes))
    columns.append(pa.array(np.diff(np.append(first, len(order)))))
    columns.append(pa.array(np.add.reduceat(new_row, first, dtype=np.int64) if len(first) else np.zeros(0, np.int64)))
    return pa.RecordBatch.from_arrays(columns, names=[*by, "word", "count", "docs"])
