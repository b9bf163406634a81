"""Token-id files: one zstandard frame per document, with a seek table.

A file holds, in document order, an independent frame per document with its
ids as little-endian unsigned 32-bit integers; then a skippable frame with the
document ids; then the seek table of the public zstandard seekable format: per
frame its compressed size, its size and a checksum (the low 32 bits of XXH64).
Any zstandard tool can unpack the whole file, and a reader that wants a few
documents reads the table and only their frames.

Files are written to names that no other attempt uses, and a Parquet manifest
lists those of the attempts that succeeded, so lost executors and repeated
tasks neither lose nor repeat a document.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relayline.session import qualified_path

SKIPPABLE_IDS = 0x184D2A50
SKIPPABLE_SEEK_TABLE = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
NO_ID = -(1 << 63)  # stands for a null document id

SHARD_SCHEMA = "shard INT, file STRING, documents BIGINT, tokens BIGINT"


class TextEncoder:
    """Encodes whole texts with a ``tokenizers`` byte-level BPE file.

    Such a tokenizer never joins characters across a single space between two
    words, nor across the last line break before a word or from letters to signs,
    so each distinct word is encoded once and reused; the ids equal those of
    encoding the whole text. Texts with other runs of white space go to the
    tokenizer whole. ``max_words`` bounds the words kept for reuse; those not
    seen for long make room first.
    """

    _LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
    _MARKED = re.compile(rf"([{_LETTERS}]+)([!-/:-@\[-`{{-~]+)")
    _BROKEN = re.compile(rf"(\S+)\n(\n*)([{_LETTERS}]\S*)")

    def __init__(self, path: str, max_words: int = 1_400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        # Ids of words that follow a space, empty if white space touches that space.
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # Ids of words that start a text or a line.
        self.first_words: dict[str, bytes] = {}
        self.marks = functools.lru_cache(10_000)(self._ids)
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.leads = {" ": np.array([token.startswith("Ġ") for token in tokens]), "\n": np.array([token == "Ċ" for token in tokens])}

    def _ids(self, text: str) -> bytes:
        return self._array(text).tobytes()

    def _array(self, text: str) -> np.ndarray:
        # The batch call without offsets is the library's fastest.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self.words) > self.max_words // 2:
            self.words, self.older = {}, self.words
            self.first_words.clear()
        split = pc.split_pattern(texts, " ")
        bounds = split.offsets.to_numpy()
        first = bounds[:-1]
        later = np.ones(len(split.values), bool)
        later[first] = False
        coded = split.values.filter(pa.array(later)).dictionary_encode()
        ids = self._ids_of(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        order = np.empty(len(later), np.int64)
        order[later], order[first] = coded.indices.to_numpy(), len(ids) + np.arange(len(texts))
        ids += [self._first(word) if more else b"" for word, more in zip(split.values.take(pa.array(first)).to_pylist(), np.diff(bounds) > 1, strict=True)]

        joined = pa.array(ids, pa.large_binary()).take(pa.array(order))
        ends, data = np.frombuffer(joined.buffers()[1], np.int64)[: len(joined) + 1], memoryview(joined.buffers()[2] or b"")
        uneven = np.zeros(len(texts), bool)
        uneven[np.searchsorted(bounds, np.flatnonzero(np.diff(ends) == 0), "right") - 1] = True
        cuts = ends[bounds].tolist()
        return [self._ids(texts[i].as_py()) if whole else bytes(data[cuts[i] : cuts[i + 1]]) for i, whole in enumerate(uneven.tolist())]

    def _first(self, word: str) -> bytes:
        if word not in self.first_words:
            self.first_words[word] = b"" if word[-1:].isspace() else self._ids(word)
        return self.first_words[word]

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """The ids of words that follow a space, after learning those that are new."""
        found = list(map(self.words.get, words))
        unknown = [i for i, ids in enumerate(found) if ids is None]
        self._learn([words[i] for i in unknown])
        for i in unknown:
            found[i] = self.words[words[i]]
        return found

    def _learn(self, unknown: list[str]) -> None:
        whole, broken = [], {}
        for word in unknown:
            if word in self.older:
                self.words[word] = self.older[word]
            elif not word or word[0].isspace() or word[-1].isspace():
                self.words[word] = b""
            elif "\n" in word and (match := self._BROKEN.fullmatch(word)):
                broken[word] = match.groups()
            else:
                whole.append(word)
        self._learn_after(" ", self.words, whole + [line_end for line_end, _, _ in broken.values()])
        self._learn_after("\n", self.first_words, [line_start for _, _, line_start in broken.values()])
        for word, (line_end, blank, line_start) in broken.items():
            self.words[word] = self.words[line_end] + self.marks(blank) + self.marks("\n") + self.first_words[line_start]

    def _learn_after(self, lead: str, known: dict[str, bytes], words: list[str]) -> None:
        """Add the ids of words that follow a space or a line break, without those of the line break."""
        marked, rest = {}, {}
        for word in words:
            if match := self._MARKED.fullmatch(word):
                marked[word] = match.groups()
                word = match[1]
            if word not in known:
                rest[word] = None
        for some in itertools.batched(rest, 1000):
            ids = self._array(lead + lead.join(some))
            starts = (np.flatnonzero(self.leads[lead][ids]) * 4).tolist()
            data, skip = ids.tobytes(), 4 * (lead == "\n")
            known.update(zip(some, (data[a + skip : b] for a, b in zip(starts, [*starts[1:], len(data)], strict=True)), strict=True))
        for word, (stem, signs) in marked.items():
            known[word] = known[stem] + self.marks(signs)


_encoders: dict[str, TextEncoder] = {}


def _encoder(path: str) -> TextEncoder:
    """One encoder per Python worker, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


class SeekableWriter:
    """Writes one token file."""

    def __init__(self, stream, level: int = 1):
        self.stream, self.pack = stream, zstandard.ZstdCompressor(level=level).compress
        self.doc_ids: list[int] = []
        self.table: list[bytes] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.pack(ids)
        self.stream.write(frame)
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.table.append(struct.pack("<III", len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.tokens += len(ids) // 4

    def close(self) -> None:
        packed = self.pack(np.array(self.doc_ids, dtype="<i8").tobytes())
        self.stream.write(struct.pack("<II", SKIPPABLE_IDS, len(packed)) + packed)
        self.table.append(struct.pack("<III", len(packed) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        table = b"".join(self.table)
        self.stream.write(struct.pack("<II", SKIPPABLE_SEEK_TABLE, len(table) + 9) + table)
        self.stream.write(struct.pack("<IBI", len(self.table), 0x80, SEEKABLE_MAGIC))
        self.stream.close()


class SeekableReader:
    """Reads documents of one token file by their position."""

    def __init__(self, source: pa.NativeFile):
        self.source, self.unpack = source, zstandard.ZstdDecompressor().decompress
        end = source.size()
        source.seek(end - 9)
        frames, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE_MAGIC or not flags & 0x80:
            raise ValueError("not a seekable token file with checksums")
        source.seek(end - 9 - 12 * frames)
        table = np.frombuffer(source.read(12 * frames), dtype="<u4").reshape(frames, 3)
        self.offsets = np.concatenate(([0], np.cumsum(table[:, 0], dtype=np.int64)))
        self.sizes, self.checksums = table[:-1, 1], table[:-1, 2]
        source.seek(int(self.offsets[-2]) + 8)
        self.doc_ids = np.frombuffer(self.unpack(source.read(int(table[-1, 0]) - 8)), dtype="<i8")

    def __len__(self) -> int:
        return len(self.sizes)

    def read(self, position: int) -> bytes:
        """The ids of one document; only its frame is read and unpacked."""
        self.source.seek(int(self.offsets[position]))
        ids = self.unpack(self.source.read(int(self.offsets[position + 1] - self.offsets[position])))
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != self.checksums[position]:
            raise ValueError(f"checksum of document {position} does not match")
        return ids


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, append ``end_id``, and write token files.

    Documents go to the files in ascending id order (nulls first; rows that
    share an id in any order), file after file. ``folder`` must be shared
    storage; it gets the files and the manifest, which is returned. A null or
    empty text has the end id alone. An empty table gives an empty manifest.
    ``tokenizer_file`` must exist on every executor.
    """
    target = qualified_path(docs.sparkSession, folder)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        writer, end = None, struct.pack("<I", end_id)
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).fill_null("")
            for at in range(0, len(ids), 500):
                if writer is None:
                    files, path = fs.FileSystem.from_uri(target)
                    files.create_dir(f"{path}/files", recursive=True)
                    name = f"files/{uuid.uuid4().hex}.ids.zst"
                    writer = SeekableWriter(files.open_output_stream(f"{path}/{name}", compression=None))
                for doc_id, own in zip(ids[at : at + 500], _encoder(tokenizer_file).encode(texts.slice(at, 500)), strict=True):
                    writer.add(doc_id, own + end)
        if writer is not None:
            writer.close()
            row = [TaskContext.get().partitionId(), name, len(writer.doc_ids), writer.tokens]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.string(), pa.int64(), pa.int64()), strict=True)],
                names=["shard", "file", "documents", "tokens"],
            )

    ordered = (
        docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
    )
    ordered.mapInArrow(write, SHARD_SCHEMA).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(SHARD_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """The documents of token files, read back frame by frame.

    Returns per document its id, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` (of the ids as stored) and, if asked for, the
    ids themselves. A frame that fails its checksum raises.
    """
    source = qualified_path(spark, folder)
    manifest = spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/manifest")
    # One row per file, so the single-partition window stays small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    fields = [
        T.StructField(id_col, T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ]
    if with_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.LongType())))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                files, path = fs.FileSystem.from_uri(source)
                with files.open_input_file(f"{path}/{file}") as stream:
                    reader = SeekableReader(stream)
                    for at in range(0, len(reader), 1000):
                        own = [reader.read(k) for k in range(at, min(at + 1000, len(reader)))]
                        counts = np.array([len(ids) // 4 for ids in own], dtype=np.int64)
                        starts = start + np.cumsum(counts) - counts
                        doc_ids = reader.doc_ids[at : at + len(own)]
                        columns = [
                            pa.array(doc_ids, mask=doc_ids == NO_ID),
                            pa.array(starts),
                            pa.array(counts),
                            pa.array([zlib.crc32(ids) for ids in own], pa.int64()),
                        ]
                        if with_ids:
                            columns.append(pa.array([np.frombuffer(ids, "<u4").astype(np.int64) for ids in own], pa.list_(pa.int64())))
                        start += int(counts.sum())
                        yield pa.RecordBatch.from_arrays(columns, names=[field.name for field in fields])

    tasks = max(1, manifest.count())
    return shards.repartition(tasks).mapInArrow(read, T.StructType(fields))
