"""Language identification with a small convolutional network over bytes.

A text is cut into windows of fixed length. Filters of several widths slide
over a window's bytes, each keeps its strongest response, and a softmax layer
turns these into a probability per language. A text's probabilities are the
mean over all its windows, so every byte counts, however long it is.

The network is trained with numpy on a bounded, balanced sample of labelled
texts and has some thousand weights; tasks get it as part of their function.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from relayline.llm.hashing import text_bytes
from relayline.llm.words import text_slices

WINDOW_BYTES = 192
WIDTHS = (2, 3, 4)
FILTERS = 16
BYTE_VALUES = 6
TEXTS_PER_LANG = 500
WINDOWS_PER_TEXT = 6
STEPS = 300
UNKNOWN = "und"
LETTER = r"\p{L}"

# Windows that pass through the network at a time; bounds its working arrays.
WINDOWS_AT_ONCE = 64


# Which weights each filter has: those beyond its width are none.
_WITHIN = np.concatenate([np.repeat(np.arange(max(WIDTHS)) < width, BYTE_VALUES)[:, None].repeat(FILTERS, axis=1) for width in WIDTHS], axis=1)


@dataclass
class ByteNetwork:
    """``bytes``: values of every byte; ``filters``: a column per filter; ``out``: the softmax layer."""

    langs: list[str]
    bytes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def new(cls, langs: list[str], rng: np.random.Generator) -> ByteNetwork:
        def weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

        return cls(
            langs,
            rng.normal(0, 1, (256, BYTE_VALUES)).astype(np.float32),
            weights(*_WITHIN.shape) * _WITHIN,
            np.zeros(_WITHIN.shape[1], np.float32),
            weights(_WITHIN.shape[1], len(langs)),
            np.zeros(len(langs), np.float32),
        )

    def parameters(self) -> list[np.ndarray]:
        return [self.bytes, self.filters, self.bias, self.out, self.out_bias]

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """How every filter responds at every place of every window."""
        values = self.bytes[windows].reshape(len(windows), -1)
        patches = sliding_window_view(values, len(self.filters), axis=1)[:, ::BYTE_VALUES]
        return (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(len(windows), -1, self.filters.shape[1])

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return softmax(np.maximum(self.responses(windows).max(axis=1) + self.bias, 0) @ self.out + self.out_bias)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy, for ``parameters`` in their order."""
        responses = self.responses(windows)
        places = responses.argmax(axis=1)
        tops = np.take_along_axis(responses, places[:, None], axis=1)[:, 0] + self.bias
        features = np.maximum(tops, 0)
        error = softmax(features @ self.out + self.out_bias)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.out.T) * (tops > 0)
        # Only the bytes under each filter's strongest response take part.
        under = np.take_along_axis(windows[:, None], places[:, :, None] + np.arange(max(WIDTHS)), axis=2)
        patches = self.bytes[under].reshape(*places.shape, -1)
        of_filters = np.einsum("nfp,nf->pf", patches, back) * _WITHIN
        of_bytes = np.zeros_like(self.bytes)
        np.add.at(of_bytes, under.reshape(-1), (back[:, :, None] * self.filters.T).reshape(-1, BYTE_VALUES))
        return [of_bytes, of_filters, back.sum(axis=0), features.T @ error, error.sum(axis=0)]


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def text_windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of the windows that cover every text, and each window's row.

    The last window of a longer text reaches back to be full; only texts
    shorter than a window have a short one. Empty texts have none.
    """
    lengths = np.diff(offsets)
    per_row = -(-lengths // WINDOW_BYTES)
    rows = np.repeat(np.arange(len(lengths)), per_row)
    number = np.arange(len(rows)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    ends = np.minimum(offsets[rows] + (number + 1) * WINDOW_BYTES, offsets[rows + 1])
    return np.stack([np.maximum(ends - WINDOW_BYTES, offsets[rows]), ends], axis=1), rows


def window_bytes(data: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """The windows' bytes; short ones are filled up with zeros."""
    at = spans[:, :1] + np.arange(WINDOW_BYTES)
    return np.where(at < spans[:, 1:], data[np.minimum(at, len(data) - 1)], 0)


def train(texts: list[tuple[str, str]], seed: int = 0, steps: int = STEPS) -> ByteNetwork:
    """Fit a network to (language, text) pairs with Adam."""
    rng = np.random.default_rng(seed)
    langs = sorted({lang for lang, _ in texts})
    network = ByteNetwork.new(langs, rng)
    data, offsets = text_bytes(pa.array([text for _, text in texts], pa.string()))
    spans, rows = text_windows(offsets)
    if not len(spans):
        return network
    chosen = rng.permutation(len(spans))
    # The first windows of each text in random order, so long texts don't outweigh the others.
    chosen = chosen[np.argsort(rows[chosen], kind="stable")]
    place = np.arange(len(chosen)) - np.searchsorted(rows[chosen], rows[chosen])
    spans, rows = spans[chosen[place < WINDOWS_PER_TEXT]], rows[chosen[place < WINDOWS_PER_TEXT]]
    labels = np.searchsorted(langs, [lang for lang, _ in texts])[rows]
    means = [np.zeros_like(p) for p in network.parameters()]
    squares = [np.zeros_like(p) for p in network.parameters()]
    for step in range(1, steps + 1):
        batch = rng.integers(0, len(spans), 128)
        part = spans[batch]
        # Some windows are cut short, so that the network learns short texts too.
        short = rng.random(len(batch)) < 0.3
        part[short, 1] = np.minimum(part[short, 1], part[short, 0] + rng.integers(8, WINDOW_BYTES, short.sum()))
        rate = 0.01 * (1 - step / (steps + 1))
        for p, gradient, mean, square in zip(network.parameters(), network.gradients(window_bytes(data, part), labels[batch]), means, squares, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return network


def labelled_sample(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", per_lang: int = TEXTS_PER_LANG) -> list[tuple[str, str]]:
    """(Language, passage) of up to ``per_lang`` texts of each language.

    Texts are chosen by their hash, and so is the place of the passage. Rows
    without a language or a letter are no examples.
    """
    size = WINDOW_BYTES * WINDOWS_PER_TEXT
    start = F.pmod("key", F.greatest(F.length("text") - size, F.lit(0)) + 1) + 1
    chosen = (
        docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key"))
        .where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER))
        .select("lang", F.col("text").substr(start.cast("int"), F.lit(size)).alias("text"), "key")
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("key", "text")))
        .where(F.col("place") <= per_lang)
    )
    return sorted((row["lang"], row["text"]) for row in chosen.select("lang", "text").toLocalIterator())


def identify_languages(docs: DataFrame, network: ByteNetwork, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, a language of the network, and ``score``, its probability.

    Texts without any letter, null and empty ones included, are ``und`` with
    score 0, and so is every text if the network knows no language. Existing
    columns of these names are replaced.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = text_slices(pa.RecordBatch.from_arrays([texts], names=["text"]))
            means = np.concatenate([_mean_probabilities(network, *text_bytes(part.column("text"))) for part in parts])
            langs = pa.array(network.langs, pa.string()).take(pa.array(means.argmax(axis=1)))
            yield pa.StructArray.from_arrays([langs, pa.array(means.max(axis=1))], names=["lang", "score"])

    has_letter = F.coalesce(F.col(text_col).rlike(LETTER), F.lit(False))
    found = predict(F.col(text_col)) if network.langs else F.lit(None).cast("struct<lang: string, score: double>")
    return docs.withColumns({
        "lang_pred": F.coalesce(F.when(has_letter, found["lang"]), F.lit(UNKNOWN)),
        "score": F.coalesce(F.when(has_letter, found["score"]), F.lit(0.0)),
    })


def _mean_probabilities(network: ByteNetwork, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each row's mean over its windows; zeros for rows without any."""
    spans, rows = text_windows(offsets)
    sums = np.zeros((len(offsets) - 1, len(network.langs)))
    for at in range(0, len(spans), WINDOWS_AT_ONCE):
        part = slice(at, at + WINDOWS_AT_ONCE)
        own, first = np.unique(rows[part], return_index=True)
        sums[own] += np.add.reduceat(network.probabilities(window_bytes(data, spans[part])), first)
    return sums / np.maximum(np.bincount(rows, minlength=len(sums)), 1)[:, None]
