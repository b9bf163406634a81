"""Languages, source divergence and phrases against plain versions of their rules, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from relayline.llm import language_id, phrases
from relayline.llm.phrases import QuotientFilter, find_phrases, merge_counts, permute, restore
from relayline.llm.source_divergence import audit_sources

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, count BIGINT, word STRING"  # the last two clash with names used inside
ODD_TEXTS = [None, "", " \n ", "...", "É é ßx", "日本 語 😀", "a" * 3000, "A-b a_b 12 x\x00y"]


def frame(spark, rows):
    return spark.createDataFrame([(*row, 7, "x") for row in rows], SCHEMA).repartition(3)


def made_up_rows(seed, count):
    rng = random.Random(seed)
    words = ["on", "On", "tä", "by", "is", "x", "new york", "as soon as it"]
    rows = []
    for i in range(count):
        text = "".join(rng.choice(words[: rng.randint(2, 8)]) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(rng.choice([1, 10, 40])))
        rows.append((i, text, rng.choice(["en", "en", "de", None]), rng.choice(["a", "a", "b", "ç", None])))
    return [*rows, *rows[:5], *((100 + i, text, "en", "odd") for i, text in enumerate(ODD_TEXTS))]


def expected_divergence(rows, min_docs, top):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    result = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        own = {source: uses for (of, source), uses in groups.items() if of == lang}

        def shares(uses):
            size = sum(uses[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (uses[t] + 2) // size for t in kept}

        whole = shares(sum(own.values(), Counter()))
        own_shares = {source: shares(uses) for source, uses in own.items()}
        for source, p in own_shares.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), other.encode()) for other, q in own_shares.items() if other != source]
            terms = [(-((p[t] - whole[t]) ** 2 // (p[t] + whole[t])), t.encode()) for t in kept if own[source][t] and p[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return result


@pytest.mark.parametrize("min_docs, top", [(1, 10), (3, 2), (1000, 10)])
def test_source_divergence_matches_brute_force(spark, min_docs, top):
    rows = made_up_rows(3, 60)
    found = [tuple(row) for row in audit_sources(frame(spark, rows), min_docs=min_docs, top_terms=top).collect()]
    assert len(found) == len(set(found)) and set(found) == expected_divergence(rows, min_docs, top)


def test_source_divergence_of_no_documents(spark):
    assert audit_sources(frame(spark, [])).count() == 0


def expected_phrases(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        within = Counter()
        for p, a in frequent.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        within[p[i:j]] = max(within[p[i:j]], a)
        ranked = []
        for p, a in frequent.items():
            if not 100 * within[p] >= 80 * a:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, text, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.add((lang, rank, text.decode(), -a, left, right, totals[lang], -score))
    return result


@pytest.mark.parametrize("min_count, top, shard_entries", [(1, 10**6, 50), (5, 20, 1 << 20), (10**6, 5, 100)])
def test_phrases_match_brute_force(spark, monkeypatch, min_count, top, shard_entries):
    monkeypatch.setattr(phrases, "SHARD_ENTRIES", shard_entries)
    rows = made_up_rows(4, 60)
    found = [tuple(row) for row in find_phrases(frame(spark, rows), min_count=min_count, top=top).collect()]
    assert len(found) == len(set(found)) and set(found) == expected_phrases(rows, min_count, top)


def test_phrases_of_no_documents(spark):
    assert find_phrases(frame(spark, [])).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 1000])
@pytest.mark.parametrize("shard_bits", [0, 3])
def test_quotient_filters_lose_nothing(size, shard_bits):
    rng = np.random.default_rng(size)
    ids = rng.integers(0, 1 << 64, (size, 3), dtype=np.uint64)
    ids[: size // 2, 1:] = ids[0, 1:]
    keys = permute(ids)
    assert (restore(keys) == ids).all()
    keys[: size // 4, 0] = keys[0, 0]  # different phrases whose first numbers are alike
    keys, counts = merge_counts(np.concatenate([keys, keys]), rng.integers(1, 400, 2 * size))
    read = [filled.read(shard, shard_bits) for shard, filled in phrases._shards_of(keys, counts, shard_bits)]
    assert (np.concatenate([k for k, _ in read]) == keys).all() and (np.concatenate([c for _, c in read]) == counts).all()


def test_languages_of_held_out_texts_are_found(spark):
    rng = random.Random(5)
    parts = {"en": ["th", "ing", "er", "ou"], "de": ["sch", "ung", "ü", "ei"], "fr": ["eau", "é", "qu", "oi"]}

    def text(lang, words):
        return " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(words))

    network = language_id.train([(lang, text(lang, rng.choice([3, 60]))) for lang in parts for _ in range(80)], steps=300)
    rows = [(i, text(lang, rng.choice([3, 40, 4000])), lang, None) for i, lang in enumerate(["en", "de", "fr"] * 20)]
    odd = [(100, None, None, None), (101, "", "en", None), (102, "12 :-) 3", "en", None)]
    found = language_id.identify_languages(frame(spark, rows + odd), network).collect()
    assert sum(row["lang_pred"] == row["lang"] for row in found if row["doc_id"] < 100) >= 58
    assert all(0 <= row["score"] <= 1 for row in found)
    assert {(row["lang_pred"], row["score"]) for row in found if row["doc_id"] >= 100} == {("und", 0.0)}


def test_every_byte_of_a_text_is_in_a_window():
    lengths = np.array([0, 1, language_id.WINDOW_BYTES, language_id.WINDOW_BYTES + 1, 5000])
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    spans, rows = language_id.text_windows(offsets)
    covered = [set() for _ in lengths]
    for (start, end), row in zip(spans, rows, strict=True):
        assert offsets[row] <= start < end <= offsets[row + 1]
        covered[row] |= set(range(start, end))
    assert [len(c) for c in covered] == lengths.tolist()


def test_gradients_match_small_changes():
    rng = np.random.default_rng(6)
    network = language_id.ByteNetwork.new(["a", "b", "c"], rng)
    for name in ("bytes", "filters", "bias", "out", "out_bias"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    windows, labels = rng.integers(1, 20, (8, 30)), rng.integers(0, 3, 8)

    def loss():
        return -np.log(network.probabilities(windows)[np.arange(8), labels]).mean()

    for parameter, gradient in zip(network.parameters(), network.gradients(windows, labels), strict=True):
        for _ in range(4):
            at = np.unravel_index(np.abs(gradient).argmax() if _ == 0 else rng.integers(gradient.size), gradient.shape)
            old = parameter[at]
            parameter[at] = old + 1e-6
            up = loss()
            parameter[at] = old - 1e-6
            assert abs((up - loss()) / 2e-6 - gradient[at]) < 1e-4
            parameter[at] = old


def test_languages_without_examples(spark):
    docs = frame(spark, [(1, "text", None, None), (2, None, "en", None)])
    network = language_id.train(language_id.labelled_sample(docs))
    assert {row["lang_pred"] for row in language_id.identify_languages(docs, network).collect()} == {"und"}
