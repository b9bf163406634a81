"""The digest index against a plain dictionary of texts, with repeated and broken-off batches."""

from __future__ import annotations

import random

import pytest

from relayline.llm.exact_dedup import DigestIndex
from relayline.session import unique_name

DOCS = "doc_id bigint, text string, digest string, keep_id string, batch string"


def frame(spark, rows):
    """Documents whose other columns are named like the index's own."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], DOCS)


def decisions(added):
    return sorted((r.doc_id, r.text_sha256, r.keep_id, r.group_size, r.kept) for r in added.collect())


def expected(seen, rows):
    """What a dictionary of text to kept id says about a batch; new texts are added to it."""
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    new = {text: max(ids) for text, ids in groups.items() if text not in seen}
    seen.update(new)
    return sorted((i, seen[t or ""], len(groups[t or ""]), new.get(t or "") == i) for i, t in rows)


def test_batches_get_the_decisions_of_a_dictionary(spark):
    chance = random.Random(3)
    texts = [None, "", " ", "a", "A", "a ", "é", "e\u0301", "long " * 20_000, *map(str, range(20))]
    index, seen, first = DigestIndex(spark, unique_name("digests"), buckets=4), {}, 0
    for size in (40, 1, 0, 30):
        rows = [(first + i, chance.choice(texts)) for i in range(size)]
        got = sorted((i, keep, n, kept) for i, _, keep, n, kept in decisions(index.add(frame(spark, rows))))
        assert got == expected(seen, rows)
        first += size
    assert spark.table(index.table).count() == len(seen)


def test_a_batch_added_again_gets_the_same_decisions(spark):
    index = DigestIndex(spark, unique_name("digests"), buckets=4)
    monday, tuesday = frame(spark, [(1, "a"), (2, "a"), (3, "b")]), frame(spark, [(4, "b"), (5, "c")])
    first = decisions(index.add(monday, batch="monday"))
    second = decisions(index.add(tuesday, batch="tuesday"))
    assert decisions(index.add(monday, batch="monday")) == first
    assert decisions(index.add(tuesday, batch="tuesday")) == second
    assert [r[0] for r in first + second if r[-1]] == [2, 3, 5]
    assert spark.table(index.table).count() == 3


@pytest.mark.parametrize("stored", [0, 1, 2])
def test_a_batch_that_broke_off_while_it_was_stored_can_be_added_again(spark, monkeypatch, stored):
    index = DigestIndex(spark, unique_name("digests"), buckets=4)
    docs, append = frame(spark, [(1, "a"), (2, "b"), (3, "b")]), index._append

    def break_off(fresh):
        append(fresh.orderBy("digest").limit(stored))
        raise ConnectionError("executors lost")

    with monkeypatch.context() as broken:
        broken.setattr(index, "_append", break_off)
        with pytest.raises(ConnectionError):
            index.add(docs, batch="monday")
    assert [r[0] for r in decisions(index.add(docs, batch="monday")) if r[-1]] == [1, 3]
    assert spark.table(index.table).count() == 2
