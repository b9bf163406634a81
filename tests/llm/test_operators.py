"""Every training-data operator against a plain version of its rule, on small rows made up for the tests."""

import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from relayline.llm import (
    decontamination, exact_dedup, licenses, main_text, near_duplicates, personal_data, quality, token_files, url_filter,
)
from relayline.session import new_work_dir, unique_name

SCHEMA = "doc_id BIGINT, text STRING, n BIGINT, id STRING"  # n and id clash with names used inside


def frame(spark, texts):
    return spark.createDataFrame([(i, text, 7, "x") for i, text in texts], SCHEMA).repartition(3)


def made_up_texts(seed=1, count=60):
    """Invented texts with exact copies, near copies, odd white space and odd rows."""
    rng = random.Random(seed)
    words = [a + b for a in ("ab", "Ce", "dß", "é", "1") for b in ("on", "is", "ta,", "x.")]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 30, 200]))) for _ in range(count)]
    for _ in range(count // 3):
        own = rng.choice(texts).split(" ")
        own[rng.randrange(len(own))] = "changed"
        texts.append(rng.choice([" ", "\n", "  "]).join(own))
    return list(enumerate([*texts, *texts[:5], None, "", " \n ", "a" * 3000, "日本 語 😀"]))


def test_exact_dedup_keeps_the_largest_id_across_batches(spark):
    index = exact_dedup.DigestIndex(spark, unique_name("digests"), buckets=4)
    first = {row["doc_id"]: row for row in index.add(frame(spark, [(1, "a"), (2, "a"), (3, None), (4, "")])).collect()}
    assert [(i, first[i]["keep_id"], first[i]["group_size"], first[i]["kept"]) for i in first] == [
        (i, {1: 2, 2: 2, 3: 4, 4: 4}[i], 2, i in (2, 4)) for i in first
    ]
    assert first[1]["text_sha256"] == hashlib.sha256(b"a").hexdigest()
    second = {row["doc_id"]: (row["keep_id"], row["kept"]) for row in index.add(frame(spark, [(5, "a"), (6, "b")])).collect()}
    assert second == {5: (2, False), 6: (6, True)}
    assert index.add(frame(spark, [])).count() == 0


def test_one_row_of_each_text_stays_when_ids_repeat(spark):
    docs = frame(spark, [(1, "a"), (1, "a"), (1, "b"), (2, "b"), (1, "c"), (None, "d"), (None, "d"), (3, None), (3, "")])
    kept = exact_dedup.drop_exact_copies(exact_dedup.DigestIndex(spark, unique_name("digests"), buckets=4), docs)
    assert kept.columns == docs.columns
    assert sorted((row["text"] or "", row["doc_id"]) for row in kept.collect()) == [("", 3), ("a", 1), ("b", 2), ("c", 1), ("d", None)]


def test_token_files_hold_what_the_tokenizer_gives(spark):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = made_up_texts()
    folder = new_work_dir(spark, "tokens")
    token_files.write_token_files(frame(spark, texts), folder, path)
    tokenizer = token_files.TextEncoder(path).tokenizer
    start = 0
    rows = sorted(token_files.read_token_files(spark, folder, with_ids=True).collect())
    for (doc_id, text), row in zip(texts, rows, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert tuple(row)[:4] == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) and row["ids"] == ids
        start += len(ids)


def test_words_around_line_breaks_and_signs_are_encoded_once():
    import os

    encoder = token_files.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    words = ["apple", "don't", "Größe", "x1", "<|endoftext|>", "ж"]
    pairs = [f"so {a}{signs}{breaks}{b} on" for a in words for b in words for signs in ("", ".", "?!", "'") for breaks in ("\n", "\n\n", "\n\n\n")]
    texts = [*pairs, "", "\n", "a\n", "a \nb", "a\n b", "a  b", "a\r\nb c", "a b\n"]
    expected = [np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert encoder.encode(pa.array(texts)) == expected

    given, array = [], encoder._array
    encoder._array = lambda text: given.append(text) or array(text)
    stems = ["".join(letters) for letters in itertools.product("abcdef", repeat=2)]
    encoder.encode(pa.array(["so " + " ".join(f"{a}.\n{b}," for a in stems for b in stems)]))
    # The text has over 10,000 characters, but only 36 different words.
    assert sum(map(len, given)) < 500


def test_decontamination_matches_brute_force_in_any_blocks(spark):
    rng = random.Random(2)
    texts = [(i, " ".join(rng.choices("abcde", k=40))) for i in range(60)] + [(98, None), (99, "")]
    items = [(str(i), " ".join(rng.choices("abcde", k=rng.choice([3, 6, 9])))) for i in range(12)] + [("none", ""), (None, None)]
    table = spark.createDataFrame(items, "item_id STRING, text STRING")
    expected = {}
    for i, text in texts:
        words, hit, found = (text or "").split(), set(), set()
        for item, passage in items:
            own = (passage or "").split()
            for k in range(max(1, len(own) - 4) if own else 0):
                window = own[k : k + 5]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(item)
        expected[i] = (len(words), len(hit), sorted(found))
    for block_words in (10_000, 15):
        result = decontamination.find_copied_passages(frame(spark, texts), table, window=5, block_words=block_words)
        assert {row["doc_id"]: (row["n_words"], row["n_hit"], row["item_ids"]) for row in result.collect()} == expected


def test_near_duplicates_match_brute_force(spark):
    texts = made_up_texts(3, 150)
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("C", "c"))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    result = near_duplicates.near_duplicate_groups(frame(spark, texts)).collect()
    assert {tuple(row) for row in result} == {(i, len(sets[i]), group[i]) for i in sets}
    assert near_duplicates.near_duplicate_groups(frame(spark, [])).count() == 0


def test_comparisons_grow_with_the_copies_of_a_text_not_with_their_pairs(spark, monkeypatch):
    # An invented text, copied with three words changed each time and once with one: only that copy is similar to all.
    rng, copies, compared = random.Random(5), 200, []
    original = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(copies):
        own = list(original)
        for part in range(1 if i == 70 else 3):
            own[60 * part + rng.randrange(10, 50)] = f"changed{i}x{part}"
        texts.append((i, " ".join(own)))
    verified = near_duplicates.verified
    monkeypatch.setattr(near_duplicates, "verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    result = near_duplicates.near_duplicate_groups(frame(spark, texts)).collect()
    assert {row["component_id"] for row in result} == {0} and len(result) == copies
    assert sum(compared) < 3 * copies


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = (
        "<html><head><title>t</title><style>p{}</style></head><body><div class='menu'><a href=x>Home</a></div><div id=content><h1>A &amp; B</h1>"
        "<p>First  long\nparagraph of the <b>article</b>.<p>Second.<script>var a='</p>'</script></div>"
        "<div class='comments'><p>Nice read</p></div><div class='cookie-notice'>We use cookies</div><footer>end</footer>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id BIGINT, url STRING, html STRING")
    result = {row["page_id"]: row["text"] for row in main_text.extract_main_text(pages).collect()}
    assert result == {1: "A & B\nFirst long paragraph of the article.\nSecond.", 2: "", 3: ""}


@pytest.mark.parametrize("inner", ["<article>{}</article>", "<main>{}</main>", "<div class='text'>{}</div>"])
@pytest.mark.parametrize(
    "wrapper",
    ["<div class='layout has-sidebar'>{}</div>", "<div id='no-sidebar'>{}</div>", "<form id='page'><div class='with-comments'>{}</div></form>"],
)
def test_main_text_keeps_articles_in_marked_wrappers(wrapper, inner):
    article = inner.format("<h1>Title</h1><p>First paragraph.<p>Second paragraph.")
    page = wrapper.format(article + "<div class='sidebar'><p>About us</div>") + f"<div id='comments'><article>{'Nice read. ' * 90}</article></div>"
    assert main_text.extract(f"<body><div class='menu'><a href=x>Home</a></div>{page}") == "Title\nFirst paragraph.\nSecond paragraph."


@pytest.mark.parametrize("box", ["article", "main", "div"])
def test_main_text_keeps_lists_of_links_within_the_article(box):
    links = [f"<a href={name}>{name} and more</a>" for name in "ABC"]
    listed = "".join(f"<li>{link}" for link in links)
    page = (
        f"<body><ul>{listed}</ul><{box}><h1>Title</h1><p>A first paragraph of some length.<p>{', '.join(links)}</p><p>Another paragraph of text.</p>"
        f"<section><h2>Sources</h2><ol>{listed}</ol></section></{box}><div><ul>{listed}</ul></div>"
    )
    names = [f"{name} and more" for name in "ABC"]
    assert main_text.extract(page).split("\n") == [
        "Title", "A first paragraph of some length.", ", ".join(names), "Another paragraph of text.", "Sources", *names
    ]


def test_quality_sample_drops_what_resembles_bad_rows(spark):
    rng = random.Random(4)
    good = [(i, " ".join(rng.choices(["calm", "tree", "river", "stone"], k=30))) for i in range(300)]
    bad = [(i, " ".join(rng.choices(["calm", "tree", "junk", "spam"], k=30))) for i in range(300, 400)]
    labels = spark.createDataFrame([(i, int(i < 300), 0) for i in range(0, 400, 2)], "doc_id BIGINT, quality INT, toxic INT")
    kept = {row["doc_id"] for row in quality.sample_by_importance(frame(spark, good + bad), labels).collect()}
    assert len(kept & {i for i, _ in good}) >= 290 and len(kept & {i for i, _ in bad}) <= 5
    assert quality.sample_by_importance(frame(spark, good), labels, k=17).count() == 17


def test_url_rules_and_templates(spark):
    rules = [url_filter.Rule("org", "/", "allow"), url_filter.Rule("a.org", "/x/", "block")]
    urls = ["HTTP://W.A.org/x/1?q", "http://b.org", "http://a.org/y#z", "no url", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id BIGINT, url STRING")
    rows = {row["page_id"]: tuple(row)[1:5] for row in url_filter.judge_urls(pages, rules).collect()}
    assert rows == {
        0: ("w.a.org", "/x/1", "a.org/x/", "block"), 1: ("b.org", "", None, "allow"), 2: ("a.org", "/y", "org/", "allow"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
    }
    known = spark.range(200).select("id", F.concat(F.lit("http://h.com/"), F.when(F.col("id") % 2 == 0, "bad/").otherwise("ok/"), "id").alias("url"))
    label = F.when(F.col("id") < 150, (F.col("id") % 2 == 0).cast("int"))
    judged = url_filter.judge_urls(known, [], id_col="id", label=label).collect()
    assert all((row["verdict"] == "block") == (row["id"] % 2 == 0) for row in judged)


def test_licence_notices_are_found_despite_changes(spark):
    text = "é x. This work is licensed under GNU General Public License, version 3. y"  # one word of the notice is missing
    rows = licenses.find_licenses(frame(spark, [(1, text), (2, None), (3, "License")])).collect()
    assert [(row["doc_id"], row["license"], text[row["start"] : row["end"]]) for row in rows] == [
        (1, "GPL-3.0", "This work is licensed under GNU General Public License, version 3")
    ]


def test_every_licence_template_is_found_under_its_own_name(spark):
    texts = [f"Some words. {notice} More words." for _, notice in licenses.TEMPLATES]
    rows = licenses.find_licenses(frame(spark, list(enumerate(texts)))).collect()
    assert sorted((row["doc_id"], row["license"]) for row in rows) == [(i, name) for i, (name, _) in enumerate(licenses.TEMPLATES)]


def test_related_licences_are_told_apart(spark):
    texts = {
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License, version 9.": ["GPL"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": ["CC-BY-SA-3.0"],
        "This work is licensed under the GNU Public License, version 3.": ["GPL-3.0"],
        "This work is licensed under the General Public License, version 3.": ["GPL-3.0"],
        "This work is licensed under the Example Public License.": [],
        "Released under the Example License.": [],
        "Licensed under the Apache License, Version 2": ["Apache-2.0"],
    }
    rows = licenses.find_licenses(frame(spark, list(enumerate(texts)))).collect()
    assert [[row["license"] for row in rows if row["doc_id"] == i] for i in range(len(texts))] == list(texts.values())


def test_personal_data_formats_and_learned_context(spark):
    # Invented addresses and numbers.
    seeds = [(i, f"é please call number +1 (200) 555-01{i:02d} or write to a{i}@b.example") for i in range(30)]
    texts = [*seeds, (90, "please call number 0200/5550199 now"), (91, None), (92, "1.2.3.4 and 1.2.3.400 and 4111 1111 1111 1111")]
    rows = {row["doc_id"]: row for row in personal_data.find_personal_data(frame(spark, texts)).collect()}
    assert rows[90]["spans"] == "phone:19:31" and rows[90]["n_phone"] == 0
    assert rows[92]["spans"] == "ip:0:7,card:26:45" and rows[91]["spans"] == ""
    assert (rows[3]["n_phone"], rows[3]["n_email"]) == (1, 1)
    assert rows[92]["base_sha256"] == hashlib.sha256(b"ip:0:7,card:26:45").hexdigest()


def test_learned_identifiers_may_be_written_in_groups(spark):
    # Invented addresses and numbers.
    seeds = [(i, f"please call number +1 (200) 555-01{i:02d} or write to a{i}@b.example") for i in range(30)]
    texts = [
        (90, "please call number 0200 555 0199 now"), (91, "please call number DE00 1234 1234 1234, 12 times"),
        (92, "please call number 0200/5550199"), (93, "write to a@b.example 0200 5550199"), (94, "please call number 12 34 now"),
        (95, "1.2.3.4 call number 5.6.7.8 12345 a@b.example"),
    ]
    rows = {row["doc_id"]: row["spans"] for row in personal_data.find_personal_data(frame(spark, seeds + texts)).collect()}
    assert [rows[i] for i in range(90, 96)] == [
        "phone:19:32", "phone:19:39", "phone:19:31", "email:9:20", "", "ip:0:7,ip:20:27,email:34:45"
    ]


def test_identifiers_of_other_formats_lie_outside_known_ones(spark):
    # Invented addresses and numbers.
    row = spark.createDataFrame([("é 1.2.3.4 0200 555 0199 5.6.7.8 12345 x1.2.3.4:54321 7 a@b.example 777 88",)], "text STRING")
    known = personal_data.spans(F.col("text"), personal_data.IP, F.lit(True))
    row = row.withColumn("known", known).select(personal_data._other_spans(F.col("text"), F.col("known")).alias("other"))
    assert [span["match"] for span in row.first()["other"]] == ["0200 555 0199", "12345", "a@b.example", "777 88"]


@pytest.mark.parametrize("text", ["a" * 50_000, "1.2.3.4 " * 5_000, "1 " * 20_000, "1.2." * 10_000, "a@" * 10_000])
def test_long_runs_take_linear_time(spark, text):
    assert personal_data.find_personal_data(frame(spark, [(1, text)])).count() == 1
