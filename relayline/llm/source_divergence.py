"""How the word use of each source differs from its language's and from other sources'.

Every group (the documents of one language and source) and every language
gives each kept term a share of its words. The divergence of two shares p and
q is ``(p - q)^2 / (p + q)``, in whole billionths.

A share depends only on how often the term occurs, so terms are never compared
one by one: those with equal counts in a group and in its language form a
cell. The divergence is worked out once per cell, cells are ranked by it, and
only those that reach the top are expanded into terms again. Pairs of sources
are summed over cells in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from relayline.llm.hashing import byte_codes
from relayline.llm.words import count_words
from relayline.session import checkpoint_root

MIN_DOCS = 10
TOP_TERMS = 10

# Terms of letters and everything beyond ASCII.
LETTERS = byte_codes(bytes(b for b in range(128) if not chr(b).isalpha()))


def _share(count: str, size: str) -> str:
    """A term's smoothed share of the words, in billionths; ``size`` is N + 2V."""
    return f"(1 + 1000000000BD * ({count} + 2) div greatest({size}, 1))"


def _divergence(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def audit_sources(
    docs: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    min_docs: int = MIN_DOCS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Rank other sources and overused terms of every language and source by divergence.

    Terms are runs of letters and non-ASCII characters, A-Z counting as a-z; a
    language keeps those that at least ``min_docs`` of its documents hold.
    Returns ``lang, source, part, item, value, rank``: in part ``pair`` every
    other source of the language with the divergence summed over all kept
    terms; in part ``term`` the ``top_terms`` kept terms that the group uses
    more than its language does. Ties go to the item first in UTF-8 order.

    Null texts, languages and sources read as empty strings. A language
    without kept terms has pairs of value 0 and no terms; one with a single
    source has no pairs. Without documents there are no rows.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(
        F.coalesce(F.col(lang_col), F.lit("")).alias("lang"),
        F.coalesce(F.col(source_col), F.lit("")).alias("source"),
        F.col(text_col).alias("text"),
    )
    kept = (
        count_words(docs, ["lang", "source"], LETTERS)
        .groupBy("lang", "word")
        .agg(
            F.sum("docs").alias("docs"),
            F.sum("count").alias("lang_count"),
            F.collect_list(F.struct("source", "count")).alias("uses"),
        )
        .where(F.col("docs") >= min_docs)
        .select("lang", "word", "lang_count", "uses")
        .checkpoint()
    )
    groups = _group_sizes(docs, kept).checkpoint()
    return _pairs(kept, groups).unionByName(_terms(kept, groups, top_terms))


def _group_sizes(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Per occurring group: ``terms`` kept by its language, and N + 2V of the group and the language."""
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("words"))
    own = kept.select("lang", F.inline("uses")).groupBy("lang", "source").agg(F.sum("count").alias("own_words"))
    return (
        docs.select("lang", "source")
        .distinct()
        .join(langs, "lang", "left")
        .join(own, ["lang", "source"], "left")
        .na.fill(0, ["terms", "words", "own_words"])
        .selectExpr("lang", "source", "terms", "own_words + 2 * terms AS size", "words + 2 * terms AS lang_size")
    )


def _terms(kept: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    uses = kept.select("lang", "word", "lang_count", F.inline("uses"))
    cells = (
        uses.groupBy("lang", "source", "count", "lang_count")
        .agg(F.count("*").alias("terms"))
        .join(groups.drop("terms"), ["lang", "source"])
        .selectExpr("*", f"{_share('count', 'size')} AS p", f"{_share('lang_count', 'lang_size')} AS q")
        .where("p > q")
        .selectExpr("lang", "source", "count", "lang_count", "terms", f"{_divergence('p', 'q')} AS value")
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    # A value stands for at least one term, so no more values than terms are needed.
    values = (
        cells.groupBy("lang", "source", "value")
        .agg(F.sum("terms").alias("terms"))
        .withColumn("place", F.row_number().over(by_value))
        .where(F.col("place") <= top)
        .withColumn("before", F.sum("terms").over(by_value) - F.col("terms"))
        .where(F.col("before") < top)
        .select("lang", "source", "value", "before")
    )
    chosen = cells.drop("terms").join(values, ["lang", "source", "value"])
    in_order = Window.partitionBy("lang", "source", "value").orderBy("word")
    return (
        uses.join(chosen, ["lang", "source", "count", "lang_count"])
        .withColumn("place", F.row_number().over(in_order))
        .where(F.col("place") <= top)
        .withColumn("rank", (F.col("before") + F.col("place")).cast("int"))
        .where(F.col("rank") <= top)
        .select("lang", "source", F.lit("term").alias("part"), F.col("word").alias("item"), "value", "rank")
    )


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Every pair's divergence: as if no term occurred in either source, then
    corrected for the terms of each, then for those that both have."""
    a = groups.selectExpr("lang", "source AS a", "size AS a_size", "terms")
    b = groups.selectExpr("lang", "source AS b", "size AS b_size")
    a_count, b_count = _share("a_count", "a_size"), _share("b_count", "b_size")
    a_none, b_none = _share("0", "a_size"), _share("0", "b_size")
    neither = _divergence(a_none, b_none)
    pairs = a.join(b, "lang").where("a <> b")
    uses = kept.select("lang", F.inline("uses"))
    of_one = (
        uses.groupBy("lang", F.col("source").alias("a"), F.col("count").alias("a_count"))
        .agg(F.count("*").alias("cell"))
        .join(pairs.drop("terms"), ["lang", "a"])
        .selectExpr("lang", "least(a, b) AS a", "greatest(a, b) AS b", f"cell * ({_divergence(a_count, b_none)} - {neither}) AS value")
    )
    of_both = (
        kept.select("lang", "uses", F.explode("uses").alias("one"))
        .select("lang", "one", F.explode(F.filter("uses", lambda use: use["source"] > F.col("one.source"))).alias("other"))
        .groupBy(
            "lang",
            F.col("one.source").alias("a"),
            F.col("other.source").alias("b"),
            F.col("one.count").alias("a_count"),
            F.col("other.count").alias("b_count"),
        )
        .agg(F.count("*").alias("cell"))
        .join(a.drop("terms"), ["lang", "a"])
        .join(b, ["lang", "b"])
        .selectExpr(
            "lang", "a", "b",
            f"cell * ({_divergence(a_count, b_count)} - {_divergence(a_count, b_none)} - {_divergence(a_none, b_count)} + {neither}) AS value",
        )
    )
    total = (
        pairs.where("a < b")
        .selectExpr("lang", "a", "b", f"terms * {neither} AS value")
        .unionByName(of_one)
        .unionByName(of_both)
        .groupBy("lang", "a", "b")
        .agg(F.sum("value").alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    both_ways = F.inline(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    return total.select("lang", "value", both_ways).select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
