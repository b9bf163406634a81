"""Ready-made runs of the training-data operators, each ``query(spark, data_dir)``.

``data_dir`` holds the tables ``documents``, ``labels``, ``benchmark`` and
``pages`` as ``<name>.parquet``. Every query reads its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayline.llm import decontamination, exact_dedup, language_id, licenses, main_text, personal_data, quality, token_files, url_filter
from relayline.llm.near_duplicates import near_duplicate_groups
from relayline.llm.phrases import find_phrases
from relayline.llm.source_divergence import audit_sources
from relayline.session import new_work_dir, unique_name


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token-id files, read back: position, length and checksum of each."""
    folder = new_work_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(_table(spark, data_dir, "documents"), folder, tokenizer, end_id=0)
    return token_files.read_token_files(spark, folder)


def exact_copies(spark: SparkSession, data_dir: str, index_table: str | None = None) -> DataFrame:
    """Which documents stay when equal texts are reduced to one.

    With an ``index_table``, texts that other folders brought to it count as
    copies too; without one, a new index is made.
    """
    index = exact_dedup.DigestIndex(spark, index_table or unique_name("text_digests"))
    return index.add(_table(spark, data_dir, "documents"), batch=data_dir)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document was copied from benchmark items, and from which."""
    return decontamination.find_copied_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_main_text(_table(spark, data_dir, "pages"))


URL_RULES = [
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which page URLs to crawl: fixed rules first, learned path templates otherwise."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sampled by how much they resemble those labelled good and not toxic."""
    return quality.sample_by_importance(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def piece_model() -> str:
    """The SentencePiece model in the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold personal data."""
    return personal_data.find_personal_data(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    network = language_id.train(language_id.labelled_sample(docs.where(~held_out)))
    return language_id.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), network).drop("text")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of every source is from its language's and from other sources'."""
    return audit_sources(_table(spark, data_dir, "documents"))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The multi-word phrases that hold together best in each language."""
    return find_phrases(_table(spark, data_dir, "documents"))
