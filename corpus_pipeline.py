"""Prepare documents for training: every stage takes the documents that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.bpe import encode_texts
from tidelog.llm.language import UNKNOWN, fit_languages, predict_languages
from tidelog.llm.mixing import USEFUL_READINGS, mix_sources
from tidelog.llm.queries import tokenizer_file
from tidelog.llm.repeats import remove_repeats
from tidelog.llm.rows import written
from tidelog.llm.simhash import drop_near_duplicates
from tidelog.session import table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a language that the corpus labels; ``lang`` becomes the one found.

    Null texts and those without a letter go.  If no document has a label, there
    is nothing to learn from and all stay as they are.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    found = predict_languages(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; texts without a word are one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur elsewhere too; ``n_chars`` follows the text.

    A text that consists of such passages alone becomes empty.
    """
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """Rows sorted by ``slot``; those of one slot, which come from the same block, are shuffled."""
    return docs.orderBy("slot", F.xxhash64("doc_id", "slot"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once, and those of small sources up to four times, in the order of ``slot``."""
    mixed = mix_sources(docs, max_repeats=USEFUL_READINGS)
    return in_mixed_order(mixed.select(*docs.columns, "slot"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, ready for training.

    Rows keep the order in which the mixture was written, and ``slot`` tells it.
    A document that is read several times is encoded each time: moving its ids
    to all their slots would cost more than the encoding.
    """
    encoded = encode_texts(docs, tokenizer_file("word_bpe_49k.json"))
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", "slot")


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_documents),
    ("repeated passages", without_repeated_passages),
    ("mixture", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written before the next one reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
