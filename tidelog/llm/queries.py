"""Ready-made jobs ``job(spark, tables_dir)`` over the tables of texts and embeddings."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.bpe import encode_texts, token_digests
from tidelog.llm.language import fit_languages, predict_languages
from tidelog.llm.licenses import find_notices, license_summary
from tidelog.llm.likelihood import score_texts
from tidelog.llm.merkle import build_manifest, record_digest
from tidelog.llm.mixing import USEFUL_READINGS, mix_sources
from tidelog.llm.neighbours import nearest_neighbours, usable_vectors
from tidelog.llm.privacy import KINDS, find_disclosures, span_text
from tidelog.llm.repeats import remove_repeats
from tidelog.llm.rows import id_remainder
from tidelog.llm.search import search_texts
from tidelog.llm.simhash import near_duplicates
from tidelog.llm.toxicity import fit_toxicity, score_toxicity
from tidelog.llm.whitening import whiten_embeddings
from tidelog.session import table_path


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document, misspelt ones included."""
    return license_summary(find_notices(read(spark, tables_dir, "documents").select("doc_id", "text")))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to read in which order so that small sources gain weight, each read four times at most."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs, max_repeats=USEFUL_READINGS)
    return mixed.select("doc_id", "source", "epoch", "slot", "tokens")


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document freed from passages of 35 words that occur more than once, as a digest."""
    cut = remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like every twentieth one, whose whole text is the query."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    asked = docs.where(F.col("doc_id") % 20 == 0).withColumnRenamed("doc_id", "query_id")
    return search_texts(docs, asked, k=10)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, tokenizer_file("word_bpe_49k.json"), decode=True)
    return token_digests(encoded).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    groups = near_duplicates(read(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    held_out = id_remainder("doc_id", 7) == 2
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        scored = score_texts(read(spark, tables_dir, "documents"), ~held_out, file.read())
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def toxic_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    held_out = id_remainder("doc_id", 4) == 2
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs.where(~held_out), labels)
    scored = score_toxicity(docs, model, threshold=0.3)
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), F.col("is_toxic").alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = usable_vectors(read(spark, tables_dir, "embeddings"))
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=20)


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of four fifths of them."""
    held_out = id_remainder("doc_id", 5) == 0
    docs = read(spark, tables_dir, "documents")
    predicted = predict_languages(docs.select("doc_id", "text"), fit_languages(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proof that each document belongs to the dataset, tried on a copy that lost the capitals of every fifth text."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = read(spark, tables_dir, "documents").select(*fields, record_digest(*fields).alias("leaf"))
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    changed = docs.withColumn("text", F.when(id_remainder("doc_id", 5) == 0, lowered).otherwise(F.col("text")))
    leaves = changed.select(
        F.col("doc_id").alias("id"), F.col("source").alias("tree"), "leaf", record_digest(*fields).alias("found")
    )
    return build_manifest(leaves, F.col("found")).withColumnRenamed("id", "doc_id")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 16 strongest components of all, each scaled to variance 1."""
    return whiten_embeddings(read(spark, tables_dir, "embeddings").select("vec_id", "embedding"), components=16)


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document by kind, and where it and the terms that disclose it stand."""
    found = find_disclosures(read(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    base, terms = span_text("base"), F.when(F.size("terms") > 0, span_text("terms"))
    return found.select(
        "doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), F.concat_ws(",", base, terms).alias("spans")
    )
