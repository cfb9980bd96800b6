"""Jobs over the text, page and vector tables. Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm import (
    benchmark_leaks,
    embedding_copies,
    language_id,
    language_model,
    licences,
    merkle,
    mixing,
    page_text,
    personal_data,
    secret_scan,
    shingle_join,
    web_archive,
    whitening,
)
from ridecast.llm.spans import summarize_spans
from ridecast.session import read_table


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with weighted sources takes from each document."""
    return mixing.mix_to_weights(read_table(spark, data_dir, "documents"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, access keys, tokens and private keys in each document."""
    return summarize_spans(secret_scan.scan_secrets(read_table(spark, data_dir, "documents")), ("assign", "access", "hex"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items inside documents."""
    return benchmark_leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back, with the payload's size, digest and record type."""
    records = web_archive.archive_pages(read_table(spark, data_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are nearly the same."""
    return shingle_join.near_copies(read_table(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from two of three folds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = language_id.in_fold(F.col("doc_id"), 3, 1)
    found = language_id.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts and notices among the documents."""
    return licences.scan_licences(read_table(spark, data_dir, "documents"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, cards and phone numbers in each document."""
    found = personal_data.scan_personal_data(read_table(spark, data_dir, "documents"))
    return summarize_spans(found, personal_data.KINDS)


def find_vector_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and nearly the same direction."""
    return embedding_copies.near_copies(read_table(spark, data_dir, "embeddings"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a language model learned from six of seven folds."""
    return language_model.score_texts(read_table(spark, data_dir, "documents"), language_id.in_fold(F.col("doc_id"), 7, 2))


def whiten_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings projected onto their eight leading principal components, each with variance 1."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))


def verify_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the documents, with a proof per document and a test that it notices changed texts."""
    return merkle.verify_documents(read_table(spark, data_dir, "documents"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    return page_text.extract_text(read_table(spark, data_dir, "pages"))
