"""From raw documents to a training corpus, in five stages.

Each stage is a function of (spark, docs, data_dir). It gets what the stage
before it kept and returns the documents that it keeps, with all their columns.
``run`` writes each result as a table and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm import benchmark_leaks, language_id, mixing, secret_scan, shingle_join
from ridecast.llm.tables import stage
from ridecast.session import read_table

LEAST_SHARE = 0.4  # of a text's words, in its language


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognizable language: null texts, those without letters, and those whose words fit none."""
    found = language_id.identify_languages(docs, docs)
    rejected = found.where((F.col("lang_pred") == language_id.UNKNOWN) | (F.col("score") < LEAST_SHARE)).select("doc_id").distinct()
    return _without(docs, rejected)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies, and one row of each id and text."""
    found = shingle_join.near_copies(docs)
    kept = _without(docs, found.where("doc_id <> component_id").select("doc_id").distinct())
    repeated = stage(docs.groupBy(F.col("doc_id").alias("repeated_id")).count().where("count > 1").select("repeated_id"), "corpus-repeated")
    if repeated.isEmpty():
        return kept
    same = kept["doc_id"].eqNullSafe(repeated["repeated_id"])
    return kept.join(repeated, same, "left_anti").union(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = benchmark_leaks.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return _without(docs, leaks.select("doc_id").distinct())


def drop_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a password, an access key, a token or a private key."""
    found = secret_scan.scan_secrets(docs)
    return _without(docs, found.where(F.size("spans") > 0).select("doc_id").distinct())


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the source mix takes, with the number of ``copies`` to train on.

    If the documents have a column of that name, the number is called ``mix_copies``.
    """
    name = "copies"
    while name in map(str.lower, docs.columns):
        name = f"mix_{name}"
    plan = stage(mixing.mix_to_weights(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies")), "corpus-mix")
    return docs.join(plan, docs["doc_id"].eqNullSafe(plan["doc_id"])).select(*(docs[column] for column in docs.columns), plan["copies"].alias(name))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ``rejected`` ids. A null id is rejected only if it is listed itself."""
    rejected = shingle_join.small(stage(rejected.select("doc_id"), "corpus-rejected"))
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["doc_id"]), "left_anti")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", drop_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, keep in STAGES:
        docs = stage(keep(spark, docs, data_dir), "corpus-" + name.replace(" ", "-"))
    return docs
