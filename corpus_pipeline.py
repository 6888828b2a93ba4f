"""The training corpus from raw documents, in five stages.

Each stage works on all documents that the one before it kept. Its result is
stored before the next begins, so a failed run can go on from the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontaminate, language, secret_scan, simhash
from marquee.llm.packing import stored
from marquee.llm.queries import mixed_sample, table


KEY = "document_key"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of id and text, so that rows with a missing or shared id are told apart."""
    return docs.withColumn(KEY, F.struct("doc_id", F.xxhash64("text").alias("digest")))


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` but those whose key is in ``keys`` (id)."""
    dropped = stored(keys.select(F.col("id").alias(KEY)), "dropped")
    return keyed(docs).join(dropped, KEY, "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tell every document's language by its text, and drop documents without any letter, null texts included, as they have none."""
    return language.complete(docs, language.train(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, once if its row is repeated.

    A missing id counts as the smallest.
    """
    found = stored(simhash.near_duplicates(keyed(docs), KEY), "groups")
    repeated = stored(found.groupBy("id").count().where("count > 1").select("id"), "repeated")
    kept = without(docs, found.where("id <> component").select("id").unionByName(repeated))
    if repeated.isEmpty():
        return kept
    first = found.where("id = component").join(repeated, "id", "left_semi").select(F.col("id").alias(KEY))
    return kept.unionByName(keyed(docs).join(first, KEY, "left_semi").dropDuplicates([KEY]).select(docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontaminate.find_phrases(decontaminate.build_index(keyed(docs), KEY), table(spark, folder, "benchmark"))
    return without(docs, found.where("n_hit > 0"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret by a mark; all documents stay."""
    cleaned = secret_scan.redact(docs, secret_scan.train(docs))
    return cleaned.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType))


def target_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that sources, languages and topics have their target weights."""
    return mixed_sample(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("mix", target_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
