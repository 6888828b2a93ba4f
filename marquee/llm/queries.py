"""The operators applied to the corpus tables with production settings.

Every function takes (spark, folder), where ``folder`` holds the tables as
``<name>.parquet``, and covers the whole table.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    alignment, decontaminate, filter_audit, language, mixing, pseudonyms, quality, repeats, secret_scan, sequences, simhash, url_filter, warc)
from marquee.llm.packing import stored
from marquee.session import fresh_dir

# Host and path rules for page addresses.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]

# A document's topic is the first whose pattern it fits.
TOPICS = {"licensing": r"(?i)licen[cs]ed? under|copyright|all rights reserved", "tables": r" \| [^|\n]* \| ",
          "symbols": r"[#*$%&]{3}.*[#*$%&]{3}", "long reads": r"(?s)^.{8000}"}
# How far the mix follows the corpus: 1 keeps token shares, 0 makes them equal.
MIX = {"source": 0.5, "language": 0.7, "topic": 0.8}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold benchmark passages of ten words, and how many words those cover.

    near_items: number of benchmark items of which a passage occurs with its
    words up to two places off.
    """
    index = decontaminate.build_index(table(spark, folder, "documents"))
    found = decontaminate.find_phrases(index, table(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("near_items"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, reach=4)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages of 35 words that occur again, and a digest of the rest."""
    found = repeats.remove_repeats(table(spark, folder, "documents"), length=35)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then list what the archives hold: size, digest, and which pages refer to an equal one."""
    index = warc.write_archives(table(spark, folder, "pages"), fresh_dir(spark, "archives"), date="2025-01-01T00:00:00Z")
    records = warc.read_records(index, payloads=False)
    return records.select(F.col("record").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements and failure bits, stored, so that policies can be compared without the texts."""
    return stored(quality.evaluate(quality.measure(table(spark, folder, "documents"))), "quality_ledger")


def policy_ablations(ledger: DataFrame) -> DataFrame:
    """(policy, rule, failed, only_this): what each rule of each policy removes, and what it alone removes."""
    found = [quality.ablations(ledger, policy).select(F.lit(policy).alias("policy"), "*") for policy in quality.POLICIES]
    return reduce(DataFrame.unionByName, found)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and failed quality rules of every document, and whether the current policy and a stricter one keep it."""
    ledger = quality_ledger(spark, folder)
    return ledger.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         quality.fails("base").alias("base_failed"), (~quality.fails("v1")).alias("kept"), (~quality.fails("v2")).alias("kept_v2"), "fail_bits")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, by rule or through its aliases."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge(table(spark, folder, "pages"), rules).withColumnRenamed("id", "page_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from its text; a third of the documents is held out from training."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = language.predict(docs, language.train(docs.where(~held_out)))
    return found.withColumnRenamed("id", "doc_id").select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def pseudonymized_documents(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """Every document with its personal data replaced by pseudonyms that stay linked across documents.

    Pass a secret ``key`` where the result leaves the house.
    """
    found = pseudonyms.pseudonymize(table(spark, folder, "documents"), key)
    return found.select("doc_id", "text", "n_pseudonyms")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document, by kind and place."""
    docs = table(spark, folder, "documents")
    found = secret_scan.scan(docs, secret_scan.train(docs))
    known = F.filter("spans", lambda span: span["kind"] != "model")
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", *(span[x].cast("string") for x in ("kind", "start", "end")))), ",")
    return found.select(F.col("id").alias("doc_id"), count("assign"), count("access"), count("hex"),
                        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def mixed_sample(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Half of the tokens of ``docs``, with sources, languages and topics evened out; ``keep``: the columns needed."""
    topic = F.coalesce(*(F.when(F.col("text").rlike(pattern), name) for name, pattern in TOPICS.items()), F.lit("general"))
    trimmed = F.btrim("text", F.lit(" \t\n\v\f\r"))
    words = F.when(trimmed != "", F.size(F.split(trimmed, r"[\x20\x09-\x0D]+")))
    return mixing.sample(docs, {"source": F.col("source"), "language": F.col("lang"), "topic": topic},
                         words, MIX, share=0.5, keep=keep)


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for training, each with its chance and how often to repeat it."""
    return mixed_sample(table(spark, folder, "documents"), keep=["doc_id"]).select(
        "doc_id", "source", "language", "topic", "n_tokens", "chance", "repeats")


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers, from the folder ``tokenizers`` (default: TOKENIZER_DIR), match in every document."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    right = f"{tokenizers}/piece_bpe_32k.model"
    found = stored(alignment.align(table(spark, folder, "documents"), f"{tokenizers}/byte_bpe_50k.json", right), "aligned")
    counts = alignment.pair_counts(found, len(alignment.PieceTokenizer(right).spelling))
    return alignment.weigh(found, counts).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4096 tokens."""
    tokenizer = f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    packed = sequences.pack(sequences.pieces(table(spark, folder, "documents"), tokenizer, limit=4096), limit=4096)
    return packed.withColumnRenamed("id", "doc_id")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order, and how much of it is labelled good or toxic."""
    failed = filter_audit.failures(table(spark, folder, "documents"))
    return filter_audit.interactions(filter_audit.tally(failed, table(spark, folder, "labels")), "".join(filter_audit.TEXT_FILTERS) + "E")
