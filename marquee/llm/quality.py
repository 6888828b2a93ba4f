"""Quality rules evaluated once, kept as failure bits, and applied by policy.

``measure`` reads each text once. ``evaluate`` turns the measurements into a
ledger with one failure bit per rule. Policies are named sets of rules that
only look at the bits, so a new policy or an ablation needs no texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.packing import arrow_schema, join_hashes, utf8, window_hashes, word_hashes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
NOT_CHARACTERS = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))  # white space, and all but the first byte of a character
WINDOW = 8

# A rule's bit is its place in this list; add new rules at the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 25 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "endless_words": "word_chars > 40 * n_words",
    "many_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "many_symbols": "100 * n_symbols > 10 * word_chars",
}
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "repeated_lines", "endless_words"),
    "v2": ("few_words", "repeated_words", "many_symbols", "many_repeated_lines", "endless_words"),
}


def mask(policy: str) -> int:
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[policy])


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and the measurements of each row's text.

    n_words: runs without ASCII white space; word_chars: their characters;
    n_symbols: characters of ``SYMBOLS``; n_lines: lines that hold a word;
    n_dup_lines: those equal to an earlier one; n_repeat_words: words in runs
    of eight that occur at least twice in the text. All are 0 for a null text.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    columns = f"id {id_type}, " + ", ".join(f"{name} long" for name in MEASURES)
    schema = arrow_schema(columns)

    def measured(batches):
        for batch in batches:
            texts = utf8(batch["text"])
            # Parts of a batch, so that the words of few texts are held at once.
            begin = size = 0
            for end, text in enumerate(texts, 1):
                size += len(text)
                if size > 4_000_000 or end == len(texts):
                    yield pa.RecordBatch.from_arrays([batch["id"].slice(begin, end - begin), *_measures(texts[begin:end])], schema=schema)
                    begin, size = end, 0

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(measured, columns)


def _measures(texts: list[bytes]) -> list[pa.Array]:
    words, rows = [], []
    for text in texts:
        own = text.split()
        words += own
        lines = [line for line in text.split(b"\n") if line.strip()]
        rows.append((len(own), len(text.translate(None, NOT_CHARACTERS)), len(text) - len(text.translate(None, SYMBOLS)),
                     len(lines), len(lines) - len(set(lines))))
    columns = np.array(rows, np.int64).T
    return [pa.array(column) for column in (*columns, _repeated_words(columns[0], words))]


def _repeated_words(lengths: np.ndarray, words: list[bytes]) -> np.ndarray:
    owner = np.repeat(np.arange(len(lengths)), lengths)
    runs = window_hashes(word_hashes(words), WINDOW)
    starts = np.flatnonzero(owner[:len(runs)] == owner[WINDOW - 1:]) if len(runs) else np.zeros(0, np.int64)
    _, at, counts = np.unique(join_hashes(runs[starts], owner[starts].astype(np.uint64)), return_inverse=True, return_counts=True)
    edge = np.zeros(len(words) + 1, np.int64)
    starts = starts[counts[at] > 1]
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + WINDOW, -1)
    return np.bincount(owner[np.cumsum(edge[:-1]) > 0], minlength=len(lengths))


def evaluate(measures: DataFrame) -> DataFrame:
    """The ledger: the measurements and ``fail_bits``, a bit for each failed rule."""
    bits = sum((F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0).cast("long") for bit, rule in enumerate(RULES.values())), F.lit(0).cast("long"))
    return measures.withColumn("fail_bits", bits)


def fails(policy: str) -> F.Column:
    """Whether a row of the ledger fails any rule of ``policy``."""
    return F.col("fail_bits").bitwiseAND(mask(policy)) != 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of ``policy``: rows that fail it, and rows that only it removes.

    Rows are first counted by their bits, so the rules look at as many rows
    as there are different sets of failures.
    """
    counts = ledger.groupBy(F.col("fail_bits").bitwiseAND(mask(policy)).alias("bits")).agg(F.count("*").alias("n"))
    rules = [F.struct(F.lit(rule).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
             for bit, rule in enumerate(RULES) if rule in POLICIES[policy]]
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return counts.select("bits", "n", F.inline(F.array(*rules))).groupBy("rule").agg(
        total(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("failed"), total(F.col("bits") == F.col("bit")).alias("only_this"))
