"""Tell a text's language by prediction by partial matching.

For each language a tree of byte contexts of variable length predicts the next
byte. A byte that a context hasn't shown is left to the next shorter context,
for an escape probability. The statistics are frozen after training, so a
text's code length under each language is a sum of table entries. The language
with the shortest code is the prediction.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.packing import arrow_schema, stored, utf8

UNKNOWN = "und"
# Letters tell the language: A-Z are lower-cased, other ASCII characters become spaces.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
CHUNK_BYTES = 1_000_000
ORDER = 4  # bytes of the longest context


def letters(text: bytes) -> bytes:
    """The text's letters in lower case, with one space before, between and after words."""
    return b" %s " % b" ".join(text.translate(LETTERS).split())


def has_letter(text: bytes) -> bool:
    """Whether any character is a letter; ASCII letters are the only bytes that change case."""
    return text.upper() != text.lower() or any(map(str.isalpha, text.decode()))


@dataclass
class Tree:
    """The context tree of a language.

    ``longer[k]`` gives for a context of up to k bytes and the byte before it
    the longer context, or the same one if the tree ends there. ``cost`` has
    the bits that each byte takes after each context. ``symbol`` numbers the
    bytes that the language uses; all others are 0.
    """

    symbol: np.ndarray
    longer: list[np.ndarray]
    cost: np.ndarray

    def bits(self, text: np.ndarray) -> np.ndarray:
        """Bits of each byte."""
        text = self.symbol[text]
        width = self.cost.shape[1]
        node = np.zeros(len(text), np.int32)
        for back, table in enumerate(self.longer, 1):
            before = np.concatenate([np.zeros(min(back, len(text)), text.dtype), text[:-back]])
            node = table.ravel()[node * width + before]
        return self.cost.ravel()[node * width + text]


@dataclass
class Model:
    languages: list[str]
    trees: list[Tree]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits of each text (not empty) under each language."""
        joined = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        out = np.zeros((len(texts), len(self.trees)))
        for low in range(0, len(joined), CHUNK_BYTES):
            high = min(low + CHUNK_BYTES, len(joined))
            begin = max(0, low - ORDER)  # the bytes before the chunk are context only
            first, last = np.searchsorted(ends, [low, high - 1], side="right")
            starts = np.concatenate([[0], ends[first:last] - low])
            for at, tree in enumerate(self.trees):
                bits = tree.bits(joined[begin:high])[low - begin:]
                out[first:last + 1, at] += np.add.reduceat(bits, starts, dtype=np.float64)
        return out


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          sample_docs: int = 1_500, max_contexts: int = 8_000) -> Model:
    """Fit a context tree for each language on the labelled rows of ``docs``.

    ``sample_docs``: about how many documents of each language are used, with
    their whole texts, chosen by a hash of their id, or of the text where the
    id is missing. ``max_contexts`` bounds each tree; the language's most
    frequent contexts stay. Rows without text or language are left out.
    """
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")
    # A row for each language: stored, so that its size is known and the texts stay where they are.
    share = stored(rows.groupBy("lang").agg((F.lit(sample_docs * 1_000_000) / F.count("*")).alias("share")), "share")
    digest = F.xxhash64(F.coalesce("id", "text"), F.lit(1))
    chosen = rows.join(share, "lang").where(F.pmod(digest, F.lit(1_000_000)) < F.col("share"))
    schema = arrow_schema("lang string, gram long, n long")

    def grams(batches):
        for batch in batches:
            languages = np.array(batch["lang"].to_pylist(), object)
            texts = utf8(batch["text"])
            for language in sorted(set(languages)):
                own = [b" " * ORDER + letters(texts[k]) for k in np.flatnonzero(languages == language)]
                symbols = np.frombuffer(b"".join(own), np.uint8).astype(np.int64)
                packed = sum(symbols[k:len(symbols) - ORDER + k] << 8 * (ORDER - k) for k in range(ORDER + 1))
                # The spaces before a text are context only, so the counts don't depend on what shares a batch.
                begins = np.cumsum([0, *map(len, own[:-1])])
                predicted = np.ones(len(symbols), bool)
                predicted[begins[:, None] + np.arange(ORDER)] = False
                values, counts = np.unique(packed[predicted[ORDER:]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(values), pa.string()), values, counts], schema=schema)

    def trees(table: pa.Table) -> pa.Table:
        tree = fit(table["gram"].to_numpy(), table["n"].to_numpy(), max_contexts)
        return pa.table({"lang": table["lang"][:1], "tree": pa.array([pickle.dumps(tree)], pa.binary())})

    counted = chosen.select("lang", "text").mapInArrow(grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    fitted = sorted(counted.groupBy("lang").applyInArrow(trees, "lang string, tree binary").collect())
    return Model([row.lang for row in fitted], [pickle.loads(row.tree) for row in fitted])


def fit(gram: np.ndarray, n: np.ndarray, max_contexts: int) -> Tree:
    """The tree of counted runs of ``ORDER`` + 1 bytes, packed with the first byte highest."""
    last = gram & 255
    known = np.unique(last)
    symbol = np.zeros(256, np.int16)
    symbol[known] = np.arange(1, len(known) + 1)
    width = len(known) + 1
    # Contexts: their length, and their bytes packed with the nearest lowest.
    contexts = [np.zeros(1, np.int64)]
    sizes = [np.array([n.sum()])]
    for length in range(1, ORDER + 1):
        values, at = np.unique((gram >> 8) & ((1 << 8 * length) - 1), return_inverse=True)
        contexts.append(values)
        sizes.append(np.bincount(at, n, len(values)))
    every = np.sort(np.concatenate(sizes))[::-1]
    least = max(4, every[max_contexts] + 1 if len(every) > max_contexts else 0)
    kept = [contexts[0]]
    for length in range(1, ORDER + 1):
        values = contexts[length][sizes[length] >= least]
        kept.append(values[np.isin(values & ((1 << 8 * (length - 1)) - 1), kept[-1])])
    begins = np.cumsum([0, *map(len, kept)])
    longer = []
    # Before anything is known, all 256 bytes are equally likely; 0 stands for those that the language doesn't use.
    chance = np.full((1, width), 1 / 256)
    chance[0, 0] = unused = max(1, 256 - len(known)) / 256
    chances = []
    for length, values in enumerate(kept):
        own = gram >> 8 & ((1 << 8 * length) - 1)
        at = np.minimum(np.searchsorted(values, own), max(0, len(values) - 1))
        there = values[at] == own if len(values) else np.zeros(len(own), bool)
        counts = np.zeros((len(values), width))
        np.add.at(counts, (at[there], symbol[last[there]]), n[there])
        if length:
            parent = np.searchsorted(kept[length - 1], values & ((1 << 8 * (length - 1)) - 1))
            table = np.repeat(np.arange(begins[length], dtype=np.int32)[:, None], width, axis=1)
            table[begins[length - 1] + parent, symbol[values >> 8 * (length - 1)]] = begins[length] + np.arange(len(values))
            longer.append(table)
            chance = chances[-1][parent]
        chances.append(_with_escape(counts, chance))
    chances = np.concatenate(chances)
    chances[:, 0] /= unused * 256
    return Tree(symbol, longer, -np.log2(chances).astype(np.float32))


def _with_escape(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chance of each byte: by count where it was seen, else by the shorter context, which gets the escape's share."""
    total, seen = counts.sum(axis=1, keepdims=True), counts > 0
    kinds = seen.sum(axis=1, keepdims=True)
    rest = np.where(seen, 0, shorter)
    return np.where(seen, counts / (total + kinds), rest * kinds / (total + kinds) / rest.sum(axis=1, keepdims=True))


def tell(texts: list[bytes], model: Model) -> tuple[list[str], np.ndarray]:
    """Each text's language and its chance; ``und`` with 0 without a letter or under a model without languages."""
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    asked = [k for k, text in enumerate(texts) if has_letter(text)] if model.languages else []
    while asked:
        size, part = 0, []
        while asked and size < 8 * CHUNK_BYTES:
            part.append(asked.pop())
            size += len(texts[part[-1]])
        bits = model.code_lengths([letters(texts[k]) for k in part])
        best = bits.argmin(axis=1)
        scores[part] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        for k, at in zip(part, best, strict=True):
            names[k] = model.languages[at]
    return names, scores


def complete(docs: DataFrame, model: Model, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text has a letter, each with the language that its text tells.

    A label is replaced too, as it may be wrong. Under a model without
    languages the labels stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def completed(batches):
        for batch in batches:
            texts = utf8(batch[text_col])
            rows = [k for k, text in enumerate(texts) if has_letter(text)]
            batch = batch.take(pa.array(rows, pa.int64()))
            if shared.value.languages:
                at = batch.schema.get_field_index(lang_col)
                names, _ = tell([texts[k] for k in rows], shared.value)
                batch = batch.set_column(at, batch.schema.field(at), pa.array(names, batch.schema.field(at).type))
            yield batch

    return docs.mapInArrow(completed, docs.schema)


def predict(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang, score) per row: the predicted language, and its chance given the text.

    A null text, one without a letter, and any text under a model without
    languages get ``und`` with score 0. Equal code lengths: the first name.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    columns = f"id {id_type}, lang string, score double"
    schema = arrow_schema(columns)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches):
        for batch in batches:
            names, scores = tell(utf8(batch["text"]), shared.value)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(names, pa.string()), scores], schema=schema)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(predicted, columns)
