"""Which tokens of two tokenizers cover the same text.

Texts are encoded whole by both. Where tokens of both end and marked tokens,
those that begin with a space, follow in both, a text can be cut into windows:
short runs of token ids whose alignment depends on nothing around them. The
same windows return all over a corpus, so each is aligned once.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.memo import Memo, totals
from marquee.llm.packing import MIX, arrow_schema, join_hashes, stored, utf8

BLOCK_BYTES = 1_000_000
PAIRS_AT_ONCE = 2_000_000
ROWS_AT_ONCE = 500
# How byte-level tokenizers split texts before they merge bytes: contractions, words, numbers, symbols, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """The byte-level vocabulary of a tokenizer file, whose ids follow the order of its merges.

    Special tokens in texts are plain text.
    """

    def __init__(self, path: str):
        import tiktoken

        self.path = path
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        # Printable bytes stand for themselves in the vocabulary, the others for characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        special = {token["id"]: token["content"] for token in content["added_tokens"]}
        spelled = {k: bytes(map(byte_of.__getitem__, name)) for name, k in content["model"]["vocab"].items() if k not in special}
        merged = [content["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in content["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"the merges of {path} are not in the order of their ids")
        self.spelling = [spelled.get(k, b"") for k in range(1 + max([*spelled, *special]))]
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks={word: k for k, word in spelled.items()}, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text after a space."""
        return [self._encode_one(f" {text}") for text in texts]

    def _encode_one(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
        except ValueError:  # its patterns fail on white space of millions of characters, those of this slower library don't
            from tokenizers import Tokenizer

            whole = Tokenizer.from_file(self.path)
            whole.encode_special_tokens = True
            return np.array(whole.encode(text, add_special_tokens=False).ids, np.int32)


class PieceTokenizer:
    """A ``sentencepiece`` model, which puts a space before every text."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        self.spelling = [bytes([int(piece[3:-1], 16)]) if self.model.is_byte(k) else piece.replace("▁", " ").encode()
                         for k, piece in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int32) for ids in self.model.encode(texts, num_threads=1)]


class Aligner:
    """Aligns texts in blocks; ids are linked where the bytes of their tokens overlap."""

    def __init__(self, left: ByteTokenizer | PieceTokenizer, right: ByteTokenizer | PieceTokenizer):
        self.tokenizers = (left, right)
        self.sizes = [np.array([len(s) for s in t.spelling]) for t in self.tokenizers]
        self.marked = [np.array([s[:1] == b" " for s in t.spelling]) for t in self.tokenizers]
        self.n_ids = max(map(len, self.sizes))
        # Every id as text, after each mark that can stand before it.
        self.names = [f"{mark}{k}" for mark in "\n;|," for k in range(self.n_ids)]
        self.windows = Memo(self._align, most=200_000)

    def block(self, texts: list[bytes]) -> dict[str, list | np.ndarray]:
        """Per text: n_a, n_b, n_links, its groups as text, and its linked pairs end to end."""
        own = [t.encode([text.decode() for text in texts]) for t in self.tokenizers]
        usable = [self._spelled(text, *both) for text, *both in zip(texts, *own, strict=True)]
        own = [[ids if good else ids[:0] for ids, good in zip(side, usable, strict=True)] for side in own]
        counts = [np.fromiter(map(len, side), np.int64, len(side)) for side in own]
        ids = [np.concatenate(side) for side in own]
        begins, n_windows = self._anchors(ids, counts)
        first, places = _distinct(ids, begins)
        places = self.windows.places(_runs(ids, begins, first))[places]
        links, n_links = self.windows.rows(places)
        notes = [self.windows.notes[k] for k in places.tolist()]
        ends = np.cumsum(n_windows).tolist()
        groups = [";".join(notes[low:high]) for low, high in zip([0, *ends[:-1]], ends, strict=True)]
        return {"n_a": counts[0], "n_b": counts[1], "n_links": totals(n_links, n_windows), "groups": groups, "links": links}

    def _spelled(self, text: bytes, *both: np.ndarray) -> bool:
        """Whether the tokens of both spell the text after a space."""
        spaced = b" " + text
        return text != b"" and all(b"".join(map(t.spelling.__getitem__, ids.tolist())) == spaced
                                   for t, ids in zip(self.tokenizers, both, strict=True))

    def _anchors(self, ids: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        """The first token of every window on each side, and each text's number of windows."""
        begins = [np.cumsum(size[own]) - size[own] for size, own in zip(self.sizes, ids, strict=True)]
        marks = [np.flatnonzero(marked[own]) for marked, own in zip(self.marked, ids, strict=True)]
        met = np.zeros(max((int(b[-1]) + 1 for b in begins if len(b)), default=0), np.int8)
        for begin, mark in zip(begins, marks, strict=True):
            met[begin[mark]] += 1
        first = [mark[met[begin[mark]] == 2] for begin, mark in zip(begins, marks, strict=True)]
        ends = np.cumsum(counts[0])
        return first, np.searchsorted(first[0], ends) - np.searchsorted(first[0], ends - counts[0])

    def _align(self, windows: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """The linked pairs of each window, as left id times the right vocabulary plus right id, and its groups as text."""
        raw = [b"".join(side) for side in zip(*windows, strict=True)]
        a, b = (np.frombuffer(side, np.int32).astype(np.int64) for side in raw)
        last = np.cumsum([len(window[0]) // 4 for window in windows]) - 1
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        ends = np.union1d(end_a, end_b)  # between two of these lies one token of each side
        links = a[np.searchsorted(end_a, ends)] * len(self.sizes[1]) + b[np.searchsorted(end_b, ends)]
        shared = np.intersect1d(end_a, end_b, assume_unique=True)
        group = np.concatenate([2 * np.searchsorted(shared, end_a), 2 * np.searchsorted(shared, end_b) + 1])
        opens = np.zeros(len(group), bool)
        opens[np.append(0, last[:-1] + 1)] = True
        order = np.argsort(group, kind="stable")
        new = np.diff(group[order], prepend=-1) != 0
        mark = np.where(opens[order], 0, np.where(new, 1 + group[order] % 2, 3))
        text = "".join(map(self.names.__getitem__, (mark * self.n_ids + np.concatenate([a, b])[order]).tolist()))
        return links, np.diff(np.searchsorted(ends, end_a[last], "right"), prepend=0), text[1:].split("\n")


@lru_cache(maxsize=1)
def aligner(left: str, right: str) -> Aligner:
    """A worker process keeps the vocabularies and aligned windows from task to task."""
    return Aligner(ByteTokenizer(left), PieceTokenizer(right))


def _distinct(ids: list[np.ndarray], begins: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One window of each kind in the block, and for each window which of these it equals, told by a 64-bit hash."""
    if not len(begins[0]):
        return begins[0], begins[0]
    hashes = np.zeros(len(begins[0]), np.uint64)
    for side, (own, begin) in enumerate(zip(ids, begins, strict=True)):
        place = np.arange(len(own)) - np.repeat(begin, np.diff(begin, append=len(own)))
        hashes += np.add.reduceat(join_hashes(own.astype(np.uint64) + np.uint64(1), (2 * place + side).astype(np.uint64) * MIX), begin)
    _, first, places = np.unique(hashes, return_index=True, return_inverse=True)
    return first, places


def _runs(ids: list[np.ndarray], begins: list[np.ndarray], chosen: np.ndarray) -> list[tuple[bytes, bytes]]:
    """The token ids of the chosen windows on both sides, as 32-bit numbers."""
    sides = []
    for own, begin in zip(ids, begins, strict=True):
        raw, bounds = own.tobytes(), 4 * np.append(begin, len(own))
        sides.append([raw[low:high] for low, high in zip(bounds[chosen].tolist(), bounds[chosen + 1].tolist(), strict=True)])
    return list(zip(*sides, strict=True))


def text_blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in blocks of about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy())
        cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(low, high - low) for low, high in zip(cuts[:-1], cuts[1:], strict=True) if high > low)


def align(docs: DataFrame, left: str, right: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, groups_sha256, links) per row.

    ``left`` is the path of a byte-level tokenizer file, ``right`` that of a
    piece model. A group is a shortest run of tokens between places where
    tokens of both end; links are the pairs of tokens that overlap, written as
    left id times the size of the right vocabulary plus right id, in 32 bits
    each, or in 64 for large vocabularies. A null or empty text, and one that either tokenizer can't spell, has
    no tokens: its numbers are 0 and its groups ''. Rows with null or repeated ids stay apart.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    columns = f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary"
    schema = arrow_schema(columns)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def pairs(batches):
        for block in text_blocks(batches):
            found = aligner(left, right)
            got = found.block(utf8(block["text"]))
            width = 4 if len(found.sizes[0]) * len(found.sizes[1]) <= 1 << 32 else 8
            ends = (width * np.cumsum(got["n_links"])).tolist()
            raw = got["links"].astype(f"u{width}").tobytes()
            out = [block["id"], got["n_a"], got["n_b"], got["n_a"] + got["n_b"] - got["n_links"], got["n_links"],
                   [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in got["groups"]],
                   [raw[low:high] for low, high in zip([0, *ends[:-1]], ends, strict=True)]]
            yield pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(out, schema, strict=True)], schema=schema)

    return rows.mapInArrow(pairs, columns)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """A few rows at a time, and the linked pairs of all of them."""
    for batch in batches:
        for begin in range(0, batch.num_rows, ROWS_AT_ONCE):
            some = batch.slice(begin, ROWS_AT_ONCE)
            raw, n = b"".join(some["links"].to_pylist()), pc.sum(some["n_links"]).as_py()
            yield some, np.frombuffer(raw, f"u{len(raw) // n if n else 8}").astype(np.int64)


def pair_counts(aligned: DataFrame, n_right: int) -> DataFrame:
    """(pair, n, best): how many links of all texts hold each pair, and whether no pair with its right id has more."""

    def count(batches):
        pairs, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _, links in _linked(batches):
            own, times = np.unique(links, return_counts=True)
            pairs, at = np.unique(np.concatenate([pairs, own]), return_inverse=True)
            n = np.bincount(at, np.concatenate([n, times]), len(pairs)).astype(np.int64)
            if len(pairs) > PAIRS_AT_ONCE:
                yield pa.RecordBatch.from_pydict({"pair": pairs, "n": n})
                pairs, n = pairs[:0], n[:0]
        yield pa.RecordBatch.from_pydict({"pair": pairs, "n": n})

    counts = aligned.select("n_links", "links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = stored(counts, "pair_counts")
    most = counts.groupBy((F.col("pair") % n_right).alias("right")).agg(F.max("n").alias("most"))
    return counts.withColumn("right", F.col("pair") % n_right).join(most, "right").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def weigh(aligned: DataFrame, counts: DataFrame, at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """``aligned`` with n_best and count_sum, and without its links.

    n_best: links whose pair is a most frequent one of its right id;
    count_sum: the counts of all links added up. The counts are sent to the
    tasks in blocks of about ``at_once`` pairs; each passes over the links once.
    """
    spark = aligned.sparkSession
    counts = stored(counts, "weighed_pairs")
    blocks = 1 + counts.count() // at_once
    out = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in out.schema)
    for block in range(blocks):
        own = counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block).toArrow().sort_by("pair")
        table = spark.sparkContext.broadcast([own[c].to_numpy() for c in ("pair", "n")] + [own["best"].to_numpy().astype(np.int64)])
        out = out.mapInArrow(_adder(table), schema)
    return out.drop("links")


def _adder(table):
    def add(batches):
        pairs, n, best = table.value
        for batch, own in _linked(batches):
            lengths = batch["n_links"].to_numpy()
            at = np.minimum(np.searchsorted(pairs, own), max(len(pairs) - 1, 0))
            known = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
            for name, values in (("n_best", best), ("count_sum", n)):
                sums = totals(np.where(known, values[at], 0) if len(pairs) else np.zeros(len(own), np.int64), lengths)
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(batch[name].to_numpy() + sums))
            yield batch

    return add
