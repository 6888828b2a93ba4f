"""Documents packed into training sequences of a fixed number of tokens.

Texts are cut into pieces only where they are longer than a sequence. Pieces
are packed by best fit, longest first: each goes where it leaves the least
room. Groups of pieces drawn by hash are packed side by side on the cluster,
which costs at most one loosely filled sequence a group.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.memo import Memo, totals
from marquee.llm.packing import arrow_schema, stored, word_blocks

BLOCK_WORDS = 200_000
STOP = re.compile(rb"(?<=[a-z])([.,])(?=[ \t-\r])")
GROUP_PIECES = 10_000


def pieces(docs: DataFrame, tokenizer: str, limit: int = 4096, end: int = 1, id_col: str = "doc_id",
           text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """(id, piece, start, length, ids_crc32) for each piece of each text; ``with_ids`` adds its token ids.

    ``tokenizer`` is the path of a tokenizer file whose tokens don't span
    white space, so that each different word is encoded once. ``end`` follows
    every text; a null or empty text has this token alone. A piece holds
    ``limit`` tokens, the last one of a text what is left. Rows with a null
    or repeated id are packed like any other.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    columns = f"id {id_type}, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    schema = arrow_schema(columns)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def cut(batches):
        words = encoded_words(tokenizer)
        for block, n_words, found in word_blocks(batches, split_words, "text", BLOCK_WORDS):
            ids, lengths = words.rows(words.places(found))
            n_ids = totals(lengths, n_words)
            with_end = np.full(len(ids) + len(n_words), end, "<u4")
            with_end[np.arange(len(ids)) + np.repeat(np.arange(len(n_words)), n_ids)] = ids
            n_pieces = n_ids // limit + 1
            row = np.repeat(np.arange(len(n_words)), n_pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
            length = np.minimum(n_ids[row] + 1 - piece * limit, limit)
            bounds = np.concatenate([[0], np.cumsum(length)]).tolist()
            raw = memoryview(with_end)
            crc = [zlib.crc32(raw[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            out = [block["id"].combine_chunks().take(pa.array(row)), piece, piece * limit, length, crc]
            if with_ids:
                out.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(with_end.astype(np.int32))))
            yield pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(out, schema, strict=True)], schema=schema)

    return rows.mapInArrow(cut, columns)


def split_words(text: bytes) -> list[bytes]:
    """Words in lower case, with a full stop or comma after a letter as a word of its own.

    The tokenizer does the same, so the ids stay as they are and fewer words differ.
    Texts that may hold special tokens keep their case, which tells those apart.
    """
    return STOP.sub(rb" \1 ", text if b"<|" in text else text.lower()).split()


@lru_cache(maxsize=1)
def encoded_words(tokenizer: str) -> Memo:
    """The token ids of words in UTF-8. A worker process keeps them from task to task."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    encoder = Tokenizer.from_file(tokenizer)

    def encode(words: list[bytes]) -> tuple[list, list, list]:
        ids = [found.ids for found in encoder.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
        return list(chain.from_iterable(ids)), list(map(len, ids)), []

    return Memo(encode, most=600_000)


class OpenSequences:
    """A segment tree over the room that open sequences have left.

    Leaf r holds the sequences with room for r more tokens, each node how many
    lie below it. The least sufficient room is found in two walks of the tree's height.
    """

    def __init__(self, limit: int):
        self.size = 1 << limit.bit_length()
        self.count = [0] * (2 * self.size)
        self.at: list[list[int]] = [[] for _ in range(limit + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, sequence: int) -> None:
        self.at[room].append(sequence)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room for ``length`` tokens."""
        node = length + self.size
        while not self.count[node]:
            while node & 1:  # nothing to the right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._change(room, -1)
        return room, self.at[room].pop()


def best_fit(lengths: list[int], limit: int) -> tuple[list[int], list[int]]:
    """The sequence and the offset of each piece; ``lengths`` must fall."""
    bins, sequences, offsets, n = OpenSequences(limit), [], [], 0
    for length in lengths:
        room, sequence = bins.take(length) or (limit, n)
        n += sequence == n
        sequences.append(sequence)
        offsets.append(limit - room)
        if room > length:
            bins.add(room - length, sequence)
    return sequences, offsets


def pack(cut: DataFrame, limit: int = 4096, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``cut``, as ``pieces`` gives it, with the sequence_id and offset of every piece.

    A task holds about ``group_pieces`` pieces at once. The same pieces get the
    same places in every run; equal pieces are interchangeable.
    """
    cut = stored(cut, "pieces")
    groups = 1 + cut.count() // group_pieces
    columns = [f"{f.name} {f.dataType.simpleString()}" for f in cut.schema] + ["sequence_id long", "offset long"]

    def place(key, table):
        order = [("length", "descending"), ("id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")]
        table = table.sort_by(order)
        sequences, offsets = best_fit(table["length"].to_pylist(), limit)
        own = np.array(sequences, np.int64) + (key[0].as_py() << 32)
        return table.drop_columns("group").append_column("sequence_id", pa.array(own)).append_column("offset", pa.array(offsets, pa.int64()))

    group = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups))
    return cut.withColumn("group", group).groupBy("group").applyInArrow(place, ", ".join(columns))


def token_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the tokens of each sequence, from packed pieces that carry their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))
