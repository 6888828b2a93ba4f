"""Remove passages that occur more than once in a corpus.

Seed and extend: every window of ``length`` words holds an anchor, the run of
``seed`` words with the smallest hash in it, so two equal windows have equal
anchors. Anchors are joined first. Only around anchors that occur twice are
matches extended both ways, by joining the full windows that hold the anchor.
Overlapping windows that repeat make up the maximal repeats.

Documents travel in segments of many texts. For a join, a segment sends each
distinct hash once, packed by bucket, and gets back one bit for each: whether
another segment sent it too. A passage found in a third of all documents thus
costs a bucket one entry per segment, and no pairs are ever formed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.packing import arrow_schema, join_hashes, scatter, stored, utf8, window_hashes, word_blocks, word_hashes

SEGMENT_WORDS = 750_000
BUCKET_WORDS = 4_000_000
SENT = "segment long, stage int, bucket long, keys binary"
ANSWER = "segment long, stage int, bucket long, shared binary"


class Segment:
    """A segment's words with the hashes of its anchors and windows."""

    def __init__(self, packed: bytes, length: int, seed: int):
        self.rows = pa.ipc.open_stream(packed).read_all()
        texts = [text.split() for text in utf8(self.rows["text"].combine_chunks())]
        self.lengths = np.array([len(words) for words in texts], np.int64)
        self.words = [word for words in texts for word in words]
        self.length = length
        hashes = word_hashes(self.words)
        seeds = window_hashes(hashes, seed)
        n = max(0, len(hashes) - length + 1)
        ends = np.repeat(np.cumsum(self.lengths), self.lengths)
        self.starts = np.flatnonzero(np.arange(n) + length <= ends[:n])  # windows within one document
        anchor = _least(seeds, length - seed + 1)[self.starts]
        # The anchor's hash for each window, and how often anchors with that hash stand in the segment.
        self.anchors, self.anchor_of = np.unique(seeds[anchor], return_inverse=True)
        chosen, first = np.unique(anchor, return_index=True)
        self.anchor_count = np.bincount(self.anchor_of[first], minlength=len(self.anchors))
        self.hashes = hashes

    def windows(self, shared: np.ndarray) -> None:
        """Keep the windows whose anchor occurs again, here or elsewhere."""
        again = shared | (self.anchor_count > 1)
        self.starts = self.starts[again[self.anchor_of]]
        windows = window_hashes(self.hashes, self.length)[self.starts]
        self.keys, first, self.key_of, self.key_count = np.unique(
            windows, return_index=True, return_inverse=True, return_counts=True)
        # Equal keys must also agree on the bucket, which comes from a second hash.
        self.second = window_hashes(join_hashes(self.hashes, ~self.hashes), self.length)[self.starts[first]]

    def repeated(self, shared: np.ndarray) -> np.ndarray:
        """For each word, whether a repeated window covers it."""
        starts = self.starts[(shared | (self.key_count > 1))[self.key_of]]
        edge = np.zeros(len(self.words) + 1, np.int64)
        edge[starts] += 1
        edge[starts + self.length] -= 1
        return np.cumsum(edge[:-1]) > 0


def _least(values: np.ndarray, n: int) -> np.ndarray:
    """The place of the first smallest value in every run of ``n``."""
    if len(values) < n:
        return np.zeros(0, np.int64)
    at, width = np.arange(len(values)), 1
    while width < n:
        step = min(width, n - width)
        left, right = at[:-step], at[step:]
        at, width = np.where(values[left] <= values[right], left, right), width + step
    return at


def _answers(answers: pa.Table, stage: int, keys: np.ndarray, places: np.ndarray, buckets: int) -> np.ndarray:
    """The bits that came back, in the order of the keys sent."""
    back = {row["bucket"]: row["shared"] for row in answers.to_pylist() if row["stage"] == stage}
    shared = np.zeros(len(keys), bool)
    for bucket, at in scatter(places, buckets):
        shared[at] = np.unpackbits(np.frombuffer(back[bucket], np.uint8), count=len(at)).astype(bool)
    return shared


def _send(segment: int, stage: int, keys: np.ndarray, places: np.ndarray, buckets: int) -> dict[str, list]:
    rows = [(segment, stage, bucket, keys[at].tobytes()) for bucket, at in scatter(places, buckets)]
    return dict(zip(("segment", "stage", "bucket", "keys"), map(list, zip(*rows, strict=True)) if rows else ([],) * 4, strict=True))


def _shared(sent: DataFrame) -> DataFrame:
    """Answer every sent key with whether another segment sent it to the same bucket."""
    schema = arrow_schema(ANSWER)

    def answer(table):
        keys = [np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()]
        _, at, counts = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        bits = np.split(counts[at] > 1, np.cumsum([len(x) for x in keys])[:-1])
        return pa.Table.from_arrays([table["segment"], table["stage"], table["bucket"],
                                     pa.array([np.packbits(x).tobytes() for x in bits], pa.binary())], schema=schema)

    return sent.groupBy("bucket").applyInArrow(answer, ANSWER)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 35,
                   seed: int = 10) -> DataFrame:
    """(id, n_words, n_removed, kept) per row; kept: the words left, joined by one space.

    A word goes when it stands in ``length`` consecutive words of one text
    that also start anywhere else in the corpus, the same text included.
    Every copy goes, the first too, and all are judged on the input. Words
    end at ASCII white space; null and empty texts have none. Repeated rows
    count as copies of each other.
    """
    if not 1 <= seed <= length:
        raise ValueError("seed must be from 1 to length")
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def pack(batches):
        for block, lengths, _ in word_blocks(batches, bytes.split, "text", SEGMENT_WORDS):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(block)
            yield pa.RecordBatch.from_pydict({"n_words": [int(lengths.sum())], "packed": [sink.getvalue().to_pybytes()]})

    segments = stored(rows.mapInArrow(pack, "n_words long, packed binary")
                      .select(F.monotonically_increasing_id().alias("segment"), "*"), "segments")
    buckets = 16 + (segments.agg(F.sum("n_words")).first()[0] or 0) // BUCKET_WORDS
    sent = arrow_schema(SENT)

    def anchors(batches):
        for batch in batches:
            for number, packed in zip(batch["segment"].to_pylist(), batch["packed"].to_pylist(), strict=True):
                own = Segment(packed, length, seed)
                yield pa.RecordBatch.from_pydict(_send(number, 1, own.anchors, own.anchors, buckets), sent)

    def extend(left, right):
        own = Segment(left["packed"][0].as_py(), length, seed)
        own.windows(_answers(right, 1, own.anchors, own.anchors, buckets))
        return pa.Table.from_pydict(_send(left["segment"][0].as_py(), 2, own.keys, own.second, buckets), sent)

    result = f"id {id_type}, n_words long, n_removed long, kept string"
    result_schema = arrow_schema(result)

    def remove(left, right):
        own = Segment(left["packed"][0].as_py(), length, seed)
        own.windows(_answers(right, 1, own.anchors, own.anchors, buckets))
        gone = own.repeated(_answers(right, 2, own.keys, own.second, buckets))
        kept, removed, begin = [], [], 0
        for n in own.lengths.tolist():
            mask = gone[begin:begin + n]
            removed.append(int(mask.sum()))
            words = own.words[begin:begin + n]
            kept.append(b" ".join(words if not removed[-1] else [words[k] for k in np.flatnonzero(~mask)]))
            begin += n
        return pa.Table.from_arrays([own.rows["id"], pa.array(own.lengths), pa.array(removed, pa.int64()),
                                     pa.array(kept, pa.binary()).cast(pa.string())], schema=result_schema)

    with_answers = lambda answers: segments.select("segment", "packed").groupBy("segment").cogroup(answers.groupBy("segment"))
    first = stored(_shared(segments.select("segment", "packed").mapInArrow(anchors, SENT)), "anchors")
    second = stored(_shared(with_answers(first).applyInArrow(extend, SENT)), "windows")
    return with_answers(first.unionByName(second)).applyInArrow(remove, result)
