"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within ``reach`` bits are found without comparing all of them.
They are cut into so few segments that two near fingerprints must agree in
one of them but for one bit at most. Each fingerprint is indexed under its
segments with one bit deleted, once for every bit; equal entries are joined
and their fingerprints compared in full. With an even ``reach`` one segment
must even agree whole, so it needs a single entry.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components, join_counted
from marquee.llm.packing import arrow_schema, scatter, stored, word_blocks

BLOCK_WORDS = 500_000
BUCKET_ENTRIES = 1_000_000
LONG_RUN = 64  # equal entries beyond this are linked by a spanning forest
BLOCK_RUN = 8_192  # and beyond this, in blocks spread over tasks


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """(id, print) per row: the SimHash of the text's word shingles, as a signed 64-bit number.

    A-Z are lower-cased and words end at ASCII white space. A shorter text is
    one shingle; a null text or one without words has print 0.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def prints(batches):
        for block, lengths, words in word_blocks(batches, lambda text: text.lower().split(), "text", BLOCK_WORDS):
            yield pa.RecordBatch.from_arrays([block["id"].combine_chunks(), pa.array(_prints(lengths, words, shingle).view(np.int64))],
                                             names=["id", "print"])

    return rows.mapInArrow(prints, f"id {id_type}, print long")


def _prints(lengths: np.ndarray, words: list[bytes], shingle: int) -> np.ndarray:
    out = np.zeros(len(lengths), np.uint64)
    if not words:
        return out
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    full = np.flatnonzero(lengths)
    counts = np.maximum(lengths[full] - shingle + 1, 1)
    first = np.repeat((np.cumsum(lengths) - lengths)[full] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    last = first + np.repeat(np.minimum(lengths[full], shingle), counts) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(begins[first].tolist(), ends[last].tolist(), strict=True)),
                         np.uint64, len(first))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.add.reduceat(bits, np.cumsum(counts) - counts, axis=0, dtype=np.int32)
    out[full] = np.packbits(2 * ones > counts[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


class Variants:
    """The entries under which a fingerprint is indexed, for links of up to ``reach`` bits."""

    def __init__(self, reach: int):
        # Segments that may differ by one bit use up two of reach + 1 differences, the others one.
        loose, exact = divmod(reach + 1, 2)
        bounds = np.linspace(0, 64, loose + exact + 1).astype(int)
        self.reach, self.segments = reach, []  # (mask, first variant, whether a bit may differ)
        self.masks = []
        for k, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            mask = sum(1 << bit for bit in range(low, high))
            self.segments.append((np.uint64(mask), len(self.masks), int(low), k < loose))
            self.masks += [mask ^ (1 << bit) for bit in range(low, high)] if k < loose else [mask]

    def entries(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(variant, value, print) for each print and variant."""
        masks = np.array(self.masks, np.uint64)
        return (np.repeat(np.arange(len(masks)), len(prints)), (masks[:, None] & prints).ravel(), np.tile(prints, len(masks)))

    def linked(self, left: np.ndarray, right: np.ndarray, variant: np.ndarray) -> np.ndarray:
        """Whether prints are near and ``variant`` is the first one they share, so each pair counts once."""
        differing = left ^ right
        first = np.full(differing.shape, -1)
        for mask, begin, low, loose in reversed(self.segments):
            inside = differing & mask
            n = np.bitwise_count(inside)
            bit = np.bitwise_count(inside - np.uint64(1) & ~inside) if loose else 0
            first = np.where(n == 0, begin, np.where((n == 1) & loose, begin + np.where(n == 1, bit, low) - low, first))
        return (np.bitwise_count(differing) <= self.reach) & (first == variant) & (differing != 0)


def near_links(prints: DataFrame, reach: int = 4) -> DataFrame:
    """Edges (a, b) that connect all distinct values of ``print`` within ``reach`` bits of each other.

    Every two near values are connected, directly or over others; large
    groups get a spanning forest instead of all their pairs.
    """
    distinct = stored(prints.where("print is not null").select("print").distinct(), "prints")
    variants = Variants(reach)
    buckets = 16 + distinct.count() * len(variants.masks) // BUCKET_ENTRIES
    schema = arrow_schema("bucket long, variant binary, value binary, print binary")

    def index(batches):
        for batch in batches:
            columns = variants.entries(batch["print"].to_numpy().view(np.uint64))
            for bucket, at in scatter(columns[1] + columns[0].astype(np.uint64), buckets):
                yield pa.RecordBatch.from_pydict(dict(zip(schema.names, ([bucket], *([c[at].tobytes()] for c in columns)), strict=True)), schema)

    found = arrow_schema("a long, b long, variant int, left binary, right binary")

    def join(table):
        columns = [np.concatenate([np.frombuffer(x, kind) for x in table[name].to_pylist()])
                   for name, kind in (("variant", np.int64), ("value", np.uint64), ("print", np.uint64))]
        return pa.Table.from_pydict(_join(*columns, variants), found)

    def compare(batches):
        for batch in batches:
            for row in batch.to_pylist():
                left, right = (np.frombuffer(row[x], np.uint64) for x in ("left", "right"))
                a, b = _forest(left, right, row["variant"], variants)
                yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    columns = "a long, b long, variant int, left binary, right binary"
    joined = stored(distinct.mapInArrow(index, "bucket long, variant binary, value binary, print binary")
                    .groupBy("bucket").applyInArrow(join, columns), "links")
    blocks = joined.where("left is not null").repartition(F.xxhash64("left", "right"))
    return joined.where("left is null").select("a", "b").unionByName(blocks.mapInArrow(compare, "a long, b long"))


def _join(variant: np.ndarray, value: np.ndarray, prints: np.ndarray, variants: Variants) -> dict[str, list]:
    """Links between equal entries; runs too long for one task come back as pairs of blocks."""
    order = np.lexsort((value, variant))
    variant, value, prints = variant[order], value[order], prints[order]
    new = np.concatenate([[True], (variant[1:] != variant[:-1]) | (value[1:] != value[:-1])])
    begins = np.flatnonzero(new)
    sizes = np.diff(np.append(begins, len(new)))
    run = np.cumsum(new) - 1
    edges, blocks = [], []
    for begin, size in zip(begins[sizes > LONG_RUN], sizes[sizes > LONG_RUN], strict=True):
        members = prints[begin:begin + size]
        parts = np.array_split(members, -(-size // BLOCK_RUN))
        if len(parts) == 1:
            edges.append(_forest(members, members, variant[begin], variants))
        else:
            blocks += [(int(variant[begin]), p.tobytes(), q.tobytes()) for k, p in enumerate(parts) for q in parts[k:]]
    left, shift = np.flatnonzero(sizes[run] <= LONG_RUN), 1
    while len(left := left[left + shift < len(run)]) and len(left := left[run[left] == run[left + shift]]):
        near = left[variants.linked(prints[left], prints[left + shift], variant[left])]
        edges.append((prints[near], prints[near + shift]))
        shift += 1
    a, b = (np.concatenate([e[k] for e in edges]).view(np.int64) if edges else np.zeros(0, np.int64) for k in (0, 1))
    none = [None] * len(blocks)
    return {"a": [*a.tolist(), *none], "b": [*b.tolist(), *none], "variant": [None] * len(a) + [x[0] for x in blocks],
            "left": [None] * len(a) + [x[1] for x in blocks], "right": [None] * len(a) + [x[2] for x in blocks]}


def _forest(left: np.ndarray, right: np.ndarray, variant: int, variants: Variants) -> tuple[np.ndarray, np.ndarray]:
    """Links between ``left`` and ``right`` that connect all that are near, without closing circles."""
    nodes, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    group, a, b = np.arange(len(nodes)), [], []
    right_at = at[len(left):]
    for k, own in enumerate(left):
        near = right_at[variants.linked(own, right, variant)]
        groups, first = np.unique(group[near], return_index=True)
        other = groups != group[at[k]]
        if other.any():
            a += [own] * int(other.sum())
            b += nodes[near[first[other]]].tolist()
            group[np.isin(group, groups[other])] = group[at[k]]
    return np.array(a, np.uint64), np.array(b, np.uint64)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    reach: int = 4) -> DataFrame:
    """(id, print, component) per row; component: the smallest id connected over links of near prints.

    Rows whose ids are all null in a component have a null component. Repeated
    rows have equal prints and so share their component.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    groups = connected_components(near_links(prints, reach)).withColumnRenamed("node", "print")
    owners = prints.groupBy("print").agg(F.min("id").alias("least"), F.count("*").alias("copies")).join(groups, "print", "left")
    owners = stored(owners.withColumn("component", F.coalesce("component", "print")), "owners")
    least = owners.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("n"))
    owners = stored(join_counted(owners, least, "component", owners.count()).select(
        "print", "component_id", F.col("copies").alias("n")), "owners")
    return join_counted(prints, owners, "print", prints.count()).select("id", "print", F.col("component_id").alias("component"))
