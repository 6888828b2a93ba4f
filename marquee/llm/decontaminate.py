"""Find benchmark passages in a corpus through a positional inverted index.

The corpus is indexed once in segments of consecutive documents. A segment
maps each term to the positions where it stands. Phrases are then looked up
in every segment: the postings of a phrase's rarest term give the candidate
places, and the postings of its other terms, moved by their offset in the
phrase, must agree. With a tolerance, words may stand a little off their
place, which gives proximity matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.packing import arrow_schema, stored, utf8, word_blocks, word_hashes

# Lower-cases A-Z and turns ASCII characters other than letters and digits into spaces.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
SEGMENT_WORDS = 1_000_000
BLOCK_WORDS = 2_000_000  # of phrases held in memory at once
RUNS_AT_ONCE = 50_000
GAP = 64  # empty positions between documents, so that no match spans two


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index ``docs``: one row per segment, in a new shared folder.

    Holds per segment the documents' ids and lengths, the sorted term hashes
    with their numbers of postings, and all postings as position differences.
    Null and empty texts have no terms but keep their row.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    columns = f"ids array<{id_type}>, lengths array<int>, terms binary, counts binary, postings binary"
    schema = arrow_schema(columns)
    index = rows.mapInArrow(lambda batches: _index(batches, schema), columns)
    return stored(index.select(F.monotonically_increasing_id().alias("segment"), "*"), "token_index")


def _index(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for rows, lengths, words in word_blocks(batches, terms_of, "text", SEGMENT_WORDS):
        hashes = word_hashes(words)
        order = np.argsort(hashes, kind="stable")
        terms, counts = np.unique(hashes[order], return_counts=True)
        place = np.arange(len(words)) + np.repeat(np.arange(len(lengths)) * GAP, lengths)
        yield pa.RecordBatch.from_pydict({
            "ids": [rows["id"].to_pylist()], "lengths": [lengths], "terms": [terms.tobytes()],
            "counts": [counts.astype(np.int32).tobytes()],
            "postings": [np.diff(place[order], prepend=0).astype(np.int32).tobytes()]}, schema)


def find_phrases(index: DataFrame, phrases: DataFrame, id_col: str = "item_id", text_col: str = "text",
                 window: int = 10, slop: int = 2) -> DataFrame:
    """Per indexed document, what it shares with ``phrases``.

    A phrase row stands for each of its runs of ``window`` words, or for all
    its words if there are fewer; one without words matches nothing. Returns
    id, n_words, n_hit (words inside an exact occurrence), items (sorted
    distinct ids with an exact occurrence) and near_items (with an occurrence
    whose words stand up to ``slop`` words off their place, counted from the
    window's rarest word; exact ones included). Phrases with a null id count
    for n_hit only. Phrases are looked up in blocks of bounded size, each
    against all segments.
    """
    if not 0 <= slop < GAP // 2:
        raise ValueError(f"slop must be at least 0 and below {GAP // 2}")
    id_type = phrases.schema[id_col].dataType.simpleString()
    hits = None
    for block in _blocks(phrases.select(id_col, F.col(text_col).cast("string")), window):
        found = _search(index, block, slop, id_type)
        hits = found if hits is None else hits.unionByName(found)
    documents = index.select("segment", F.posexplode(F.arrays_zip("ids", "lengths")).alias("at", "d"))
    documents = documents.select("segment", "at", F.col("d.ids").alias("id"), F.col("d.lengths").cast("long").alias("n_words"))
    none = F.array().cast(f"array<{id_type}>")
    if hits is None:
        return documents.select("id", "n_words", F.lit(0).cast("long").alias("n_hit"), none.alias("items"), none.alias("near_items"))
    merged = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c))))
    hits = hits.groupBy("segment", "at").agg(F.size(merged("words")).cast("long").alias("n_hit"), merged("items").alias("items"),
                                             merged("near_items").alias("near_items"))
    return documents.join(hits, ["segment", "at"], "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"))


def _blocks(phrases: DataFrame, window: int) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """(ids of the items that hold each window, windows' terms padded with 0, windows' lengths), in blocks of bounded size.

    Equal windows of several items are one, so a shared passage is looked up once.
    """
    columns = f"run binary, item {phrases.schema[0].dataType.simpleString()}"
    schema = arrow_schema(columns)

    def runs(batches):
        for batch in batches:
            for at, text in enumerate(utf8(batch.column(1))):
                terms = word_hashes(terms_of(text))
                count = max(1, len(terms) - window + 1) if len(terms) else 0
                for low in range(0, count, RUNS_AT_ONCE):
                    own = [terms[k:k + window].tobytes() for k in range(low, min(low + RUNS_AT_ONCE, count))]
                    yield pa.RecordBatch.from_arrays([pa.array(own, pa.binary()), batch.column(0).take(pa.array([at] * len(own)))], schema=schema)

    items, found, held = [], [], 0
    for run, item in phrases.mapInArrow(runs, columns).distinct().orderBy("run", "item").toLocalIterator():
        if held >= BLOCK_WORDS:
            yield _pad(items, found, window)
            items, found, held = [], [], 0
        if not found or found[-1] != run:
            found.append(run)
            items.append([])
            held += window
        items[-1].append(item)
        held += 1
    if found:
        yield _pad(items, found, window)


def _pad(items: list, runs: list[bytes], window: int) -> tuple[list, np.ndarray, np.ndarray]:
    lengths = np.array([len(run) // 8 for run in runs])
    terms = np.zeros((len(runs), window), np.uint64)
    terms[np.arange(window) < lengths[:, None]] = np.frombuffer(b"".join(runs), np.uint64)
    return items, terms, lengths


def _search(index: DataFrame, block: tuple, slop: int, id_type: str) -> DataFrame:
    items, terms, lengths = block
    shared = index.sparkSession.sparkContext.broadcast((items, terms, lengths, np.unique(terms)))

    def count(batches):
        vocabulary, total = shared.value[3], np.zeros(len(shared.value[3]), np.int64)
        for batch in batches:
            for own, counts in zip(batch["terms"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                own, counts = np.frombuffer(own, np.uint64), np.frombuffer(counts, np.int32)
                at, there = _lookup(own, vocabulary)
                total[there] += counts[at[there]]
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": at, "n": total[at]})

    # One row per vocabulary term of the block at most, so the block's size bounds what comes back.
    frequency = np.zeros(len(shared.value[3]), np.int64)
    for term, n in index.select("terms", "counts").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        frequency[term] = n
    rarity = frequency[np.searchsorted(shared.value[3], terms)]
    rarity[np.arange(terms.shape[1]) >= lengths[:, None]] = np.iinfo(np.int64).max
    order = index.sparkSession.sparkContext.broadcast(np.argsort(rarity, axis=1, kind="stable"))

    columns = f"segment long, at int, words array<int>, items array<{id_type}>, near_items array<{id_type}>"
    schema = arrow_schema(columns)

    def search(batches):
        items, terms, lengths, _ = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                found = _match(row, terms, lengths, order.value, slop)
                if found:
                    yield pa.RecordBatch.from_pydict(_hits(row, items, lengths, found), schema)

    return index.mapInArrow(search, columns)


def _lookup(own: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` stand in the sorted ``own``, and whether they do."""
    if not len(own):
        return np.zeros(wanted.shape, np.int64), np.zeros(wanted.shape, bool)
    at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
    return at, own[at] == wanted


def _match(row: dict, terms: np.ndarray, lengths: np.ndarray, order: np.ndarray, slop: int) -> tuple | None:
    """(window, start, exact) of each near or exact occurrence in a segment."""
    own, counts = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["counts"], np.int32).astype(np.int64)
    at, there = _lookup(own, terms)
    whole = np.flatnonzero((there | (np.arange(terms.shape[1]) >= lengths[:, None])).all(axis=1))
    if not len(whole):
        return None
    places = np.cumsum(np.frombuffer(row["postings"], np.int32), dtype=np.int64)
    keys = (np.repeat(np.arange(len(own)), counts) << 32) + places  # sorted by term, then place
    begins = np.cumsum(counts) - counts
    rarest = at[whole, order[whole, 0]]
    n = counts[rarest]
    window = np.repeat(whole, n)
    seed = np.repeat(begins[rarest] - np.cumsum(n) + n, n) + np.arange(n.sum())
    start = places[seed] - order[window, 0]
    exact = np.ones(len(window), bool)
    for rank in range(1, terms.shape[1]):
        offset = order[window, rank]
        asked = rank < lengths[window]
        key = (at[window, offset] << 32) + start + offset
        near = np.searchsorted(keys, key - slop)
        ok = ~asked | (keys[np.minimum(near, len(keys) - 1)] - key <= slop) & (near < len(keys))
        same = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        exact &= ~asked | (keys[same] == key)
        window, start, exact = window[ok], start[ok], exact[ok]
    return (window, start, exact) if len(window) else None


def _hits(row: dict, items: list, lengths: np.ndarray, found: tuple) -> dict[str, list]:
    window, start, exact = found
    sizes = np.array(row["lengths"], np.int64)
    begins = np.cumsum(sizes + GAP) - sizes - GAP
    # A near occurrence may begin before the document's first word, but its rarest word is inside.
    document = np.searchsorted(begins, start + GAP // 2, side="right") - 1
    order = np.argsort(document, kind="stable")
    ends = np.flatnonzero(np.diff(document[order])) + 1
    own = lambda which: sorted(set().union(*(items[w] for w in np.unique(window[which]))) - {None})
    out = {"segment": [], "at": [], "words": [], "items": [], "near_items": []}
    for mine in np.split(order, ends):
        at, sure = document[mine[0]], mine[exact[mine]]
        places = np.arange(lengths.max())
        words = np.unique((start[sure, None] - begins[at] + places)[places < lengths[window[sure], None]])
        for name, value in zip(out, (row["segment"], int(at), words, own(sure), own(mine)), strict=True):
            out[name].append(value)
    return out
