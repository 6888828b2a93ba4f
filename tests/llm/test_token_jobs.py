"""Token alignment, sequence packing and the filter audit, held against brute-force versions."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from marquee.llm import alignment, filter_audit, queries, sequences

COLUMNS = "doc_id long, text string, source string, id string, piece string, fails string, n long, links string"


def tables(spark, folder, texts, labels=()):
    """Made-up documents, with columns named like the operators' own, and labels."""
    rows = [(k, text, ["a", "b", None, ""][k % 4 if k is not None else 0], "x", "x", "x", 1, "x") for k, text in texts]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int, id string").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with odd white space, characters that tokenizers cut up, special tokens, copies and nulls."""
    draw = random.Random(5)
    words = ["the", "River", "naïve", "don't", "3,141", "strömung", "漢字", "🙂", "éa", "<|endoftext|>", "</s>", "#x", "ABC", "A|B", "ﬁne"]
    gaps = [" "] * 12 + ["  ", "\n", "\n\n ", "\t", "   ", "\xa0", " \xa0 ", "\x1c", "  ", " \n", "\r\n"]
    made = ["".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randrange(1, 320))) for _ in range(60)]
    odd = [None, "", " ", "  ", "\n", "a", " a ", "a  ", "a \n ", "a▁b", "▁", "\x00", "x\x1c  y", "x\xa0  y", "x\xa0 y", "word " * 9000, "q" * 3000]
    return list(enumerate([*made, *odd, *made[:6], None])) + [(3, made[3]), (None, made[4]), (None, made[4]), (None, None), (7, "other text")]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    labels = [(k, k % 3 % 2, int(k % 5 == 0), "x") for k in range(0, 90, 2)] + [(4, 1, 1, "x"), (None, 1, 1, "x"), (8, None, None, "x")]
    return tables(spark, str(tmp_path_factory.mktemp("tokens")), texts, labels)


@pytest.fixture(scope="module")
def whole():
    """The library's own encoding of whole texts."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def brute_alignment(texts, whole, left, right):
    per_text = []
    for _, text in texts:
        full = (" " + (text or "")).encode()
        a = whole(" " + text) if text else []
        b = right.model.encode(text) if text else []
        spans = []
        for ids, tokenizer in ((a, left), (b, right)):
            ends = list(itertools.accumulate(len(tokenizer.spelling[k]) for k in ids))
            spans.append(list(zip([0, *ends[:-1]], ends, ids)))
        if not text or any(b"".join(t.spelling[k] for k in ids) != full for ids, t in ((a, left), (b, right))):
            per_text.append(None)
            continue
        links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
        cuts = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
        groups = [[[str(k) for low, end, k in side if begin <= low and end <= cut] for side in spans] for begin, cut in zip([0, *cuts[:-1]], cuts)]
        per_text.append((len(a), len(b), len(cuts), links, ";".join("|".join(map(",".join, group)) for group in groups)))
    return per_text


def test_alignment_equals_brute_force(spark, tmp_path, texts, whole):
    short = [(k, text) for k, text in texts if len(text or "") < 4000]
    got = queries.aligned_tokens(spark, tables(spark, str(tmp_path), short)).collect()
    folder = os.environ["TOKENIZER_DIR"]
    want = brute_alignment(short, whole, alignment.ByteTokenizer(f"{folder}/byte_bpe_50k.json"), alignment.PieceTokenizer(f"{folder}/piece_bpe_32k.model"))
    counts = Counter(link for found in want if found for link in found[3])
    most = Counter()
    for (_, right), n in counts.items():
        most[right] = max(most[right], n)
    rows = []
    for (k, _), found in zip(short, want):
        if found is None:
            rows.append((k, 0, 0, 0, 0, 0, 0, ""))
        else:
            n_a, n_b, n_groups, links, groups = found
            best = sum(counts[link] == most[link[1]] for link in links)
            rows.append((k, n_a, n_b, n_groups, len(links), best, sum(counts[link] for link in links), hashlib.sha256(groups.encode()).hexdigest()))
    assert Counter(map(tuple, got)) == Counter(rows)
    assert sum(found is None for found in want) > 5 and sum(row[1] for row in rows) > 10_000


def test_long_white_space_is_encoded(whole):
    text = "a" + " " * 2_000_000 + "b"
    ids, = alignment.ByteTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode([text])
    assert ids.tolist() == whole(f" {text}")


def test_pair_counts_in_several_blocks_give_the_same(spark, folder):
    path = os.environ["TOKENIZER_DIR"]
    right = f"{path}/piece_bpe_32k.model"
    found = alignment.align(spark.read.parquet(f"{folder}/documents.parquet"), f"{path}/byte_bpe_50k.json", right).cache()
    counts = alignment.pair_counts(found, 32_000)
    one, many = (Counter(map(tuple, alignment.weigh(found, counts, n).collect())) for n in (10 ** 9, 30))
    assert one == many and counts.count() > 90
    found.unpersist()


def test_packed_pieces_hold_every_token_once(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = queries.packed_sequences(spark, folder).collect()
    want = Counter()
    for k, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            own = ids[start:start + 4096]
            want[k, piece, start, len(own), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in own))] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    total = check_places([(r.sequence_id, r.offset, r.length) for r in got], 4096)
    assert total == -(-sum(r.length for r in got) // 4096)


def check_places(places, limit):
    """Sequences must be filled from 0 without gaps; returns how many there are."""
    ends = Counter()
    for sequence, offset, length in sorted(places):
        assert ends[sequence] == offset
        ends[sequence] += length
    assert not ends or max(ends.values()) <= limit
    return len(ends)


def test_best_fit_takes_the_tightest_sequence():
    draw = random.Random(1)
    for limit in (1, 7, 64, 100):
        lengths = sorted((draw.randint(1, limit) for _ in range(400)), reverse=True)
        got, rooms = sequences.best_fit(lengths, limit), []
        for length, sequence, offset in zip(lengths, *got):
            fitting = [room for room in rooms if room >= length]
            if fitting:
                assert rooms[sequence] == min(fitting) == limit - offset
            else:
                assert (sequence, offset) == (len(rooms), 0)
                rooms.append(limit)
            rooms[sequence] -= length


def test_sequences_spell_the_documents(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id is not null")
    cut = sequences.pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), limit=50, with_ids=True)
    packed = sequences.pack(cut, limit=50, group_pieces=300)
    rows, whole = packed.collect(), {row.sequence_id: row.ids for row in sequences.token_sequences(packed).collect()}
    check_places([(r.sequence_id, r.offset, r.length) for r in rows], 50)
    assert len({row.sequence_id >> 32 for row in rows}) > 1
    for row in rows:
        assert whole[row.sequence_id][row.offset:row.offset + row.length] == row.ids


def test_filter_audit_equals_running_every_order(spark, folder, texts):
    labels = {}
    for row in spark.read.parquet(f"{folder}/labels.parquet").collect():
        old = labels.get(row.doc_id, (False, False))
        labels[row.doc_id] = (old[0] or row.quality == 1, old[1] or row.toxic == 1)
    parts = {}
    for k, raw in texts:
        text = raw or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = k is not None and any(other is not None and other < k and (t or "") == text for other, t in texts)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": copy}
        part = ["a", "b", "", ""][k % 4 if k is not None else 0]
        parts.setdefault(part, []).append(({f for f in fails if fails[f]}, *labels.get(k if k is not None else -1, (False, False))))
    want = {}
    for part, docs in parts.items():
        shapley = Counter()
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order):
                gone = [doc for doc in left if name in doc[0]]
                left = [doc for doc in left if name not in doc[0]]
                shapley[name] += len(gone)
                want[part, "".join(order), step + 1] = [len(left), len(gone), sum(name in doc[0] for doc in docs) - len(gone),
                                                        sum(doc[0] == {name} for doc in docs), sum(doc[1] for doc in gone), sum(doc[2] for doc in gone)]
        for (own, order, step), values in want.items():
            if own == part:
                values.append(shapley[order[step - 1]])
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in queries.filter_interactions(spark, folder).collect()}
    assert got == want and len(got) == 3 * 600


def test_empty_tables(spark, tmp_path):
    folder = tables(spark, str(tmp_path), [])
    for query in (queries.aligned_tokens, queries.packed_sequences, queries.filter_interactions):
        assert query(spark, folder).count() == 0


def test_audit_of_three_filters(spark):
    counts = spark.createDataFrame([("p", 0, 5, 1, 0), ("p", 1, 3, 0, 1), ("p", 3, 2, 1, 1), ("p", 4, 1, 0, 0)],
                                   "part string, fails int, n long, good long, toxic long")
    got = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails) for r in filter_audit.interactions(counts, "XYZ").collect()}
    assert len(got) == 18
    assert got["YXZ", 1] == (9, 2, 0, 0) and got["YXZ", 2] == (6, 3, 2, 3) and got["XYZ", 2] == (6, 0, 2, 0) and got["XYZ", 3] == (5, 1, 0, 1)
