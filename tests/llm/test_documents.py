"""Operators on texts against brute-force versions, with odd rows."""

import collections
import hashlib
import random
import re

import pytest
import xxhash

from marquee.llm import components, decontaminate, language, mixing, pseudonyms, quality, queries, repeats, secret_scan, simhash
from pyspark.sql import functions as F

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts over few words, so that passages repeat; with copies, nulls and odd characters."""
    draw = random.Random(3)
    words = ["red", "Blue", "gréen", "ox", "fig", "SUN", "7", "a-b", "ñu", "tea"]
    passage = [draw.choice(words) + str(draw.randrange(50)) for _ in range(60)]
    rows = []
    for k in range(60):
        own = [draw.choice(words) + str(draw.randrange(400)) for _ in range(draw.randrange(0, 120))]
        if k % 3 == 0:
            low = draw.randrange(0, 25)
            own[len(own) // 2:len(own) // 2] = passage[low:low + draw.randrange(5, 60)]
        rows.append(" ".join(own) + draw.choice(["", "\n", "\t "]))
    return [*rows, *rows[:4], None, None, "", "  \n", "one", "\x1c x", "ab " * 90, rows[5] + " end"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns carry names that the operators use themselves.
    rows = [(k, text, "x", 1) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, segment long").repartition(3).cache()


def test_repeats_equal_brute_force(docs, texts):
    words = [SPACE.findall(text or "") for text in texts]
    seen = collections.Counter(tuple(own[k:k + 12]) for own in words for k in range(len(own) - 11))
    got = {row.id: row for row in repeats.remove_repeats(docs, length=12, seed=4).collect()}
    assert len(got) == len(texts)
    for k, own in enumerate(words):
        gone = {at for low in range(len(own) - 11) if seen[tuple(own[low:low + 12])] > 1 for at in range(low, low + 12)}
        kept = " ".join(word for at, word in enumerate(own) if at not in gone)
        assert (got[k].n_words, got[k].n_removed, got[k].kept) == (len(own), len(gone), kept)
    assert sum(row.n_removed for row in got.values()) > 500


def test_phrases_equal_brute_force(spark, docs, texts):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, texts[0]), (2, texts[3]), (3, "one"), (4, None), (5, "!"), (None, texts[6]), (7, "Not in there at all, " * 4), (1, texts[9]), (8, texts[0]), (None, texts[0])]
    found = decontaminate.find_phrases(decontaminate.build_index(docs), spark.createDataFrame(items, "item_id long, text string"), window=6)
    got = {row.id: row for row in found.collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        own, hit, which = pattern.findall(lowered(text)), set(), set()
        for item, phrase in items:
            words = pattern.findall(lowered(phrase))
            for low in range(max(1, len(words) - 5) if words else 0):
                run = words[low:low + 6]
                for at in range(len(own) - len(run) + 1):
                    if own[at:at + len(run)] == run:
                        hit |= set(range(at, at + len(run)))
                        which |= {item} - {None}
        assert (got[k].n_words, got[k].n_hit, got[k].items) == (len(own), len(hit), sorted(which))


def test_words_out_of_place_are_near(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b x c d e"), (3, "a b x y z c d e"), (4, "c d")], "doc_id long, text string")
    phrases = spark.createDataFrame([(9, "a b c d e")], "item_id long, text string")
    found = {row.id: (row.items, row.near_items) for row in decontaminate.find_phrases(decontaminate.build_index(docs), phrases, slop=2).collect()}
    assert found == {1: ([9], [9]), 2: ([], [9]), 3: ([], []), 4: ([], [])}


def test_groups_of_near_prints_equal_brute_force(docs, texts):
    prints = []
    for text in texts:
        words = SPACE.findall(lowered(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]).encode(), 42) for k in range(max(1, len(words) - 3))] if words else []
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in group:
        group = [min(group[b] for b in range(len(texts)) if (prints[a] ^ prints[b]).bit_count() <= 4) for a in range(len(texts))]
    got = {row.id: (row.print % 2**64, row.component) for row in simhash.near_duplicates(docs).collect()}
    assert got == {k: (prints[k], group[k]) for k in range(len(texts))}


@pytest.mark.parametrize("reach", [3, 4])
@pytest.mark.parametrize("block", [20, 10_000])
def test_large_groups_of_prints_stay_connected(spark, monkeypatch, reach, block):
    monkeypatch.setattr(simhash, "BLOCK_RUN", block)
    monkeypatch.setattr(simhash, "LONG_RUN", 8)
    draw = random.Random(reach)
    prints = sorted({5 ^ sum(1 << bit for bit in draw.sample(range(63), draw.randrange(6))) for _ in range(150)})
    links = [tuple(row) for row in simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print long"), reach).collect()]
    assert all(0 < (a ^ b).bit_count() <= reach for a, b in links)

    def groups(edges):
        parent = {p: p for p in prints}
        for _ in prints:
            for a, b in edges:
                parent[a] = parent[b] = min(parent[a], parent[b])
        return parent

    every = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= reach]
    assert groups(links) == groups(every)


def test_components(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, 101), (101, 101), (None, 3), (7, 8), (200, 200)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_frequent_and_rare_keys_meet_their_values(spark, how):
    keys = [0] * 300 + [1] * 5 + list(range(2, 400)) + [None, None]
    rows = spark.createDataFrame(list(enumerate(keys)), "row long, key long")
    values = [(key, n, f"v{key}") for key, n in collections.Counter(keys).items() if key is not None and key % 7 != 3]
    got = components.join_counted(rows, spark.createDataFrame(values, "key long, n long, value string"), "key", len(keys), how)
    of = {key: value for key, _, value in values}
    expected = [(key, row, of.get(key)) for row, key in enumerate(keys) if how == "left" or key in of]
    assert sorted(map(tuple, got.collect()), key=lambda row: row[1]) == expected


def test_quality_measures_and_policies(spark):
    rows = [(1, "x y\nx y\n\nx y\n \n#a $"), (2, None), (3, ("é" * 3 + " b c d e f g h ") * 3), (4, " ".join(map(str, range(100))))]
    ledger = quality.evaluate(quality.measure(spark.createDataFrame(rows, "doc_id long, text string"))).cache()
    got = {row.id: row for row in ledger.collect()}
    assert tuple(got[1])[1:7] == (8, 9, 2, 4, 2, 0)
    assert tuple(got[2])[1:7] == (0,) * 6
    assert tuple(got[3])[1:7] == (24, 30, 0, 1, 0, 24)
    assert [got[k].fail_bits for k in (1, 2, 3, 4)] == [1 | 32 | 64, 1, 2, 0]
    counted = {row.rule: (row.failed, row.only_this) for row in quality.ablations(ledger, "base").collect()}
    assert counted == {"few_words": (2, 2), "repeated_words": (1, 1)}


def test_document_quality_equals_brute_force(spark, texts, tmp_path):
    rows = list(enumerate([*texts, "\n".join(["same line here"] * 9), "$ # " * 30, None, ""]))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {row.doc_id: row for row in queries.document_quality(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for k, text in rows:
        words = SPACE.findall(text or "")
        lines = [line for line in (text or "").split("\n") if SPACE.search(line)]
        runs = collections.Counter(tuple(words[at:at + 8]) for at in range(len(words) - 7))
        again = {at + step for at in range(len(words) - 7) if runs[tuple(words[at:at + 8])] > 1 for step in range(8)}
        want = (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))
        assert tuple(got[k])[1:6] == want
        assert got[k].base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert got[k].kept <= (not got[k].base_failed) and got[k].kept_v2 <= got[k].kept
    removed = {(row.policy, row.rule): row.failed for row in queries.policy_ablations(queries.quality_ledger(spark, str(tmp_path))).collect()}
    assert removed["base", "few_words"] == removed["v2", "few_words"] == sum(row.n_words < 20 for row in got.values())


def test_language_of_held_out_texts(spark):
    draw = random.Random(1)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["ção", "nh", "ei"]}
    text = lambda name: " ".join("".join(draw.choices(sounds[name], k=3)) for _ in range(12))
    rows = [(k, text(name), name) for k, name in enumerate(list(sounds) * 40)]
    model = language.train(spark.createDataFrame([*rows, (None, None, "aa"), (1000, "x", None)], "doc_id long, text string, lang string"))
    tests = [(k, text(name)) for k, name in enumerate(list(sounds) * 10)] + [(90, None), (91, ""), (92, "12 ?!"), (93, "К")]
    got = {row.id: row for row in language.predict(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert [got[k].lang for k in range(30)] == list(sounds) * 10
    assert [got[k].lang for k in (90, 91, 92)] == ["und"] * 3 and got[93].lang in sounds
    assert all(0 <= row.score <= 1 for row in got.values())


def test_each_context_predicts_whole_chances(spark):
    rows = [(k, "banana bandana " * 3, "x") for k in range(5)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tree, = model.trees
    chances = 2.0 ** -tree.cost.astype(float)
    chances[:, 0] *= (tree.symbol == 0).sum()
    assert chances.sum(axis=1) == pytest.approx(1, abs=1e-4)


def test_more_languages_leave_a_tree_as_it_is(spark):
    draw = random.Random(2)
    rows = [(None, "".join(draw.choices("abcdefgh ", k=300)) + name, name) for name in ("x", "y", "z") for _ in range(20)]
    few, more = (language.train(spark.createDataFrame(rows[:n], "doc_id long, text string, lang string"), max_contexts=100) for n in (20, 60))
    assert more.languages == ["x", "y", "z"] and (few.trees[0].cost == more.trees[0].cost).all()
    assert 10 < len(few.trees[0].cost) <= 100


def test_pseudonyms_keep_format_and_links(spark):
    # All personal data here is made up for the test.
    text = "card 4845168114407329 or 4845-1681-1440-7329, not 4845168114407320; +1 (487) 555-7209, 97.51.17.173, 300.1.1.1, 2024-02-29, 2023-02-29, a.b@mail9.example.com"
    rows = [(1, text, "q"), (2, "4845168114407329", "q"), (3, None, "q"), (4, "", None), (5, "plain é", None)]
    got = {row.doc_id: row for row in pseudonyms.pseudonymize(spark.createDataFrame(rows, "doc_id long, text string, n_pseudonyms string"), "k").collect()}
    assert [got[k].n_pseudonyms for k in range(1, 6)] == [6, 1, 0, 0, 0]
    assert [got[k].text for k in (3, 4, 5)] == [None, "", "plain é"]
    card = got[2].text
    assert re.fullmatch(r"\d{16}", card) and card != "4845168114407329"
    assert sum(sum(divmod(int(d) * 2, 10)) if k % 2 == 0 else int(d) for k, d in enumerate(card)) % 10 == 0
    form = (f"card {card} or {'-'.join(re.findall('....', card))}, not 4845168114407320; " + r"+1 \(\d{3}\) \d{3}-\d{4}, ".replace("+", r"\+")
            + r"\d+\.\d+\.\d+\.\d+, 300\.1\.1\.1, \d{4}-\d\d-\d\d, 2023-02-29, user[0-9a-f]{16}@mail\.invalid")
    assert re.fullmatch(form, got[1].text)


def test_cards_next_to_other_numbers(spark):
    # All numbers here are made up for the test or known as examples.
    card, other = "4111 1111 1111 1111", "3782 822463 10005"
    texts = [card, other, f"{card} 12/26", f"{card} 123", f"no 7 {card}", f"2024 {card} 2025", f"12345678 {card}", f"{card} {other} 1234",
             f"{card} 2024-02-29", f"{card} 10.1.2.3", f"{card} 12th", f"{card} 5.a@example.com", "4111 1111 1111 1112 12/26", "41111 11111 111111",
             "1 2 3 4 5 6 7 8 9 " * 3000]
    rows = pseudonyms.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").orderBy("doc_id").collect()
    new, new_other = rows[0].text, rows[1].text
    assert new != card and new_other != other
    for text, row in zip(texts[:8] + texts[10:11], rows[:8] + rows[10:11], strict=True):
        assert row.text == text.replace(card, new).replace(other, new_other)
    assert all(row.text.startswith(f"{new} ") and row.n_pseudonyms == 2 for row in (rows[8], rows[9], rows[11]))
    assert [row.n_pseudonyms for row in rows[:8]] == [1] * 7 + [2]
    assert rows[12].text == texts[12] and rows[13].n_pseudonyms == 1 and rows[14].n_pseudonyms == 0


def test_permutation_is_one_to_one(spark):
    new = spark.range(91).select(pseudonyms.permute(F.col("id"), F.lit(7), F.lit(13), "k", "x").alias("v")).collect()
    assert sorted(row.v for row in new) == list(range(91))


def test_secrets_of_known_and_unknown_forms(spark):
    # All secrets here are made up for the test.
    draw = random.Random(5)
    code = lambda n: "".join(draw.choices("0123456789abcdef", k=n))
    rows = [(k, f"the word token = \"{code(40)}\" and theothionandthewordsthere{k % 7}x é") for k in range(60)]
    rows += [(k, "long wordswithoutanysecretinthem" + "ab"[k % 2] * (k % 9) + " stand here") for k in range(60, 120)]
    docs = spark.createDataFrame([*rows, (200, None), (201, "é PASSWORD: abcdefghijkl0 password: token = abcdefghijklmn AKIA" + "Z9" * 8)], "doc_id long, text string")
    net = secret_scan.train(docs)
    got = {row.id: [tuple(span) for span in row.spans] for row in secret_scan.scan(docs, net).collect()}
    assert got[200] == [] and got[201][:1] == [("assign", 2, 25)] and got[201][-1] == ("access", 59, 79)
    assert [kind for kind, *_ in got[3]] == ["assign", "hex"] and got[70] == []
    assert secret_scan.scan(docs, None).where("size(spans) > 0").count() == 61
    cleaned = {row.doc_id: row.text for row in secret_scan.redact(docs, net).collect()}
    assert cleaned[3] == "the word [secret]\" and theothionandthewordsthere3x é" and cleaned[200] is None


def corpus_with_keys(n_keys, n_others=600):
    """Made-up texts; the first ones hold invented keys of known forms."""
    draw = random.Random(8)
    prose = lambda n: " ".join("".join(draw.choices(["the", "ing", "er", "on", "ea", "st"], k=draw.randrange(1, 9))) for _ in range(n))
    forms = [lambda: 'token = "' + "".join(draw.choices("0123456789abcdef", k=40)) + '"', lambda: "AKIA" + "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16)),
             lambda: "password=" + "".join(draw.choices("0123456789abcdef", k=18))]
    rows = [f"{prose(12)} {forms[k % 3]()} {prose(9)}" for k in range(n_keys)]
    return rows + [f"{prose(20)} {prose(1)}.{k}@mail{k % 9}.example.com {prose(5)}" for k in range(n_others)]


def invented(form, seed):
    """A made-up secret: each x in ``form`` becomes a random letter or digit."""
    draw = random.Random(seed)
    return re.sub("x", lambda _: draw.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"), form)


def test_network_finds_forms_kept_out_of_training(spark):
    # All secrets here are made up for the test. Some of the new forms also stand in the training texts, unlabelled.
    forms = ["ghp_" + "x" * 36, "eyJ" + "x" * 17 + ".eyJ" + "x" * 30 + "." + "x" * 43, "x" * 43 + "="]
    new = [f"the station uses {invented(forms[k % 3], k)} for the onest" for k in range(90)]
    docs = spark.createDataFrame(list(enumerate(corpus_with_keys(300) + new[:60])), "doc_id long, text string")
    net = secret_scan.train(docs)
    found = secret_scan.all_spans(new[60:], net)
    assert sum(any(kind == "model" and start == 17 for start, _, kind in own) for own in found) >= 27
    plain = secret_scan.all_spans(corpus_with_keys(0, 900)[600:], net)
    assert sum(map(bool, plain)) <= 6


def test_secret_at_the_end_of_a_long_candidate(spark):
    # The addresses and their closing secrets are made up for the test.
    path = "//hooks.example.com/services/incoming/messages/of/the/station/" + "another/onest/" * 4
    net = secret_scan.train(spark.createDataFrame(list(enumerate(corpus_with_keys(300) + [f"see {path}{'er' * k} there" for k in range(60)])), "doc_id long, text string"))
    found = secret_scan.all_spans([f"see {path}{invented('x' * 32, k)} there" for k in range(30)], net)
    assert sum([kind for *_, kind in own] == ["model"] for own in found) >= 27
    assert sum(map(bool, secret_scan.all_spans([f"see {path}{'st' * k}ing there" for k in range(30)], net))) <= 1


def test_rare_secrets_are_all_learned_from(spark):
    docs = spark.createDataFrame(list(enumerate(corpus_with_keys(12, 3000))), "doc_id long, text string")
    _, secret, _ = secret_scan.labelled_findings(docs, sample_docs=100, per_class=10**6)
    _, every, _ = secret_scan.labelled_findings(docs, per_class=10**6)
    assert secret.sum() == every.sum() >= 12 and 0 < (~secret).sum() < (~every).sum() / 10
    _, secret, _ = secret_scan.labelled_findings(docs, sample_docs=100, per_class=5)
    assert secret.sum() == (~secret).sum() == 5


def test_mix_meets_targets(spark):
    draw = random.Random(2)
    rows = [(k, draw.choice("aaaab"), draw.choice(["x", "x", "y", None]), draw.randrange(0, 30)) for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n int")
    got = mixing.sample(docs, {"source": F.col("source"), "language": F.col("lang")}, F.col("n"), {"source": 0.0, "language": 1.0}, 0.5).toPandas()
    total = sum(row[3] for row in rows)
    assert set(got.language) == {"x", "y", mixing.NONE} and (got.n_tokens > 0).all() and got.doc_id.is_unique
    mass = (got.n_tokens * got.repeats).groupby(got.source).sum() / total
    assert mass["a"] == pytest.approx(0.25, abs=0.03) and mass["b"] == pytest.approx(0.25, abs=0.03)


def test_mix_meets_given_weights(spark):
    docs = spark.createDataFrame([(k, "aaab"[k % 4], "xy"[k % 3 == 0]) for k in range(6000)], "doc_id long, source string, lang string")
    names = {"source": F.col("source"), "language": F.col("lang")}
    got = mixing.sample(docs, names, F.lit(1), {"source": {"a": 2, "b": 3, "absent": 5}, "language": 1.0}, 0.5).toPandas()
    assert got.repeats[got.source == "b"].sum() / 6000 == pytest.approx(0.3, abs=0.001)  # all 1,500 stay, each counted 1.2 times
    assert got.repeats[got.source == "a"].sum() / 6000 == pytest.approx(0.2, abs=0.02)
    assert set(mixing.sample(docs, names, F.lit(1), {"source": {"b": 1}, "language": 1.0}, 0.1).toPandas().source) == {"b"}


def test_targets_out_of_reach_are_reported(spark):
    cells = spark.createDataFrame([("a", "x", 1.0), ("b", "y", 1.0)], "source string, lang string, tokens double")
    shares = lambda **values: spark.createDataFrame(list(values.items()), "value string, share double")
    with pytest.warns(UserWarning, match="off"):
        mixing.rake(cells, {"source": shares(a=0.9, b=0.1), "lang": shares(x=0.1, y=0.9)}, rounds=2)


def test_documents_without_id_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(None, f"text {k}", "ab"[k % 2]) for k in range(2000)], "doc_id long, text string, source string")
    got = mixing.sample(docs, {"source": F.col("source")}, F.lit(2), {"source": 1.0}, 0.5).groupBy("source").count().collect()
    assert {row.source: row["count"] for row in got} == {"a": pytest.approx(500, abs=80), "b": pytest.approx(500, abs=80)}


def test_columns_with_the_names_of_new_ones_are_replaced(spark):
    docs = spark.range(400).selectExpr("id doc_id", "'a' Source", "7 Chance", "8 repeats", "9 asked", "'t' text")
    got = mixing.sample(docs, {"source": F.col("source")}, F.lit(1), {"source": 1.0}, 0.5)
    assert sorted(map(str.lower, got.columns)) == ["asked", "chance", "doc_id", "n_tokens", "repeats", "source", "text"]
    assert {(row.asked, row.chance, row.repeats) for row in got.collect()} == {(9, 0.5, 1.0)}
    assert "text" not in mixing.sample(docs, {"source": F.col("source")}, F.lit(1), {"source": 1.0}, 0.5, keep=["doc_id"]).columns


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    phrases = spark.createDataFrame([], "item_id long, text string")
    found = [repeats.remove_repeats(docs), simhash.near_duplicates(docs), quality.evaluate(quality.measure(docs)),
             decontaminate.find_phrases(decontaminate.build_index(docs), phrases), language.predict(docs, language.train(docs)),
             pseudonyms.pseudonymize(docs, "k"), secret_scan.scan(docs, secret_scan.train(docs)),
             mixing.sample(docs, {"source": F.col("source")}, F.lit(1), {"source": 1.0}, 0.5)]
    assert [df.count() for df in found] == [0] * 8


def test_white_space_is_no_token_of_the_mix(spark):
    rows = [(k, text, "a", "b") for k, text in enumerate(["\n", " \t\n ", "", None, "one", " two\r\nwords\n"] * 3)]
    mixed = queries.mixed_sample(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")).collect()
    assert mixed and {(row.text, row.n_tokens) for row in mixed} <= {("one", 1), (" two\r\nwords\n", 2)}
