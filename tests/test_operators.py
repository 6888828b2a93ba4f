"""Generic operators against brute-force versions and hand-made cases."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators import keys as K
from marquee.operators.awards import canonical_spelling, top_priority_label
from marquee.operators.lookups import lookup_null_safe, lookup_with_overrides, membership_flags, split_hot_join
from marquee.plans import dimensions as D
from marquee.plans.enrichment import refresh_catalog
from marquee.plans.fact import add_ratings


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(str(x) for x in r) for r in df.select(*cols).collect())


@pytest.fixture()
def many_buckets(monkeypatch):
    monkeypatch.setattr(K, "SINGLE_BUCKET_ROWS", 40)


def skewed_rows(n=2500, seed=3):
    rnd = random.Random(seed)
    out = [(f"tt{rnd.randint(0, 10 ** 8)}", rnd.choice(["Netflix"] * 6 + ["Prime", None, "Apple"]),
            rnd.choice([None, 1, 2, 2, 3, 9])) for _ in range(n)]
    return out + [(None, "Netflix", 4), ("tt10000000", "Prime", 1), ("tt2000000", "Prime", 1)]


def test_keys_match_global_window(spark, many_buckets):
    df = spark.createDataFrame(skewed_rows(), "k string, g string, v int").dropDuplicates(["k"])
    got = K.assign_keys(df, "k", "key", start=2)
    exp = df.withColumn("key", F.row_number().over(Window.orderBy(F.col("k").asc_nulls_first())) + 1)
    assert rows_of(got) == rows_of(exp, got.columns)
    keys = dict((r["k"], r["key"]) for r in got.collect())
    assert keys["tt10000000"] < keys["tt2000000"]


def test_keys_do_not_depend_on_partitioning(spark, many_buckets):
    df = spark.createDataFrame(skewed_rows(), "k string, g string, v int").dropDuplicates(["k"])
    a = K.assign_keys(df.repartition(3), "k", "key")
    b = K.assign_keys(df.repartition(17, "v"), "k", "key")
    assert rows_of(a) == rows_of(b, a.columns)


def test_positions_within_skewed_groups(spark, many_buckets):
    df = spark.createDataFrame(skewed_rows(), "k string, g string, v int").dropDuplicates(["k"])
    got = K.ordered_prefix(df, ["k"], "pos", partition_by=["g"])
    exp = df.withColumn("pos", F.row_number().over(
        Window.partitionBy("g").orderBy(F.col("k").asc_nulls_first())).cast("long"))
    assert rows_of(got) == rows_of(exp, got.columns)


def test_numbering_in_groups_never_broadcasts_the_rows(spark, many_buckets, monkeypatch):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 2500).cast("string").alias("g"))
    exp = rows_of(df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("k"))))

    def joins():
        got = K.ordered_prefix(df, ["k"], "pos", partition_by=["g"])
        assert rows_of(got) == exp
        got.collect()
        return got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]

    plan = joins()
    assert "BroadcastHashJoin" in plan and "BuildLeft" not in plan
    monkeypatch.setattr(K, "BROADCAST_MAX_ROWS", 2000)
    plan = joins()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_weighted_prefix_and_rank(spark, many_buckets):
    df = spark.createDataFrame(skewed_rows(), "k string, g string, v int").dropDuplicates(["k"])
    got = K.competition_rank(df, [K.desc("v")], "r")
    exp = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
    assert rows_of(got) == rows_of(exp, got.columns)


def test_dedupe_keeps_least_row(spark):
    df = spark.createDataFrame([("a", "x", None), ("a", None, "z"), ("a", None, "y"), ("b", "q", "r"),
                                ("b", "q", "r")], "k string, c1 string, c2 string")
    assert rows_of(K.dedupe_by_key(df, "k")) == [("a", "None", "y"), ("b", "q", "r")]


def test_language_dimension_always_has_reserved_members(spark):
    titles = spark.createDataFrame([("t1", "English"), ("t2", "English"), ("t3", None)], "tconst string, languages string")
    got = [tuple(r) for r in D.dim_language(titles).orderBy("language_key").collect()]
    assert got == [(1, "Multilenguaje"), (2, "Desconocido"), (3, "English")]


def test_genre_dimension(spark):
    titles = spark.createDataFrame([("t1", "Drama,War"), ("t2", ",drama"), ("t3", "\\N"), ("t4", None)],
                                   "tconst string, genres string")
    got = [tuple(r) for r in D.dim_genre(titles).orderBy("genre_key").collect()]
    assert got == [(1, "Sin genero"), (2, ""), (3, "Drama"), (4, "War"), (5, "drama")]


def test_release_dimension_and_lookup(spark):
    dim = D.dim_release(spark)
    assert dim.count() == 577
    rows = spark.createDataFrame([("a", 1, 1984), ("b", 5, 2004), ("c", 12, 2031), ("d", 1, 1975), ("e", None, None),
                                  ("f", None, 2004)], "id string, month int, year int")
    got = dict(lookup_null_safe(rows, {"month": "month", "year": "year"}, dim, "release_key", "k").select(
        "id", "k").collect())
    assert got == {"a": 2, "b": 246, "c": 577, "d": 1, "e": 1, "f": 1}


def test_platform_flags(spark):
    titles = spark.createDataFrame([("t1",), ("t2",), ("t3",)], "tconst string")
    entries = spark.createDataFrame([("Netflix", "t2"), ("PrimeVideo", "t2"), ("Netflix", "t3"), ("Netflix", "t3"),
                                     ("Netflix", None), ("Other", "t1")], "platform string, tconst string")
    from marquee.plans.fact import add_platform_key

    got = {r["tconst"]: r["platform_key"] for r in add_platform_key(titles, entries).collect()}
    assert got == {"t1": 1, "t2": 2, "t3": 3}
    assert add_platform_key(titles, entries).count() == 3
    flags = membership_flags(titles, "tconst", entries, "tconst", "platform", {"Netflix": "n"})
    assert sorted(tuple(r) for r in flags.collect()) == [("t1", False), ("t2", True), ("t3", True)]


def test_language_overrides(spark):
    rows = spark.createDataFrame([("a", "English, French"), ("b", None), ("c", ""), ("d", "Desconocido"),
                                  ("e", "English"), ("f", "Klingon")], "id string, v string")
    dim = spark.createDataFrame([(3, "English")], "language_key int, language string")
    v = F.trim(F.col("v"))
    rules = [(v.isNull() | (v == "") | (v == "Desconocido"), 2), (F.instr(v, ",") > 0, 1)]
    got = dict(lookup_with_overrides(rows, v, dim, "language", "language_key", "k", rules).select("id", "k").collect())
    assert got == {"a": 1, "b": 2, "c": 2, "d": 2, "e": 3, "f": None}


def test_best_award_inline_and_joined(spark, monkeypatch):
    import marquee.operators.awards as A
    from marquee.functions.text import printed_list_tokens

    titles = spark.createDataFrame([("t1", "['Best Sound', 'Best Picture']"), ("t2", "[]"), ("t3", None),
                                    ("t4", "['Unranked']")], "tconst string, oscarsWon string")
    ranking = spark.createDataFrame([(1, "Best Picture"), (2, "Best Sound")], "rank int, award string")
    expected = {"t1": "Best Picture", "t2": None, "t3": None, "t4": None}
    got = dict(top_priority_label(titles, "tconst", printed_list_tokens("oscarsWon"), ranking).select(
        "tconst", "best").collect())
    assert got == expected
    monkeypatch.setattr(A, "RANKING_LITERAL_MAX", 0)
    got = dict(top_priority_label(titles, "tconst", printed_list_tokens("oscarsWon"), ranking).select(
        "tconst", "best").collect())
    assert got == expected


def test_canonical_spellings(spark):
    members = spark.createDataFrame([("Faro Films",), ("Faró Films.",), ("FARO-FILMS!!",), ("東映",), ("松竹",)],
                                    "company string")
    got = {r["company"]: r["canonical"] for r in canonical_spelling(members, "company").collect()}
    assert got == {"Faro Films": "Faro Films", "Faró Films.": "Faro Films", "FARO-FILMS!!": "Faro Films",
                   "東映": "東映", "松竹": "松竹"}


def test_refresh_catalog_example(spark):
    # Made-up listing page for the test.
    html = ('<html><body><div class="card" data-title="B"></div><div class="card" data-title="C"></div>'
            '<div class="card" data-title="C"></div><div class="card" data-title="D"></div></body></html>')
    pages = spark.createDataFrame([(1, "Netflix", 1, html)], "page_id long, platform string, snapshot int, html string")
    existing = spark.createDataFrame([("Netflix", 5, "A"), ("Netflix", 9, "B")], "platform string, id int, title string")
    got = sorted(tuple(r) for r in refresh_catalog(existing, pages, {"Netflix": 1}).collect())
    assert got == [("Netflix", 1, "A"), ("Netflix", 2, "B"), ("Netflix", 3, "C")]
    rerun = spark.createDataFrame([("Netflix", 1, "A"), ("Netflix", 2, "B"), ("Netflix", 3, "C")],
                                  "platform string, id int, title string")
    got2 = sorted(tuple(r) for r in refresh_catalog(rerun, pages, {"Netflix": 0}).collect())
    assert got2 == [("Netflix", 1, "A"), ("Netflix", 2, "B"), ("Netflix", 3, "C")]


def test_split_hot_join_equals_plain_join(spark, monkeypatch):
    import marquee.operators.lookups as L
    from marquee.operators.lookups import hot_keys, split_hot_join

    # Force the split path: treat every right side as too large to broadcast.
    monkeypatch.setattr(L, "BROADCAST_MAX_ROWS", 10)

    rnd = random.Random(5)
    left_rows = [(i, "hot" if i % 5 < 2 else (None if i % 17 == 0 else f"k{rnd.randint(0, 300)}"))
                 for i in range(4000)]
    left = spark.createDataFrame(left_rows, "id int, k string")
    right = spark.createDataFrame([(f"k{i}", i) for i in range(250)] + [("hot", -1)], "rk string, v int")
    assert ("hot",) in hot_keys(left, ["k"])
    for how in ("inner", "left"):
        got = split_hot_join(left, right, ["k"], ["rk"], how).select("id", "k", "v")
        exp = left.join(right, left["k"] == right["rk"], how).select("id", "k", "v")
        assert rows_of(got) == rows_of(exp)
    monkeypatch.setattr(L, "BROADCAST_MAX_ROWS", 1000)
    got = split_hot_join(left, right, ["k"], ["rk"], "left").select("id", "k", "v")
    assert rows_of(got) == rows_of(left.join(right, left["k"] == right["rk"], "left").select("id", "k", "v"))


def test_large_sides_are_not_broadcast(spark, capsys):
    titles = spark.createDataFrame([("t1",), ("t2",)], "tconst string")
    ratings = spark.createDataFrame([("t1", "7.5", "12")], "tconst string, averageRating string, numVotes string")
    rated = add_ratings(titles, ratings)
    assert sorted(map(tuple, rated.collect())) == [("t1", 7.5, 12), ("t2", None, None)]
    keyed = split_hot_join(rated, ratings.select(F.col("tconst").alias("id")), ["tconst"], ["id"], "left", hot=[], right_small=False)
    keyed.explain()
    # However few bytes Spark expects, a table that grows with the titles stays out of the driver.
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
