"""The corpus stages on made-up documents with missing ids, shared ids and repeated rows."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, id string"


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["ka", "lo", "mi", "ter", "un"], k=3)) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(k, text, "aa", None, len(text or ""), "x") for k, text in rows], COLUMNS)


def left(df):
    return sorted(((row.doc_id, row.text) for row in df.collect()), key=str)


def test_documents_without_letters_go(spark):
    rows = [(1, prose(1)), (2, None), (3, ""), (None, "12 ?!"), (None, prose(2)), (5, "77"), (5, prose(3))]
    got = corpus_pipeline.known_language(spark, documents(spark, rows), "")
    assert left(got) == sorted([rows[0], rows[4], rows[6]], key=str)


def test_missing_languages_are_predicted(spark):
    other = "schung eizung ungsch " * 9
    rows = [(k, prose(k) if k % 2 else f"{other}{k}", ["bb", "aa"][k % 2] if k < 40 else None, None, 1, "x") for k in range(60)]
    got = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert {row.doc_id: row.lang for row in got} == {k: ["bb", "aa"][k % 2] for k in range(60)}


def test_wrong_labels_give_way_to_the_language_of_the_text(spark):
    other = "schung eizung ungsch " * 9
    rows = [(k, prose(k) if k % 2 else f"{other}{k}", ["bb", "aa"][k % 2 ^ (k < 4)], None, 1, "x") for k in range(60)]
    got = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert {row.doc_id: row.lang for row in got} == {k: ["bb", "aa"][k % 2] for k in range(60)}


def test_documents_stay_where_no_language_is_known(spark):
    rows = [(1, prose(1), None, None, 1, "x"), (2, "12", None, None, 1, "x"), (None, prose(2), None, None, 1, "x")]
    got = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert left(got) == sorted([(1, prose(1)), (None, prose(2))], key=str)


def test_one_document_of_each_group_stays(spark):
    rows = [(3, prose(1)), (2, prose(1)), (2, prose(1)), (2, prose(2)), (7, prose(3)), (None, prose(3)), (9, prose(4)), (10, None), (11, "")]
    got = corpus_pipeline.one_of_each(spark, documents(spark, rows), "")
    assert left(got) == sorted([(2, prose(1)), (2, prose(2)), (None, prose(3)), (9, prose(4)), (10, None)], key=str)


def test_documents_with_benchmark_passages_go(spark, scratch):
    passage = prose(8, 15)
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, prose(1)), (4, f"{prose(2)} {passage}"), (4, prose(2)), (None, f"{passage} {prose(3)}"), (None, None)]
    got = corpus_pipeline.without_benchmarks(spark, documents(spark, rows), scratch)
    assert left(got) == sorted([rows[0], rows[2], rows[4]], key=str)


def test_secrets_are_marked_and_all_documents_stay(spark):
    # The password is made up for the test.
    rows = [(1, "my password = abcdefghijklmnop here"), (None, None), (2, prose(1)), (2, prose(1))]
    got = corpus_pipeline.without_secrets(spark, documents(spark, rows), "").collect()
    assert sorted((str(row.doc_id), row.text, row.n_chars) for row in got if row.text) == [
        ("1", "my [secret] here", 16), ("2", prose(1), len(prose(1))), ("2", prose(1), len(prose(1)))]
    assert [(row.doc_id, row.n_chars) for row in got if row.text is None] == [(None, 0)]


@pytest.mark.parametrize("n", [0, 300])
def test_whole_run(spark, scratch, n):
    documents(spark, [(k, prose(k)) for k in range(n)]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, prose(5, 12))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {row.doc_id for row in corpus_pipeline.run(spark, scratch).collect()}
    assert 5 not in got and got <= set(range(n)) and len(got) >= n // 3
