"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(seed, words=80):
    """A text of random words, made up for the test."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghilmnoprstu", k=pick.randint(3, 9))) for _ in range(words))


def test_one_row_stays_of_repeated_rows(spark):
    first, second, third = (made_up_text(i) for i in range(3))
    rows = [(1, first), (1, first), (1, first), (2, first), (None, second), (None, second), (None, third), (3, third), (4, "12")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], COLUMNS)
    docs = corpus_pipeline.known_languages(spark, docs, "")
    assert docs.count() == 8
    docs = corpus_pipeline.one_of_each(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted([(1, first), (0, second), (3, third)])
    left = corpus_pipeline.without_repeats(spark, docs, "")
    assert {r.text for r in left.collect()} == {first, second, third}


def test_documents_without_language_labels_stay(spark):
    texts = [made_up_text(1), "é", "12 + 3", "", None]
    docs = spark.createDataFrame([(i, t, None, "web", 0) for i, t in enumerate(texts)], COLUMNS)
    assert sorted(r.doc_id for r in corpus_pipeline.known_languages(spark, docs, "").collect()) == [0, 1]


def test_predicted_language_is_filled_in_and_chosen_by(spark):
    english = "the house and the garden were quiet when they came back from the long walk with their dog"
    german = "das haus und der garten waren ruhig als sie von dem langen weg mit ihrem hund nach hause kamen"
    rows = [(i, f"{text} {i}", lang, "web", 9) for lang, text in (("en", english), ("de", german)) for i in range(5)]
    rows += [(10, "when the dog came back they were quiet", None, "web", 9), (11, "als der hund kam waren sie ruhig", None, "web", 9)]
    rows += [(12, "12 + 3", "en", "web", 9), (13, None, "de", "web", 9)]
    docs = spark.createDataFrame(rows, COLUMNS)
    found = corpus_pipeline.known_languages(spark, docs, "")
    assert found.columns == docs.columns and found.count() == 12
    assert {r.doc_id: r.lang for r in found.where("doc_id > 9").collect()} == {10: "en", 11: "de"}
    german_only = corpus_pipeline.known_languages(spark, docs, "", languages=("de",))
    assert german_only.where("lang = 'de'").count() == german_only.count() == 6


def test_stages_on_empty_documents(spark, tmp_path):
    spark.createDataFrame([(1, "How many eggs are in the basket on the old table?")], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.count() == 0
