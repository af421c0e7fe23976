"""Every stage of the corpus pipeline on odd rows. All texts are made up."""

import os
import random

import pytest

import corpus_pipeline
from ledgerlake.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, kept int, firsts long"


def words(rng, n):
    return " ".join("".join(rng.choices("aeioumnrst", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [words(rng, 120) for _ in range(8)]
    ids = [None, None, 1, 1, 2, 3, 4, 5]
    found = [(i, text, "x", rng.choice(["a", None]), 0, "r", 7, 9) for i, text in zip(ids, texts, strict=True)]
    return [*found, found[2], (6, None, "x", "a", 0, "r", 7, 9), (7, "", "x", "a", 0, "r", 7, 9)]


def texts_after(spark, folder, stage, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    out = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert out.schema.simpleString() == docs.schema.simpleString()
    return sorted((r.text or "", r.doc_id or -1) for r in out.collect())


def test_rows_without_ids_and_repeated_rows(spark, small_folder, rows):
    once = sorted((text, i or -1) for i, text, *_ in rows[:8])
    assert texts_after(spark, small_folder, "exact duplicates", rows) == [("", 6), *once]
    edited = (8, rows[4][1] + " end", *rows[4][2:])
    assert texts_after(spark, small_folder, "near duplicates", [*rows, edited]) == [("", 6), ("", 7), *once]
    kept = texts_after(spark, small_folder, "quality rules", rows)
    assert set(kept) <= set(once) and kept.count((rows[2][1], 1)) in (0, 2)


def test_mixing_takes_the_words_of_rows_without_ids(spark, small_folder, rows):
    mixed = texts_after(spark, small_folder, "mix sources", rows)
    assert {i for _, i in mixed} >= {-1, 1} and not {6, 7} & {i for _, i in mixed}
    assert abs(sum(len(text.split()) for text, _ in mixed) - 9 * 120) < 2 * 64


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_empty_tables(spark, small_folder, stage):
    docs = spark.createDataFrame([], SCHEMA)
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs, small_folder).count() == 0


def test_small_sources_meet_their_targets(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, n), "x", source, 0, "r", 7, 9) for i, (source, n) in enumerate([("a", 5), ("b", 20), ("c", 70), ("d", 9000)])]
    got = {r.doc_id: r for r in mixing.mixture_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i].taken for i in range(3)] == [15, 60, 210] == [got[i].target for i in range(3)]
    assert abs(got[3].taken - got[3].target) <= 32


def test_all_stages_in_a_row(spark, data_root):
    out = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert out.count() > 0 and out.where("not round_trip").count() == 0
