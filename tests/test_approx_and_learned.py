"""Approximate and learned jobs, checked against exact answers and held-out labels."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.operators import categories
from ledgerlake.plans.merchants import core_merchant_name


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_cards_estimate(spark, folder):
    facts = jobs.facts(spark, folder)
    exact = {(r[0], r[1]): r[2] for r in facts.groupBy(F.year("data"), F.month("data")).agg(
        F.count_distinct("nome_titular", "final_cartao")).collect()}
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_cards_by_month(spark, folder).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        if n < 100:
            assert approx[key] == n
        else:
            assert abs(approx[key] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, folder):
    facts = jobs.facts(spark, folder).where(F.col("valor_brl") > 0)
    amounts = defaultdict(list)
    for cat, v in facts.select("nome_categoria", "valor_brl").collect():
        amounts[cat].append(float(v))
    for cat, n, p50, p90 in jobs.approx_amount_quantiles_by_category(spark, folder).collect():
        values = sorted(amounts[cat])
        assert n == len(values)
        slack = max(1, math.floor(0.01 * n))
        for p, got in ((0.5, p50), (0.9, p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_heavy_hitters(spark, folder):
    facts = jobs.facts(spark, folder).where(F.col("valor_brl") > 0)
    counts = {r[0]: r[1] for r in facts.groupBy("nome_estabelecimento").count().collect()}
    total = sum(counts.values())
    listed = {r[0]: r[1] for r in jobs.approx_top_merchants(spark, folder).collect()}
    for name, n in counts.items():
        if n >= 0.01 * total:
            assert name in listed
        if n < 0.005 * total:
            assert name not in listed
    for name, est in listed.items():
        assert abs(est - counts[name]) <= 0.005 * total


def test_category_suggestions_hold_out(spark, folder):
    clean = jobs.clean_lines(spark, folder)
    labels = categories.merchant_labels(clean)
    # A fifth of the labelled merchants, chosen by a hash of the name, is held out.
    held = F.pmod(F.xxhash64("nome_estabelecimento"), F.lit(5)) == 0
    model = categories.train_category_model(labels.where(~held))
    test = labels.where(held)
    predicted = categories.predict_categories(model, test.select("nome_estabelecimento"))
    joined = test.join(predicted, "nome_estabelecimento").collect()
    assert joined
    accuracy = sum(r["categoria"] == r["categoria_prevista"] for r in joined) / len(joined)
    assert accuracy >= 0.7


def test_suggestions_cover_every_uncategorized_merchant(spark, folder):
    clean = jobs.clean_lines(spark, folder)
    expected = {r[0] for r in categories.uncategorized_merchants(clean).collect()}
    got = {r[0] for r in jobs.predict_missing_category(spark, folder).collect()}
    assert got == expected


def test_core_merchant_name(spark):
    # Made-up merchant spellings of one business.
    names = ["PAG*HOTEL CEDRO L00000557 CHAPECO", "hotel cedro", "MP *Hotel  Cedro L00000557",
             " HOTEL CÉDRO! ", "HOTEL CEDRO L00000999 SANTOS"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert {r[0] for r in df.select(core_merchant_name("n")).collect()} == {"HOTEL CEDRO"}
