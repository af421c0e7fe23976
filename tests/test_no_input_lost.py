"""Input that a load or report must not drop or change without a word. All rows are made up for the tests."""

import datetime

import pytest

from ledgerlake.plans.merchants import core_merchant_name
from ledgerlake.sources.tables import LANDED_LINE_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in LANDED_LINE_COLUMNS[:10]) + ", num_linha int, recebido_em timestamp_ntz"
CLOSING = datetime.datetime(2025, 3, 20)


def _row(amount, name="Fatura_2025-03-20_a.csv", landed=CLOSING):
    return ("01/03/2025", "ANA", "1234", "Mercado", "LOJA", "Única", "0", "0", amount, name, 2, landed)


def test_names_without_latin_letters_stay_apart(spark):
    names = ["***", "", "Кофейня", "東京ラーメン", "PAG*Loja  Sol"]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select(core_merchant_name("n")).collect()
    assert [r[0] for r in rows] == ["***", "", "КОФЕЙНЯ", "東京ラーメン", "LOJA SOL"]
