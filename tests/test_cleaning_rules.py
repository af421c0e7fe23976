"""Field cleaning rules, checked value by value on small hand-made inputs."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import parsing as P
from ledgerlake.functions.text import clean_text


def _apply(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize("raw", [" a ", "\ta\t", " a ", " a　"])
def test_strip_removes_unicode_whitespace(spark, raw):
    assert _apply(spark, [raw], clean_text) == ["a"]


def test_category_default(spark):
    assert _apply(spark, ["", "-", " - ", None], P.default_category) == [P.UNCATEGORIZED] * 4
    assert _apply(spark, ["NA", " Mercado "], P.default_category) == ["NA", "Mercado"]


def test_purchase_dates(spark):
    good = _apply(spark, ["01/03/2025", "1/3/2025", " 01/03/2025 "], P.parse_purchase_date)
    assert good == [datetime.date(2025, 3, 1)] * 3
    assert _apply(spark, ["29/02/2024"], P.parse_purchase_date) == [datetime.date(2024, 2, 29)]
    bad = ["31/02/2025", "01/03/25", "2025-03-01", "01/03/2025 x", "001/03/2025", "01/01/0000", "", None]
    assert _apply(spark, bad, P.parse_purchase_date) == [None] * len(bad)


def test_optional_amounts(spark):
    def usd(c):
        return P.parse_optional_amount(c, "decimal(12,2)")

    assert _apply(spark, ["1.234,56", "1234,56", "1234.56", " 1234.56 "], usd) == [Decimal("1234.56")] * 4
    assert _apply(spark, ["1.234", "1,234.56"], usd) == [Decimal("1.23")] * 2
    assert _apply(spark, ["1e3", "-1,005", "0.004"], usd) == [Decimal("1000.00"), Decimal("-1.01"), Decimal("0.00")]
    junk = ["", "-", "0", "0,00", "-0.0", "abc", "R$ 5", "1.234.567", "1,2,3", "1_000", "nan", "inf", None]
    assert _apply(spark, junk, usd) == [None] * len(junk)


def test_required_amount_defaults_to_zero(spark):
    def brl(c):
        return P.parse_required_amount(c, "decimal(12,2)")

    assert _apply(spark, ["", "-", "0", "abc", None], brl) == [Decimal("0.00")] * 5
    assert _apply(spark, ["-30,00"], brl) == [Decimal("-30.00")]


def test_unreadable_amount_flag(spark):
    flags = _apply(spark, ["abc", "-", "", "0", "12,50", "R$ 5", None], P.amount_is_unreadable)
    assert flags == [True, False, False, False, False, True, False]


def test_installments(spark):
    def parts(c):
        return F.struct(P.installment_text(c), P.installment_number(c), P.installment_total(c))

    rows = _apply(spark, ["Única", "ÚNICA", "unica", "", None, "02/10", "5/3", "0/0", "1 / 3", "-", "6x"], parts)
    got = [(r[0], None if r[1] is None else int(r[1]), None if r[2] is None else int(r[2])) for r in rows]
    assert got == [
        ("Única", 1, 1), ("Única", 1, 1), ("Única", 1, 1), ("Única", 1, 1), ("Única", 1, 1),
        ("02/10", 2, 10), ("5/3", 5, 3), ("0/0", 0, 0), ("1 / 3", None, None), ("-", None, None),
        ("6x", None, None),
    ]


def test_card_suffix(spark):
    values = ["56", " 56 ", "0056", "98765", "", None, "-", "-12", "+5"]
    assert _apply(spark, values, P.normalize_card_suffix) == [
        "0056", "0056", "0056", "9876", "0000", "0000", "-000", "-012", "+005",
    ]


def test_statement_file_names(spark):
    names = ["Fatura_2025-03-20.csv", "fatura_2025-03-20.csv", "Fatura_x.CSV", "outro.csv", "Fatura_.csv"]
    assert _apply(spark, names, P.is_statement_file) == [True, False, False, False, True]
    closing = _apply(spark, ["Fatura_2025-03-20_001.csv", "Fatura_2025-02-30.csv", "Fatura_abc.csv"],
                     P.statement_closing_date)
    assert closing == [datetime.date(2025, 3, 20), None, None]
