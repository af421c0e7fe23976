"""Forecast, key checks, single-selection filters and loading from a CSV folder."""

import datetime
import os
from decimal import Decimal

import numpy as np
from ledgerlake.plans import forecast


def test_forecast_matches_least_squares(spark):
    # Made-up debit history of two cards.
    rows = [
        ("ANA", "0001", datetime.date(2025, 1, 5), Decimal("100.00")),
        ("ANA", "0001", datetime.date(2025, 2, 5), Decimal("150.00")),
        ("ANA", "0001", datetime.date(2025, 2, 9), Decimal("50.00")),
        ("ANA", "0001", datetime.date(2025, 4, 1), Decimal("260.00")),
        ("ANA", "0001", datetime.date(2025, 4, 2), Decimal("-40.00")),
        ("BIA", "0002", datetime.date(2024, 12, 1), Decimal("80.00")),
    ]
    facts = spark.createDataFrame(rows, "nome_titular string, final_cartao string, data date, valor_brl decimal(12,2)")
    out = {(r[0], r[1]): r for r in forecast.monthly_spend_forecast(facts).collect()}
    x = np.array([2025 * 12 + 0, 2025 * 12 + 1, 2025 * 12 + 3], dtype=float)
    y = np.array([100.0, 200.0, 260.0])
    slope, intercept = np.polyfit(x, y, 1)
    expected = round(intercept + slope * (2025 * 12 + 4), 2)
    ana = out[("ANA", "0001")]
    assert (ana["ano"], ana["mes"], ana["meses_historico"]) == (2025, 5, 3)
    assert abs(float(ana["previsao"]) - expected) <= 0.01
    bia = out[("BIA", "0002")]
    assert (bia["ano"], bia["mes"], float(bia["previsao"])) == (2025, 1, 80.0)
