"""Exact money aggregates.

Amounts are decimals from parse to report. Means and shares divide the exact
decimal sum by the count and round once, half away from zero, so a mean of
many cents is never rounded twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import as_col

MONEY_SUM = "decimal(22,2)"


def debit(v: Column | str) -> Column:
    """The amount when it is a debit (positive), else null."""
    v = as_col(v)
    return F.when(v > 0, v)


def refund(v: Column | str) -> Column:
    """The amount when it is a refund or credit (negative), else null."""
    v = as_col(v)
    return F.when(v < 0, v)


def sum_or_zero(c: Column) -> Column:
    """Sum that is 0.00 rather than null when no row contributes."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def money_sum(c: Column | str) -> Column:
    return F.sum(as_col(c)).cast(MONEY_SUM)


def ratio(numerator: Column, denominator: Column, scale: int, factor: int = 1) -> Column:
    """``factor * numerator / denominator`` rounded half away from zero to ``scale``.

    Null when the denominator is zero or null. The numerator is widened to
    18 decimal places first, so the quotient is exact far beyond the target
    scale and the final rounding is the only one that matters.
    """
    num = numerator if factor == 1 else numerator * F.lit(factor)
    quotient = F.try_divide(num.cast("decimal(38,18)"), denominator)
    return F.round(quotient, scale).cast(f"decimal(22,{scale})")


def mean2(total: Column, count: Column) -> Column:
    """Mean amount to two places."""
    return ratio(total, count, 2)


# SQL text for the DuckDB reference queries, which check these aggregates
# independently. Rounding is done on integers, so it is exact.

def round_div_sql(numerator: str, denominator: str, multiplier: int, scale: int) -> str:
    """SQL for ``numerator * multiplier / denominator`` (integers) rounded half away from
    zero to an integer, returned as DECIMAL(22, scale) after shifting ``scale`` places."""
    n = f"(CAST({numerator} AS HUGEINT) * {multiplier})"
    d = f"CAST({denominator} AS HUGEINT)"
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    shift = "0." + "0" * (scale - 1) + "1"
    return f"CAST(CASE WHEN {d} <> 0 THEN CAST({q} AS DECIMAL(38,0)) * {shift} END AS DECIMAL(22,{scale}))"


def cents_sql(amount: str) -> str:
    """SQL for a two-place amount as integer cents."""
    return f"CAST(({amount}) * 100 AS HUGEINT)"


def mean2_sql(total: str, count: str) -> str:
    return round_div_sql(cents_sql(total), count, 1, 2)


def pct2_sql(part_cents: str, whole_cents: str) -> str:
    """100 * part / whole to two places, both given as integers of the same unit."""
    return round_div_sql(part_cents, whole_cents, 10000, 2)


def sum_sql(expr: str) -> str:
    return f"CAST(sum({expr}) AS DECIMAL(22,2))"


def sum_or_zero_sql(expr: str) -> str:
    return f"CAST(coalesce(sum({expr}), 0) AS DECIMAL(22,2))"
