"""Next-month debit forecast per card from its monthly history.

Each card's monthly debit totals are fitted with a least-squares line over
the month index, from the five sums (n, x, y, xy, xx) of one aggregation,
and the line is read one month after the card's last month. Cards with a
single month get that month's total. The fit needs no window and no
per-card collection, so a card with a very long history costs one
aggregate row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import calendar as C

CARD = ["nome_titular", "final_cartao"]


def monthly_debits(facts: DataFrame) -> DataFrame:
    """Debit total per card and purchase month, with a month index (months since year 0)."""
    monthly = facts.where(F.col("valor_brl") > 0).groupBy(
        *CARD, C.year("data").alias("ano"), C.month("data").alias("mes")
    ).agg(F.sum("valor_brl").cast("decimal(22,2)").alias("total_gasto"))
    return monthly.withColumn("_m", F.col("ano").cast("int") * 12 + F.col("mes").cast("int") - 1)


def monthly_spend_forecast(facts: DataFrame) -> DataFrame:
    """Forecast of each card's debit total for the month after its last month with debits.

    ``previsao`` is the linear-trend forecast (never below zero), ``media_mensal``
    the plain mean of the months seen, ``meses_historico`` the number of months.
    """
    monthly = monthly_debits(facts).withColumn("_y", F.col("total_gasto").cast("double"))
    x = F.col("_m").cast("double")
    sums = monthly.groupBy(*CARD).agg(
        F.count(F.lit(1)).alias("meses_historico"),
        F.sum(x).alias("_sx"), F.sum("_y").alias("_sy"),
        F.sum(x * F.col("_y")).alias("_sxy"), F.sum(x * x).alias("_sxx"),
        F.max("_m").alias("_last"),
    )
    n = F.col("meses_historico").cast("double")
    denominator = n * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    slope = F.when(denominator != 0, (n * F.col("_sxy") - F.col("_sx") * F.col("_sy")) / denominator).otherwise(0.0)
    intercept = (F.col("_sy") - slope * F.col("_sx")) / n
    target = F.col("_last") + 1
    forecast = F.greatest(intercept + slope * target.cast("double"), F.lit(0.0))
    return sums.select(
        *CARD,
        (F.floor(target / 12)).cast("smallint").alias("ano"),
        (target % 12 + 1).cast("smallint").alias("mes"),
        "meses_historico",
        F.round(forecast, 2).cast("decimal(22,2)").alias("previsao"),
        F.round(F.col("_sy") / n, 2).cast("decimal(22,2)").alias("media_mensal"),
    ).orderBy(*CARD)
