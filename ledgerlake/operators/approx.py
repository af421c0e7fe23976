"""Approximate aggregates for dashboards over very large histories.

Sketches are built per task and merged, so no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import calendar as C

# HyperLogLog register count exponent: 2^14 registers, about 0.8% standard error.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error at most n / 1000, a tenth of a percent.
QUANTILE_ACCURACY = 1000


def approx_distinct_cards_by_month(facts: DataFrame) -> DataFrame:
    """Estimated distinct (holder, suffix) cards with a purchase in each month.

    A HyperLogLog sketch per month; small months are counted exactly by the
    sketch's list mode, larger ones within about 1% (2.5% at three sigma).
    """
    card = F.concat(F.col("nome_titular"), F.lit("\u0000"), F.col("final_cartao"))
    sketches = facts.groupBy(C.year("data").alias("ano"), C.month("data").alias("mes")).agg(
        F.hll_sketch_agg(card, HLL_LG_K).alias("_sketch")
    )
    return sketches.select(
        "ano", "mes", F.hll_sketch_estimate("_sketch").cast("double").alias("qtd_cartoes_aprox")
    ).orderBy("ano", "mes")


def approx_amount_quantiles_by_category(facts: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of debit amounts per category.

    ``percentile_approx`` keeps a mergeable quantile summary per group and
    returns values that occur in the data.
    """
    debits = facts.where(F.col("valor_brl") > 0)
    agg = debits.groupBy("nome_categoria").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("valor_brl", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "nome_categoria", "n",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
    ).orderBy("nome_categoria")


def approx_top_merchants(facts: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants holding at least ``share`` of all debit lines, with their line counts.

    Counts per merchant are combined map-side, so each task ships one row per
    merchant it saw; the cut is taken at three quarters of ``share``, which
    lists every merchant at ``share`` or above and none below half of it.
    """
    debits = facts.where(F.col("valor_brl") > 0)
    counts = debits.groupBy("nome_estabelecimento").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)  # one row per merchant, read for the total and for the cut
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return counts.where(F.col("_n") >= F.lit(share * 0.75 * total)).select(
        "nome_estabelecimento", F.col("_n").cast("double").alias("qtd_aprox")
    ).orderBy(F.col("qtd_aprox").desc(), "nome_estabelecimento")
