"""Purchases far above what their card usually spends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH = 45  # days of a card that are judged together; a task also reads the history before them


def _cents(amount: str) -> Column:
    return (F.col(amount) * 100).cast("long")


def unusual_purchases(facts: DataFrame, days: int = 90, least: int = 10, factor: int = 10) -> DataFrame:
    """Debits of more than ``factor`` times the median of the card's debits in the ``days`` before.

    The day of the purchase itself does not count, so all debits of a card and day
    have the same history. It must hold at least ``least`` debits. ``mediana`` is its
    exact median and ``qtd_historico`` its size.

    Debits are first counted per card, day and amount. A card's days are then
    judged in stretches, each with a copy of the days before it, so the longest
    history of one card is split over tasks as well. Medians are taken once a day.
    """
    card = ["nome_titular", "final_cartao"]
    debits = facts.where(F.col("valor_brl") > 0)
    counted = debits.groupBy(*card, F.unix_date("data").alias("dia"), _cents("valor_brl").alias("centavos")).agg(
        F.count(F.lit(1)).alias("vezes")
    )
    own = F.floor(F.col("dia") / STRETCH)
    copies = counted.withColumn("trecho", F.explode(F.sequence(own, F.floor((F.col("dia") + days) / STRETCH))))
    before = Window.partitionBy(*card, "trecho").orderBy("dia").rangeBetween(-days, -1)
    judged = copies.select(
        *card, "dia", "centavos", "trecho",
        F.percentile("centavos", 0.5, F.col("vezes")).over(before).alias("mediana"), F.sum("vezes").over(before).alias("qtd_historico"),
    )
    unusual = judged.where(
        (F.col("trecho") == own) & (F.col("qtd_historico") >= least) & (F.col("centavos") > factor * F.col("mediana"))
    )
    # Few rows are left, which the planner can send to the debits.
    found = unusual.select(*[F.col(c).alias(f"de_{c}") for c in card], "dia", "centavos", "mediana", "qtd_historico")
    same = [F.col(c).eqNullSafe(F.col(f"de_{c}")) for c in card]
    same += [F.unix_date("data") == F.col("dia"), _cents("valor_brl") == F.col("centavos")]
    return debits.join(found, same).select(
        "arquivo_origem", "num_linha", *card, "nome_estabelecimento", "data", "valor_brl",
        # Half cents are exact in a double.
        ((F.col("mediana") * 10).cast("long").cast("decimal(16,0)") / 1000).cast("decimal(13,3)").alias("mediana"), "qtd_historico",
    )


# DuckDB reference SQL over ``fatos`` (see ``modeling.reference_sql``): every debit with each debit of its history.
UNUSUAL_PURCHASES_SQL = """
SELECT d.arquivo_origem, d.num_linha, d.nome_titular, d.final_cartao, d.nome_estabelecimento, d.data, d.valor_brl,
       CAST((quantile_disc(h.valor_brl, 0.5) + -quantile_disc(-h.valor_brl, 0.5)) / 2.0 AS DECIMAL(13,3)) AS mediana,
       count(*) AS qtd_historico
FROM fatos d JOIN fatos h ON h.nome_titular = d.nome_titular AND h.final_cartao = d.final_cartao
 AND h.valor_brl > 0 AND h.data BETWEEN d.data - 90 AND d.data - 1
WHERE d.valor_brl > 0 GROUP BY ALL
HAVING count(*) >= 10 AND 2 * d.valor_brl > 10 * (quantile_disc(h.valor_brl, 0.5) - quantile_disc(-h.valor_brl, 0.5))"""
