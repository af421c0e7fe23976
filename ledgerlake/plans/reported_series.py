"""The monthly spending series as it stood after each month of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import calendar as C
from ledgerlake.functions.parsing import is_statement_file
from ledgerlake.operators.cleaning import clean_columns_wide
from ledgerlake.schemas import BRL_TYPE
from ledgerlake.sources.landing import each_line_once


def monthly_spend_as_reported(landed: DataFrame) -> DataFrame:
    """Count and net total per purchase month, as known at the start of each month after one with landed files.

    A delivery counts from the first such day (``corte``) after it landed until
    the file's next delivery is known. So each delivery is summed once per
    purchase month, added at one day and taken off at another, and running sums
    over these few rows give every series. ``alteracao`` is the change of the
    total since the preceding day, or the total itself where that had none.
    """
    statement = landed.where(is_statement_file("arquivo_origem") & F.col("recebido_em").isNotNull())
    lines = clean_columns_wide(each_line_once(statement, ("data_compra", "valor_brl_raw")), extra=["recebido_em"])
    amount = F.coalesce("valor_brl", F.lit(0)).cast(BRL_TYPE)
    delivery = ["arquivo_origem", "recebido_em"]
    sums = lines.where("data_compra is not null").groupBy(
        *delivery, C.year("data_compra").alias("ano"), C.month("data_compra").alias("mes")
    ).agg(F.count("*").alias("n"), F.sum(amount).alias("total"))

    def known_at(landing: str):
        return F.add_months(F.trunc(F.col(landing).cast("date"), "month"), 1)

    following = F.lead("recebido_em").over(Window.partitionBy("arquivo_origem").orderBy("recebido_em"))
    deliveries = statement.select(*delivery).distinct().withColumn("seguinte", following)
    both = sums.join(deliveries, delivery)
    changes = both.select("ano", "mes", known_at("recebido_em").alias("corte"), "n", "total").union(
        both.where("seguinte is not null").select("ano", "mes", known_at("seguinte"), -F.col("n"), -F.col("total"))
    ).groupBy("ano", "mes", "corte").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    # From here on there is at most a row per pair of months.
    days = statement.select(known_at("recebido_em").alias("corte")).distinct()
    days = days.select("corte", F.row_number().over(Window.orderBy("corte")).alias("ordem"))
    last = F.lit(days.agg(F.max("corte")).first()[0]).cast("date")
    month = Window.partitionBy("ano", "mes").orderBy("corte")
    states = changes.select(
        "ano", "mes", "corte", F.sum("n").over(month).alias("qtd_transacoes"), F.sum("total").over(month).alias("total_brl"),
        F.add_months(F.lead("corte").over(month), -1).alias("ate"),
    ).where("qtd_transacoes > 0")
    series = states.withColumn(
        "corte", F.explode(F.sequence("corte", F.coalesce("ate", last), F.expr("interval 1 month")))
    ).join(days, "corte")
    continued = F.lag("ordem").over(month) == F.col("ordem") - 1
    before = F.when(continued, F.lag("total_brl").over(month))
    return series.select(
        "corte", "ano", "mes", "qtd_transacoes", F.col("total_brl").cast("decimal(22,2)").alias("total_brl"),
        (F.col("total_brl") - F.coalesce(before, F.lit(0))).cast("decimal(23,2)").alias("alteracao"),
    )
