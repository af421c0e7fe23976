"""Spending reports over the statement facts.

Every report takes the facts with their natural keys (see
``ledgerlake.operators.modeling.statement_facts`` or
``Warehouse.fact_rows``) and returns one DataFrame. Debits are positive
amounts, refunds and credits negative ones; zero amounts are neither.
Aggregates are hash aggregates combined map-side, so a hot key (a merchant
with a large share of lines) is reduced in every task before the shuffle.
Rankings break ties on the grouping key, so results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import calendar as C
from ledgerlake.functions.money import (
    cents_sql,
    debit,
    mean2,
    mean2_sql,
    money_sum,
    pct2_sql,
    ratio,
    refund,
    round_div_sql,
    sum_or_zero,
    sum_sql,
)

SINGLE = "À Vista"
INSTALLMENTS = "Parcelado"


def _debits(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("valor_brl") > 0)


def _refunds(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("valor_brl") < 0)


def payment_type(total_installments: str = "total_parcelas"):
    """'À Vista' for a single payment or an unreadable marker, else 'Parcelado'."""
    t = F.col(total_installments)
    return F.when(t.isNull() | (t == 1), F.lit(SINGLE)).otherwise(F.lit(INSTALLMENTS))


def _net_measures(count_name: str, total_name: str, debit_name: str, refund_name: str):
    v = F.col("valor_brl")
    return [
        F.count(F.lit(1)).alias(count_name),
        money_sum(v).alias(total_name),
        sum_or_zero(debit(v)).alias(debit_name),
        sum_or_zero(refund(v)).alias(refund_name),
    ]


def table_row_counts_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("total")).select(F.lit(name).alias("tabela"), "total")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def spend_by_holder(facts: DataFrame) -> DataFrame:
    """Net spending per card: count, net total, debits, refunds and mean amount."""
    agg = facts.groupBy("nome_titular", "final_cartao").agg(
        *_net_measures("qtd_transacoes", "total_brl", "total_debitos", "total_estornos")
    )
    return agg.withColumn("ticket_medio", mean2(F.col("total_brl"), F.col("qtd_transacoes"))).orderBy(
        F.col("total_brl").desc(), "nome_titular", "final_cartao"
    )


def spend_by_holder_month(facts: DataFrame) -> DataFrame:
    """Net spending per card and purchase month."""
    agg = facts.groupBy(
        C.year("data").alias("ano"), C.month("data").alias("mes"), "nome_titular", "final_cartao"
    ).agg(F.count(F.lit(1)).alias("qtd_transacoes"), money_sum("valor_brl").alias("total_brl"))
    return agg.select(
        "ano", "mes", C.month_name_of("mes").alias("nome_mes"), "nome_titular", "final_cartao",
        "qtd_transacoes", "total_brl",
    ).orderBy("ano", "mes", "nome_titular", "final_cartao")


def _ranked_by_total(facts: DataFrame, key: str, n: int, count_name: str, total_name: str) -> DataFrame:
    agg = _debits(facts).groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name), money_sum("valor_brl").alias(total_name)
    )
    return agg.orderBy(F.col(total_name).desc(), F.col(key)).limit(n)


def top_categories(facts: DataFrame, n: int = 10) -> DataFrame:
    """The n categories with the largest debit totals, with their share of all debits.

    The share's denominator is the total over every category, taken from the
    grouped rows before the limit.
    """
    agg = _debits(facts).groupBy("nome_categoria").agg(
        F.count(F.lit(1)).alias("qtd_transacoes"), money_sum("valor_brl").alias("total_brl")
    )
    # The grouped rows hold one row per category; the window over them is small.
    share = agg.withColumn(
        "pct_total", ratio(F.col("total_brl"), F.sum("total_brl").over(Window.partitionBy()), 2, factor=100)
    )
    return share.orderBy(F.col("total_brl").desc(), "nome_categoria").limit(n)


def monthly_spend(facts: DataFrame) -> DataFrame:
    """Monthly series: count, net total, debits and refunds per purchase month."""
    agg = facts.groupBy(C.year("data").alias("ano"), C.month("data").alias("mes")).agg(
        *_net_measures("qtd_transacoes", "total_brl", "debitos", "estornos_creditos")
    )
    return agg.select(
        "ano", "mes", C.month_name_of("mes").alias("nome_mes"),
        "qtd_transacoes", "total_brl", "debitos", "estornos_creditos",
    ).orderBy("ano", "mes")


def quarterly_spend(facts: DataFrame) -> DataFrame:
    """Quarterly series: count, net total, debits and refunds per purchase quarter."""
    agg = facts.groupBy(C.year("data").alias("ano"), C.quarter("data").alias("trimestre")).agg(
        *_net_measures("qtd_transacoes", "total_brl", "debitos", "estornos_creditos")
    )
    return agg.orderBy("ano", "trimestre")


def holder_comparison(facts: DataFrame) -> DataFrame:
    """Cards compared on debits: count, mean, largest, smallest, total, active months."""
    v = F.col("valor_brl")
    agg = _debits(facts).groupBy("nome_titular", "final_cartao").agg(
        F.count(F.lit(1)).alias("qtd_transacoes"),
        money_sum(v).alias("total_gasto"),
        F.max(v).alias("maior_transacao"),
        F.min(v).alias("menor_transacao_positiva"),
        F.count_distinct(F.year("data"), F.month("data")).alias("meses_com_gasto"),
    )
    return agg.select(
        "nome_titular", "final_cartao", "qtd_transacoes",
        mean2(F.col("total_gasto"), F.col("qtd_transacoes")).alias("ticket_medio"),
        "maior_transacao", "menor_transacao_positiva", "total_gasto", "meses_com_gasto",
    ).orderBy(F.col("total_gasto").desc(), "nome_titular", "final_cartao")


def top_merchants(facts: DataFrame, n: int = 15) -> DataFrame:
    """The n merchants with the largest debit totals, with count and mean purchase."""
    top = _ranked_by_total(facts, "nome_estabelecimento", n, "qtd_transacoes", "total_brl")
    return top.withColumn("ticket_medio", mean2(F.col("total_brl"), F.col("qtd_transacoes")))


def payment_type_summary(facts: DataFrame) -> DataFrame:
    """Debits split into single payments and installment purchases."""
    agg = _debits(facts).groupBy(payment_type().alias("tipo_pagamento")).agg(
        F.count(F.lit(1)).alias("qtd_transacoes"), money_sum("valor_brl").alias("total_brl")
    )
    return agg.withColumn("ticket_medio", mean2(F.col("total_brl"), F.col("qtd_transacoes"))).orderBy(
        F.col("total_brl").desc(), "tipo_pagamento"
    )


def installment_distribution(facts: DataFrame) -> DataFrame:
    """Debit lines per number of installments of the purchase (unreadable markers left out)."""
    return (
        _debits(facts).where(F.col("total_parcelas").isNotNull())
        .groupBy("total_parcelas")
        .agg(F.count(F.lit(1)).alias("qtd_transacoes"), money_sum("valor_brl").alias("total_brl"))
        .orderBy("total_parcelas")
    )


def spend_by_weekday(facts: DataFrame) -> DataFrame:
    """Debits per weekday of purchase, Monday (0) first."""
    agg = _debits(facts).groupBy(C.weekday("data").alias("dia_semana_num")).agg(
        F.count(F.lit(1)).alias("qtd_transacoes"), money_sum("valor_brl").alias("total_brl")
    )
    return agg.select(
        "dia_semana_num", C.weekday_name_of("dia_semana_num").alias("dia_semana_nome"),
        "qtd_transacoes", "total_brl", mean2(F.col("total_brl"), F.col("qtd_transacoes")).alias("ticket_medio"),
    ).orderBy("dia_semana_num")


def weekend_spend_split(facts: DataFrame) -> DataFrame:
    """Debits on weekends versus weekdays."""
    agg = _debits(facts).groupBy(C.is_weekend("data").alias("fim_de_semana")).agg(
        F.count(F.lit(1)).alias("qtd_transacoes"), money_sum("valor_brl").alias("total_gasto")
    )
    return agg.withColumn("ticket_medio", mean2(F.col("total_gasto"), F.col("qtd_transacoes"))).orderBy(
        "fim_de_semana"
    )


def refund_detail(facts: DataFrame) -> DataFrame:
    """Every refund or credit with holder, category, merchant, date, amount and file; largest first."""
    rows = _refunds(facts).select(
        "nome_titular", "nome_categoria", "nome_estabelecimento", "data",
        F.col("valor_brl").alias("valor_estorno"), "arquivo_origem",
    )
    return rows.orderBy(
        "valor_estorno", "nome_titular", "nome_categoria", "nome_estabelecimento", "data", "arquivo_origem"
    )


def refunds_by_holder(facts: DataFrame) -> DataFrame:
    """Refund count and total per holder name (a person's cards merged)."""
    return (
        _refunds(facts).groupBy("nome_titular")
        .agg(F.count(F.lit(1)).alias("qtd_estornos"), money_sum("valor_brl").alias("total_estornado"))
        .orderBy("total_estornado", "nome_titular")
    )


def refunds_by_holder_category(facts: DataFrame) -> DataFrame:
    """Refund count and total per holder name and category."""
    return (
        _refunds(facts).groupBy("nome_titular", "nome_categoria")
        .agg(F.count(F.lit(1)).alias("qtd_estornos"), money_sum("valor_brl").alias("total_estornado"))
        .orderBy("total_estornado", "nome_titular", "nome_categoria")
    )


def _foreign(facts: DataFrame) -> DataFrame:
    """Facts billed in US dollars: the sign of the USD amount decides."""
    return facts.where(F.col("valor_usd") > 0)


def foreign_transaction_rows(facts: DataFrame) -> DataFrame:
    """US-dollar purchases with the billed and the effective rate, unsorted."""
    return _foreign(facts).select(
        "data", "nome_titular", "nome_estabelecimento", "valor_usd", "cotacao", "valor_brl",
        ratio(F.col("valor_brl"), F.col("valor_usd"), 4).alias("cotacao_efetiva"),
    )


def foreign_transactions(facts: DataFrame) -> DataFrame:
    """US-dollar purchases, newest first."""
    rows = foreign_transaction_rows(facts)
    return rows.orderBy(
        F.col("data").desc(), "nome_titular", "nome_estabelecimento", "valor_usd", "cotacao", "valor_brl"
    )


def foreign_rate_by_month(facts: DataFrame) -> DataFrame:
    """US-dollar spending per purchase month with the effective BRL per USD rate."""
    agg = _foreign(facts).groupBy(C.year("data").alias("ano"), C.month("data").alias("mes")).agg(
        F.count(F.lit(1)).alias("qtd_transacoes"),
        F.sum("valor_usd").cast("decimal(20,2)").alias("total_usd"),
        money_sum("valor_brl").alias("total_brl"),
    )
    return agg.withColumn("taxa_efetiva", ratio(F.col("total_brl"), F.col("total_usd"), 4)).orderBy("ano", "mes")


def foreign_spend_by_holder_month(facts: DataFrame) -> DataFrame:
    """US-dollar purchases per card and purchase month."""
    return (
        _foreign(facts)
        .groupBy("nome_titular", "final_cartao", C.year("data").alias("ano"), C.month("data").alias("mes"))
        .agg(
            F.count(F.lit(1)).alias("qtd_transacoes"),
            F.sum("valor_usd").cast("decimal(20,2)").alias("total_usd"),
            money_sum("valor_brl").alias("total_brl"),
        )
        .orderBy("nome_titular", "final_cartao", "ano", "mes")
    )


def statement_totals_by_file(facts: DataFrame) -> DataFrame:
    """Bill summary per statement file: lines, debits, refunds and net amount."""
    agg = facts.groupBy("arquivo_origem").agg(
        *_net_measures("qtd_lancamentos", "total_fatura", "total_debitos", "total_estornos")
    )
    return agg.select("arquivo_origem", "qtd_lancamentos", "total_debitos", "total_estornos", "total_fatura").orderBy(
        "arquivo_origem"
    )



# DuckDB reference SQL over ``fatos`` (see ``modeling.reference_sql``): the
# same reports written independently, used by tests to check the jobs.
_D = "FILTER (WHERE valor_brl > 0)"
_R = "FILTER (WHERE valor_brl < 0)"
_NAME_OF_MONTH = "['Janeiro','Fevereiro','Março','Abril','Maio','Junho','Julho','Agosto','Setembro','Outubro','Novembro','Dezembro'][month(data)]"
_NAME_OF_WEEKDAY = "['Segunda-feira','Terça-feira','Quarta-feira','Quinta-feira','Sexta-feira','Sábado','Domingo'][isodow(data)]"
_Y = "CAST(year(data) AS SMALLINT)"
_M = "CAST(month(data) AS SMALLINT)"

SPEND_BY_HOLDER_SQL = f"""
SELECT nome_titular, final_cartao, count(*) AS qtd_transacoes, {sum_sql('valor_brl')} AS total_brl,
       CAST(coalesce(sum(valor_brl) {_D}, 0) AS DECIMAL(22,2)) AS total_debitos,
       CAST(coalesce(sum(valor_brl) {_R}, 0) AS DECIMAL(22,2)) AS total_estornos,
       {mean2_sql('sum(valor_brl)', 'count(*)')} AS ticket_medio
FROM fatos GROUP BY ALL"""

SPEND_BY_HOLDER_MONTH_SQL = f"""
SELECT {_Y} AS ano, {_M} AS mes, any_value({_NAME_OF_MONTH}) AS nome_mes, nome_titular, final_cartao,
       count(*) AS qtd_transacoes, {sum_sql('valor_brl')} AS total_brl
FROM fatos GROUP BY 1, 2, 4, 5"""

TOP_CATEGORIES_SQL = f"""
SELECT nome_categoria, qtd_transacoes, total_brl,
       {pct2_sql(cents_sql('total_brl'), cents_sql('sum(total_brl) OVER ()'))} AS pct_total
FROM (SELECT nome_categoria, count(*) AS qtd_transacoes, {sum_sql('valor_brl')} AS total_brl
      FROM fatos WHERE valor_brl > 0 GROUP BY 1)
ORDER BY total_brl DESC, nome_categoria LIMIT 10"""

MONTHLY_SPEND_SQL = f"""
SELECT {_Y} AS ano, {_M} AS mes, any_value({_NAME_OF_MONTH}) AS nome_mes, count(*) AS qtd_transacoes,
       {sum_sql('valor_brl')} AS total_brl,
       CAST(coalesce(sum(valor_brl) {_D}, 0) AS DECIMAL(22,2)) AS debitos,
       CAST(coalesce(sum(valor_brl) {_R}, 0) AS DECIMAL(22,2)) AS estornos_creditos
FROM fatos GROUP BY 1, 2"""

QUARTERLY_SPEND_SQL = f"""
SELECT {_Y} AS ano, CAST(quarter(data) AS SMALLINT) AS trimestre, count(*) AS qtd_transacoes,
       {sum_sql('valor_brl')} AS total_brl,
       CAST(coalesce(sum(valor_brl) {_D}, 0) AS DECIMAL(22,2)) AS debitos,
       CAST(coalesce(sum(valor_brl) {_R}, 0) AS DECIMAL(22,2)) AS estornos_creditos
FROM fatos GROUP BY 1, 2"""

HOLDER_COMPARISON_SQL = f"""
SELECT nome_titular, final_cartao, count(*) AS qtd_transacoes,
       {mean2_sql('sum(valor_brl)', 'count(*)')} AS ticket_medio,
       max(valor_brl) AS maior_transacao, min(valor_brl) AS menor_transacao_positiva,
       {sum_sql('valor_brl')} AS total_gasto,
       count(DISTINCT (year(data), month(data))) AS meses_com_gasto
FROM fatos WHERE valor_brl > 0 GROUP BY 1, 2"""

TOP_MERCHANTS_SQL = f"""
SELECT nome_estabelecimento, count(*) AS qtd_transacoes, {sum_sql('valor_brl')} AS total_brl,
       {mean2_sql('sum(valor_brl)', 'count(*)')} AS ticket_medio
FROM fatos WHERE valor_brl > 0 GROUP BY 1 ORDER BY total_brl DESC, nome_estabelecimento LIMIT 15"""

_TYPE = "CASE WHEN total_parcelas IS NULL OR total_parcelas = 1 THEN 'À Vista' ELSE 'Parcelado' END"

PAYMENT_TYPE_SUMMARY_SQL = f"""
SELECT {_TYPE} AS tipo_pagamento, count(*) AS qtd_transacoes, {sum_sql('valor_brl')} AS total_brl,
       {mean2_sql('sum(valor_brl)', 'count(*)')} AS ticket_medio
FROM fatos WHERE valor_brl > 0 GROUP BY 1"""

INSTALLMENT_DISTRIBUTION_SQL = f"""
SELECT total_parcelas, count(*) AS qtd_transacoes, {sum_sql('valor_brl')} AS total_brl
FROM fatos WHERE valor_brl > 0 AND total_parcelas IS NOT NULL GROUP BY 1"""

SPEND_BY_WEEKDAY_SQL = f"""
SELECT CAST(isodow(data) - 1 AS SMALLINT) AS dia_semana_num, any_value({_NAME_OF_WEEKDAY}) AS dia_semana_nome,
       count(*) AS qtd_transacoes, {sum_sql('valor_brl')} AS total_brl,
       {mean2_sql('sum(valor_brl)', 'count(*)')} AS ticket_medio
FROM fatos WHERE valor_brl > 0 GROUP BY 1"""

WEEKEND_SPEND_SPLIT_SQL = f"""
SELECT isodow(data) >= 6 AS fim_de_semana, count(*) AS qtd_transacoes, {sum_sql('valor_brl')} AS total_gasto,
       {mean2_sql('sum(valor_brl)', 'count(*)')} AS ticket_medio
FROM fatos WHERE valor_brl > 0 GROUP BY 1"""

REFUND_DETAIL_SQL = """
SELECT nome_titular, nome_categoria, nome_estabelecimento, data, valor_brl AS valor_estorno, arquivo_origem
FROM fatos WHERE valor_brl < 0"""

REFUNDS_BY_HOLDER_SQL = f"""
SELECT nome_titular, count(*) AS qtd_estornos, {sum_sql('valor_brl')} AS total_estornado
FROM fatos WHERE valor_brl < 0 GROUP BY 1"""

REFUNDS_BY_HOLDER_CATEGORY_SQL = f"""
SELECT nome_titular, nome_categoria, count(*) AS qtd_estornos, {sum_sql('valor_brl')} AS total_estornado
FROM fatos WHERE valor_brl < 0 GROUP BY 1, 2"""

FOREIGN_TRANSACTIONS_SQL = f"""
SELECT data, nome_titular, nome_estabelecimento, valor_usd, cotacao, valor_brl,
       {round_div_sql(cents_sql('valor_brl'), cents_sql('valor_usd'), 10000, 4)} AS cotacao_efetiva
FROM fatos WHERE valor_usd > 0"""

FOREIGN_RATE_BY_MONTH_SQL = f"""
SELECT {_Y} AS ano, {_M} AS mes, count(*) AS qtd_transacoes,
       CAST(sum(valor_usd) AS DECIMAL(20,2)) AS total_usd, {sum_sql('valor_brl')} AS total_brl,
       {round_div_sql(cents_sql('sum(valor_brl)'), cents_sql('sum(valor_usd)'), 10000, 4)} AS taxa_efetiva
FROM fatos WHERE valor_usd > 0 GROUP BY 1, 2"""

FOREIGN_SPEND_BY_HOLDER_MONTH_SQL = f"""
SELECT nome_titular, final_cartao, {_Y} AS ano, {_M} AS mes, count(*) AS qtd_transacoes,
       CAST(sum(valor_usd) AS DECIMAL(20,2)) AS total_usd, {sum_sql('valor_brl')} AS total_brl
FROM fatos WHERE valor_usd > 0 GROUP BY 1, 2, 3, 4"""

STATEMENT_TOTALS_BY_FILE_SQL = f"""
SELECT arquivo_origem, count(*) AS qtd_lancamentos,
       CAST(coalesce(sum(valor_brl) {_D}, 0) AS DECIMAL(22,2)) AS total_debitos,
       CAST(coalesce(sum(valor_brl) {_R}, 0) AS DECIMAL(22,2)) AS total_estornos,
       {sum_sql('valor_brl')} AS total_fatura
FROM fatos GROUP BY 1"""
