"""Runnable jobs: each takes a Spark session and a data folder and returns a DataFrame.

A data folder holds the landed tables as Parquet (``fatura_linhas``,
``fatura_texto``, the three registries and ``painel_filtros``). Every job
starts from the landed rows, so its work grows with them.

Reports read the statement facts with their natural keys. In a full reload
every clean line becomes one fact that resolves to one member of each
dimension, so these rows are exactly the star schema's facts joined to their
dimensions; jobs that only report skip writing and re-joining the star.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import (
    approx,
    categories,
    cleaning,
    constraints,
    keys,
    modeling,
    pseudonyms,
    refund_matching,
    selections,
    unusual,
)
from ledgerlake.plans import analysis, dashboard, forecast, merchants, reported_series, reports, warehouse
from ledgerlake.sources import landing, tables
from ledgerlake.sources.csv_files import scan_statement_texts


def current_lines(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    """Current statement lines of the folder's landing table, reading only ``fields`` if any are named."""
    return landing.current_statement_lines(tables.landed_lines(spark, folder), fields)


def clean_lines(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    """Clean statement lines; ``fields`` are the landed fields needed besides the purchase date (default: all)."""
    return cleaning.clean_statement_lines(current_lines(spark, folder, *(("data_compra", *fields) if fields else ())))


def facts(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    """Statement facts with natural keys; ``fields`` are the landed fields that the caller's report depends on."""
    return modeling.statement_facts(clean_lines(spark, folder, *fields))


# Landing area and cleaning

def current_statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Latest delivery of every statement file, each landed line once, columns unchanged."""
    return current_lines(spark, folder)


def clean_statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, trimmed statement lines; lines without a readable purchase date dropped."""
    return clean_lines(spark, folder)


def file_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file name: deliveries, landing times, latest size, repeats and whether it loads."""
    return landing.file_delivery_audit(tables.landed_lines(spark, folder))


def invalid_date_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines dropped because their purchase date cannot be read."""
    return cleaning.invalid_date_rows(current_lines(spark, folder, "data_compra"))


def unreadable_amount_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Dated lines whose BRL amount text is not a number and loads as zero."""
    return cleaning.unreadable_amount_rows(current_lines(spark, folder, "data_compra", "valor_brl_raw"))


def unreadable_installment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines whose installment marker is neither single payment nor k/n."""
    return cleaning.unreadable_installment_rows(clean_lines(spark, folder, "parcela"))


# Loading and modelling

def load_statement_warehouse(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    """Full reload of the five-table warehouse; returns the loaded facts with natural keys."""
    root = warehouse_root or warehouse.default_warehouse_root(spark)
    return warehouse.load_statement_warehouse(tables.landed_lines(spark, folder), root)


def table_row_counts(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    """Row count of each of the five tables written by a full reload."""
    root = warehouse_root or warehouse.default_warehouse_root(spark)
    warehouse.load_statement_warehouse(tables.landed_lines(spark, folder), root)
    return warehouse.Warehouse.read(spark, root).row_counts()


def warehouse_fact_rows(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    """Readable fact rows of the written warehouse, after a check that they are what the load returned."""
    root = warehouse_root or warehouse.default_warehouse_root(spark)
    loaded = warehouse.load_statement_warehouse(tables.landed_lines(spark, folder), root)
    return warehouse.checked_fact_rows(warehouse.Warehouse.read(spark, root), loaded)


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension: one row per observed purchase date, Portuguese names."""
    return modeling.build_dim_date(facts(spark, folder, "data_compra"))


def build_dim_holder(spark: SparkSession, folder: str) -> DataFrame:
    """Card dimension: distinct (holder, suffix) pairs numbered by first appearance."""
    return modeling.build_dim_holder(facts(spark, folder, "nome_titular", "final_cartao"))


def build_dim_category(spark: SparkSession, folder: str) -> DataFrame:
    """Category dimension: distinct categories numbered by first appearance."""
    return modeling.build_dim_category(facts(spark, folder, "categoria"))


def build_dim_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant dimension: distinct merchant names numbered by first appearance."""
    return modeling.build_dim_merchant(facts(spark, folder, "descricao"))


def build_fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Fact table: one row per clean line with dimension ids, amounts and installments."""
    numbered = modeling.number_facts(facts(spark, folder))
    pending = modeling.dimensions_from_numbered_facts(numbered)
    dims = warehouse.run_concurrently({
        name: (lambda spec=spec: modeling.number_dimension(spec[2], spec[0], spec[1])) for name, spec in pending.items()
    })
    return modeling.build_fact_transactions(
        numbered, dims["dim_titular"], dims["dim_categoria"], dims["dim_estabelecimento"]
    )


def insert_new_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category registry after inserting the unseen clean categories, existing ids kept."""
    return keys.insert_if_absent(
        tables.category_registry(spark, folder), facts(spark, folder, "categoria"), modeling.CATEGORY_KEY,
        "id_categoria", modeling.LINE_ORDER,
    )


def insert_new_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Card registry after inserting the unseen (holder, suffix) pairs, existing ids kept."""
    return keys.insert_if_absent(
        tables.card_registry(spark, folder), facts(spark, folder, "nome_titular", "final_cartao"), modeling.HOLDER_KEY,
        "id_titular", modeling.LINE_ORDER,
    )


def insert_new_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant registry after inserting the unseen merchant names, existing ids kept."""
    return keys.insert_if_absent(
        tables.merchant_registry(spark, folder), facts(spark, folder, "descricao"), modeling.MERCHANT_KEY,
        "id_estabelecimento", modeling.LINE_ORDER,
    )


def _registries(spark: SparkSession, folder: str):
    """The card, category and merchant registries of the folder."""
    return (tables.card_registry(spark, folder), tables.category_registry(spark, folder),
            tables.merchant_registry(spark, folder))


def resolve_facts_against_registries(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines whose card, category and merchant are all registered, with registry ids."""
    return modeling.resolve_facts_against_registries(facts(spark, folder), *_registries(spark, folder))


def unresolved_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines a load against the registries would skip, with the failed lookups."""
    return modeling.unresolved_fact_rows(facts(spark, folder, "nome_titular", "final_cartao", "categoria", "descricao"), *_registries(spark, folder))


def registry_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated ids, repeated natural keys and malformed suffixes in the registries."""
    return constraints.registry_key_violations(
        tables.card_registry(spark, folder), tables.merchant_registry(spark, folder),
        tables.category_registry(spark, folder),
    )


def scan_statement_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records of the landed statement CSV text, fields aligned by header label."""
    return scan_statement_texts(tables.landed_text(spark, folder)).records


def warehouse_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned statement values that would break a warehouse column limit."""
    records = scan_statement_texts(tables.landed_text(spark, folder)).records
    return warehouse.validation_report(records, line_column="linha")


# Reports

def spend_by_holder(spark: SparkSession, folder: str) -> DataFrame:
    """Net spending per card: count, net total, debits, refunds and mean amount."""
    return reports.spend_by_holder(facts(spark, folder, "nome_titular", "final_cartao", "valor_brl_raw"))


def spend_by_holder_month(spark: SparkSession, folder: str) -> DataFrame:
    """Net spending per card and purchase month."""
    return reports.spend_by_holder_month(facts(spark, folder, "nome_titular", "final_cartao", "valor_brl_raw"))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ten categories with the largest debit totals and their share of all debits."""
    return reports.top_categories(facts(spark, folder, "categoria", "valor_brl_raw"))


def monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly series of count, net total, debits and refunds."""
    return reports.monthly_spend(facts(spark, folder, "valor_brl_raw"))


def quarterly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly series of count, net total, debits and refunds."""
    return reports.quarterly_spend(facts(spark, folder, "valor_brl_raw"))


def holder_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Cards compared on debits: count, mean, largest, smallest, total, active months."""
    return reports.holder_comparison(facts(spark, folder, "nome_titular", "final_cartao", "valor_brl_raw"))


def top_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen merchants with the largest debit totals, with count and mean."""
    return reports.top_merchants(facts(spark, folder, "descricao", "valor_brl_raw"))


def payment_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Debits split into single payments and installment purchases."""
    return reports.payment_type_summary(facts(spark, folder, "parcela", "valor_brl_raw"))


def installment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Debit lines per number of installments of the purchase."""
    return reports.installment_distribution(facts(spark, folder, "parcela", "valor_brl_raw"))


def spend_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Debits per weekday of purchase, Monday first."""
    return reports.spend_by_weekday(facts(spark, folder, "valor_brl_raw"))


def weekend_spend_split(spark: SparkSession, folder: str) -> DataFrame:
    """Debits on weekends versus weekdays."""
    return reports.weekend_spend_split(facts(spark, folder, "valor_brl_raw"))


def refund_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every refund or credit with holder, category, merchant, date and file; largest first."""
    return reports.refund_detail(facts(spark, folder, "nome_titular", "categoria", "descricao", "valor_brl_raw"))


def refunds_by_holder(spark: SparkSession, folder: str) -> DataFrame:
    """Refund count and total per holder name."""
    return reports.refunds_by_holder(facts(spark, folder, "nome_titular", "valor_brl_raw"))


def refunds_by_holder_category(spark: SparkSession, folder: str) -> DataFrame:
    """Refund count and total per holder name and category."""
    return reports.refunds_by_holder_category(facts(spark, folder, "nome_titular", "categoria", "valor_brl_raw"))


def foreign_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """US-dollar purchases with billed and effective rate, newest first."""
    return reports.foreign_transactions(facts(spark, folder, "nome_titular", "descricao", "valor_usd_raw", "cotacao_raw", "valor_brl_raw"))


def foreign_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """US-dollar spending per month with the effective BRL per USD rate."""
    return reports.foreign_rate_by_month(facts(spark, folder, "valor_usd_raw", "valor_brl_raw"))


def foreign_spend_by_holder_month(spark: SparkSession, folder: str) -> DataFrame:
    """US-dollar purchases per card and month."""
    return reports.foreign_spend_by_holder_month(facts(spark, folder, "nome_titular", "final_cartao", "valor_usd_raw", "valor_brl_raw"))


def statement_totals_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Bill summary per statement file."""
    return reports.statement_totals_by_file(facts(spark, folder, "valor_brl_raw"))


# Dashboard

def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The four dashboard headline measures over all facts."""
    return dashboard.kpi_summary(facts(spark, folder, "valor_brl_raw"))


def dash_monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard line chart: debit total per purchase month."""
    return dashboard.dash_monthly_spend(facts(spark, folder, "valor_brl_raw"))


def dash_spend_by_holder(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard bar chart: debit total per holder name."""
    return dashboard.dash_spend_by_holder(facts(spark, folder, "nome_titular", "valor_brl_raw"))


def dash_top_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard ranking: ten merchants with the largest debit totals."""
    return dashboard.dash_top_merchants(facts(spark, folder, "descricao", "valor_brl_raw"))


def dash_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard ranking: ten categories with the largest debit totals."""
    return dashboard.dash_top_categories(facts(spark, folder, "categoria", "valor_brl_raw"))


def dash_top_categories_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard ranking: ten most frequent categories among debits."""
    return dashboard.dash_top_categories(facts(spark, folder, "categoria", "valor_brl_raw"), by="count")


def dash_payment_share(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard pie: share of purchases paid at once versus in installments."""
    return dashboard.dash_payment_share(facts(spark, folder, "parcela", "valor_brl_raw"))


def dash_weekday_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard bar chart: debit purchases per weekday."""
    return dashboard.dash_weekday_counts(facts(spark, folder, "valor_brl_raw"))


def dash_monthly_by_holder(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard multi-line chart: debit total per month and holder name."""
    return dashboard.dash_monthly_by_holder(facts(spark, folder, "nome_titular", "valor_brl_raw"))


def dashboard_selection_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The four headline measures for every saved dashboard selection."""
    return selections.selection_kpis(facts(spark, folder, "nome_titular", "categoria", "descricao", "parcela", "valor_brl_raw"), tables.dashboard_selections(spark, folder))


def dashboard_selection_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly debit totals for every saved dashboard selection."""
    return selections.selection_monthly(facts(spark, folder, "nome_titular", "categoria", "descricao", "parcela", "valor_brl_raw"), tables.dashboard_selections(spark, folder))


def dashboard_selection_top_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten merchants by debit total within every saved selection."""
    return selections.selection_top_merchants(facts(spark, folder, "nome_titular", "categoria", "descricao", "parcela", "valor_brl_raw"), tables.dashboard_selections(spark, folder))


def dash_foreign_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """US-dollar purchases passing every saved dashboard selection."""
    return selections.selection_foreign_transactions(
        facts(spark, folder, "nome_titular", "categoria", "descricao", "parcela", "valor_usd_raw", "cotacao_raw", "valor_brl_raw"), tables.dashboard_selections(spark, folder)
    )


def dashboard_cross_filter(spark: SparkSession, folder: str) -> DataFrame:
    """All dashboard charts for every saved selection; a click filters only the other charts of its page."""
    return selections.cross_filtered_charts(
        facts(spark, folder, "nome_titular", "categoria", "descricao", "parcela", "valor_brl_raw"), tables.dashboard_selections(spark, folder)
    )


# Further analyses

def holder_monthly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's monthly debit total against the preceding calendar month."""
    return analysis.holder_monthly_change(facts(spark, folder, "nome_titular", "final_cartao", "valor_brl_raw"))


def holder_cumulative_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Running net total per card through its months."""
    return analysis.holder_cumulative_spend(facts(spark, folder, "nome_titular", "final_cartao", "valor_brl_raw"))


def category_mix_by_holder(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's debits per category and the category's share of the card."""
    return analysis.category_mix_by_holder(facts(spark, folder, "nome_titular", "final_cartao", "categoria", "valor_brl_raw"))


def category_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Debit count and total per category and month."""
    return analysis.category_monthly_trend(facts(spark, folder, "categoria", "valor_brl_raw"))


def holder_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last purchase, active months and count per card."""
    return analysis.holder_activity_span(facts(spark, folder, "nome_titular", "final_cartao"))


def new_merchants_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants appearing for the first time in each month."""
    return analysis.new_merchants_by_month(facts(spark, folder, "descricao"))


def duplicate_charge_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Identical debits on one card, merchant, day, amount and marker."""
    return analysis.duplicate_charge_candidates(facts(spark, folder, "nome_titular", "final_cartao", "descricao", "parcela", "valor_brl_raw"))


def top_purchases_per_holder(spark: SparkSession, folder: str) -> DataFrame:
    """The three largest debits of every card."""
    return analysis.top_purchases_per_holder(facts(spark, folder, "nome_titular", "final_cartao", "descricao", "valor_brl_raw"))


def top_merchant_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The merchant with the largest debit total in each category."""
    return analysis.top_merchant_per_category(facts(spark, folder, "categoria", "descricao", "valor_brl_raw"))


def refund_rate_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Refunded share of debits for merchants with refunds."""
    return analysis.refund_rate_by_merchant(facts(spark, folder, "descricao", "valor_brl_raw"))


def spend_by_statement_month(spark: SparkSession, folder: str) -> DataFrame:
    """Spending grouped by the closing date read from the file name."""
    return analysis.spend_by_statement_month(facts(spark, folder, "valor_brl_raw"))


def late_posted_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Single payments billed on a later statement than their purchase date."""
    return analysis.late_posted_purchases(facts(spark, folder, "parcela"))


def installment_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Installment purchases reassembled from their monthly lines."""
    return analysis.installment_plans(facts(spark, folder, "nome_titular", "final_cartao", "descricao", "parcela", "valor_brl_raw"))


def future_installment_commitments(spark: SparkSession, folder: str) -> DataFrame:
    """Installments still to be billed per card and their value."""
    return analysis.future_installment_commitments(facts(spark, folder, "nome_titular", "final_cartao", "descricao", "parcela", "valor_brl_raw"))


def recurring_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriptions: merchants that charge a card once a month, three or more months in a row."""
    return analysis.recurring_charges(facts(spark, folder, "nome_titular", "final_cartao", "descricao", "parcela", "valor_brl_raw"))


def unusual_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases of more than ten times the median of the card's last 90 days."""
    return unusual.unusual_purchases(facts(spark, folder, "nome_titular", "final_cartao", "descricao", "valor_brl_raw"))


def match_refunds_to_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Every refund with the purchase that it returns."""
    return refund_matching.match_refunds_to_purchases(
        facts(spark, folder, "nome_titular", "final_cartao", "descricao", "valor_brl_raw")
    )


def monthly_spend_as_reported(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly series as it stood after each month of landed files, and how it changed."""
    return reported_series.monthly_spend_as_reported(tables.landed_lines(spark, folder))


def pseudonymize_holder_names(spark: SparkSession, folder: str, secret: str) -> DataFrame:
    """Clean statement lines with pseudonyms in place of holder names."""
    return pseudonyms.pseudonymize_holder_names(clean_lines(spark, folder), secret)


# Approximate and learned

def approx_distinct_cards_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active cards per month (HyperLogLog)."""
    return approx.approx_distinct_cards_by_month(facts(spark, folder, "nome_titular", "final_cartao"))


def approx_amount_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of debits per category."""
    return approx.approx_amount_quantiles_by_category(facts(spark, folder, "categoria", "valor_brl_raw"))


def approx_top_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants holding at least one percent of all debit lines."""
    return approx.approx_top_merchants(facts(spark, folder, "descricao", "valor_brl_raw"))


def predict_missing_category(spark: SparkSession, folder: str) -> DataFrame:
    """A suggested category for merchants whose lines are all uncategorized."""
    return categories.predict_missing_category(clean_lines(spark, folder, "categoria", "descricao"))


def monthly_spend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-month debit forecast per card from its monthly history."""
    return forecast.monthly_spend_forecast(facts(spark, folder, "nome_titular", "final_cartao", "valor_brl_raw"))


def warehouse_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys and orphan foreign keys of the star built from the folder."""
    built, _ = warehouse.build_warehouse(current_lines(spark, folder))
    return warehouse.key_violations(built)


def merchant_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant name variants grouped under one core name."""
    return merchants.merchant_name_groups(facts(spark, folder, "descricao"), tables.merchant_registry(spark, folder))
