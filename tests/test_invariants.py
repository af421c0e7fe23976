"""Laws the jobs satisfy together: row counts partition, totals agree, layout does not matter."""

import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans import reports


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _total(df, column):
    return df.agg(F.sum(column)).first()[0] or Decimal("0")


def test_line_counts_partition(spark, folder):
    current = jobs.current_statement_lines(spark, folder).count()
    clean = jobs.clean_statement_lines(spark, folder).count()
    invalid = jobs.invalid_date_rows(spark, folder).count()
    assert clean + invalid == current
    resolved = jobs.resolve_facts_against_registries(spark, folder).count()
    unresolved = jobs.unresolved_fact_rows(spark, folder).count()
    assert resolved + unresolved == clean


def test_net_totals_agree_across_reports(spark, folder):
    by_card = jobs.spend_by_holder(spark, folder)
    for r in by_card.collect():
        assert r["total_debitos"] + r["total_estornos"] == r["total_brl"]
    net = _total(by_card, "total_brl")
    assert _total(jobs.spend_by_holder_month(spark, folder), "total_brl") == net
    assert _total(jobs.monthly_spend(spark, folder), "total_brl") == net
    assert _total(jobs.quarterly_spend(spark, folder), "total_brl") == net
    assert _total(jobs.statement_totals_by_file(spark, folder), "total_fatura") == net
    assert _total(jobs.spend_by_statement_month(spark, folder), "total_brl") == net


def test_running_totals_end_at_card_totals(spark, folder):
    last = {}
    for r in jobs.holder_cumulative_spend(spark, folder).collect():
        last[(r["nome_titular"], r["final_cartao"])] = r["acumulado"]
    expected = {(r["nome_titular"], r["final_cartao"]): r["total_brl"] for r in jobs.spend_by_holder(spark, folder).collect()}
    assert last == expected


def test_shares_and_counts_add_up(spark, folder):
    kpi = jobs.kpi_summary(spark, folder).first()
    share = jobs.dash_payment_share(spark, folder).collect()
    assert sum(r["qtd_transacoes"] for r in share) == kpi["total_transacoes"]
    merchants = jobs.facts(spark, folder).select("nome_estabelecimento").distinct().count()
    assert _total(jobs.new_merchants_by_month(spark, folder), "novos_estabelecimentos") == merchants
    per_name = Counter()
    for r in jobs.refunds_by_holder_category(spark, folder).collect():
        per_name[r["nome_titular"]] += r["total_estornado"]
    assert dict(per_name) == {r["nome_titular"]: r["total_estornado"] for r in jobs.refunds_by_holder(spark, folder).collect()}
    top = [(r[0], r[1], r[2]) for r in jobs.top_merchants(spark, folder).collect()][:10]
    assert top == [tuple(r) for r in jobs.dash_top_merchants(spark, folder).collect()]


def test_results_do_not_depend_on_partitioning(spark, folder):
    facts = jobs.facts(spark, folder)
    base = sorted(map(tuple, reports.spend_by_holder(facts).collect()))
    for layout in (facts.repartition(1), facts.repartition(13, "nome_estabelecimento"), facts.coalesce(3)):
        assert sorted(map(tuple, reports.spend_by_holder(layout).collect())) == base
