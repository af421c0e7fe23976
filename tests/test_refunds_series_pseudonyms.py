"""Refund matching, the series as reported, and pseudonyms. All rows are made up for the tests."""

import datetime
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans import reports
from ledgerlake.plans.reported_series import monthly_spend_as_reported
from ledgerlake.operators.cleaning import clean_statement_lines
from ledgerlake.operators.modeling import statement_facts
from ledgerlake.sources.landing import current_statement_lines
from ledgerlake.sources.tables import landed_lines


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_reported_series_equals_the_report_of_its_day(spark, data_root, name):
    landed = landed_lines(spark, os.path.join(data_root, name)).cache()
    got, before = monthly_spend_as_reported(landed).collect(), {}
    days = sorted({r.corte for r in got})
    assert days
    for day in days:
        known = current_statement_lines(landed.where(F.col("recebido_em") < F.lit(day).cast("timestamp_ntz")))
        report = reports.monthly_spend(statement_facts(clean_statement_lines(known))).collect()
        expected = {(r.ano, r.mes): (r.qtd_transacoes, r.total_brl, r.total_brl - before.get((r.ano, r.mes), 0)) for r in report}
        assert {(r.ano, r.mes): (r.qtd_transacoes, r.total_brl, r.alteracao) for r in got if r.corte == day} == expected
        before = {month: values[1] for month, values in expected.items()}


def test_pseudonyms_keep_the_reports(spark, small_folder):
    lines = jobs.clean_statement_lines(spark, small_folder)
    hidden = jobs.pseudonymize_holder_names(spark, small_folder, "made-up secret")
    names = lines.select("arquivo_origem", "num_linha", "nome_titular").join(
        hidden.select("arquivo_origem", "num_linha", F.col("nome_titular").alias("p")), ["arquivo_origem", "num_linha"]
    ).select("nome_titular", "p").distinct().collect()
    assert len(names) == len({r.p for r in names}) == len({r.nome_titular for r in names}) > 1
    assert all(len(r.p) == (64 if r.nome_titular else 0) for r in names)
    plain, other = (reports.spend_by_holder(statement_facts(x)).drop("nome_titular").collect() for x in (lines, hidden))
    assert sorted(plain) == sorted(other)
    with pytest.raises(ValueError):
        jobs.pseudonymize_holder_names(spark, small_folder, "")
