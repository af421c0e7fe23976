"""Physical plans stay on built-in operators: no Python evaluation, no cartesian joins."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.llm import mixing
from ledgerlake.sources import landing

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [
    "current_statement_lines", "clean_statement_lines", "spend_by_holder", "top_categories", "holder_comparison",
    "top_merchants", "refund_detail", "foreign_transactions", "kpi_summary", "dashboard_selection_kpis",
    "dashboard_selection_top_merchants", "dash_foreign_transactions", "holder_monthly_change",
    "top_purchases_per_holder", "installment_plans", "resolve_facts_against_registries", "approx_top_merchants",
    "approx_distinct_cards_by_month", "predict_missing_category", "merchant_name_groups",
]


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cartesian_nodes(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, node


def test_latest_delivery_scan_reads_two_columns(spark, data_root):
    df = jobs.refunds_by_holder(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert any("ReadSchema: struct<arquivo_origem:string,recebido_em:timestamp_ntz>" in s for s in scans)
    assert all("PushedFilters: [IsNotNull(arquivo_origem)" in s for s in scans)


def test_top_k_per_group_uses_partial_limit(spark, data_root):
    df = jobs.top_purchases_per_holder(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_no_task_compares_more_lines_than_its_share(spark, monkeypatch):
    monkeypatch.setattr(landing, "LINES_PER_TASK", 50)
    rows = [("Fatura_2025-01-20.csv", i % 1000, datetime.datetime(2025, 1, 21)) for i in range(2000)]
    lines = spark.createDataFrame(rows, "arquivo_origem string, num_linha int, recebido_em timestamp_ntz")
    once = landing.current_statement_lines(lines).withColumn("task", F.spark_partition_id())
    sizes = [r["count"] for r in once.groupBy("task").count().collect()]
    assert sum(sizes) == 1000 and max(sizes) < 100


def test_blocks_of_a_mixture_meet_in_a_shuffle(spark):
    rows = [(i, "ab"[i % 2], "some made-up words " * 20) for i in range(50)]
    _, pieces = mixing.mixture(spark.createDataFrame(rows, "doc_id long, source string, text string"), 16)
    pieces.collect()
    final = pieces._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    joins = [line for line in final.split("\n") if "Join [source_no" in line and "block" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
