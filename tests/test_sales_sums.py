"""Sales are summed before they are joined by distributor, so that a large distributor is not one task's work."""

from __future__ import annotations

import pytest

from distriflow.plans import outlook, sales


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize(
    "job", [
        sales.segment_overlay_job, sales.daily_sales_report_job, sales.quarter_year_progress_job, sales.sales_attainment_job,
        sales.prior_month_sales_job, sales.prior_month_to_date_sales_job, outlook.month_end_outlook_job,
    ],
)
def test_sales_are_summed_before_places_are_attached(spark, small_dir, job, monkeypatch):
    planned = []
    monkeypatch.setattr(sales, "export_csv", lambda report, path, **_: planned.append(report) or report.write.option("header", True).csv(path))
    result = job(spark, small_dir)
    lines = [line.lstrip(" :+-") for line in plan_of(planned[0] if planned else result).splitlines()]
    joins = [k for k, line in enumerate(lines) if line.startswith("Join Inner, (distributor_code")]
    assert joins
    for k in joins:
        below = next(line for line in lines[k + 1 :] if not line.startswith(("Project", "Filter")))
        assert below.startswith("Aggregate")


@pytest.mark.parametrize("job", [sales.quarter_year_progress_job, sales.sales_attainment_job])
def test_more_daily_sales_are_summed_by_more_tasks(spark, small_dir, monkeypatch, job):
    usual = job(spark, small_dir)
    rows = sales.SalesReport(spark, small_dir).raw_daily.count()
    monkeypatch.setattr(sales, "DAILY_ROWS_PER_TASK", rows // 20)
    larger = job(spark, small_dir)
    dealt = [line for line in plan_of(larger).splitlines() if "RepartitionByExpression" in line and "sku" in line]
    assert dealt and all(int(line.rsplit(", ", 1)[1]) >= 20 for line in dealt)
    assert larger.count() == usual.count() > 0
    assert larger.exceptAll(usual).isEmpty()


def test_small_daily_rows_are_not_merged_into_few_tasks(spark, small_dir, monkeypatch):
    report = sales.SalesReport(spark, small_dir)
    monkeypatch.setattr(sales, "DAILY_ROWS_PER_TASK", report.daily_rows // 20)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        dealt = report._dealt_by_month(report.daily.selectExpr("distributor_code", "sku", "year * 100 + period AS yyyymm"))
        assert dealt.rdd.getNumPartitions() >= 20
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
