"""Jobs that keep tables from run to run, and rules for plans that a worked example shows best."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date, datetime

from distriflow.plans import inventory, review, sales
from distriflow.settings import RunSettings
from distriflow.sources.sinks import archive_uploads, export_csv

SETTINGS = RunSettings(as_of=date(2026, 7, 15))
CODES = "old_code STRING, new_code STRING, new_description STRING, brand STRING, category STRING, tons_per_case DOUBLE"


def test_file_sent_again_under_its_name_is_archived_once_more(spark, tmp_path):
    path = str(tmp_path / "archive")
    schema = "cases DOUBLE, source_file STRING, load_ts TIMESTAMP"
    first = spark.createDataFrame([(1.0, "a.csv", datetime(2026, 1, 5))], schema)
    again = spark.createDataFrame([(2.0, "a.csv", datetime(2026, 1, 9))], schema)
    for upload in (first, again, first, again):
        archive_uploads(upload, path)
    assert sorted(r.cases for r in spark.read.parquet(path).collect()) == [1.0, 2.0]


def test_stored_adjustments_reach_the_next_ledger(spark, tmp_path):
    settings = replace(SETTINGS, output_dir=str(tmp_path))
    schema = "distributor_code STRING, product_code STRING, yyyymm INT, adjustment DOUBLE"
    folder = inventory.adjustments_folder(spark, settings)
    inventory.write_adjustments(spark.createDataFrame([("D1", "P1", 202605, 4.0)], schema), folder)
    inventory.write_adjustments(spark.createDataFrame([("D1", "P1", 202606, 5.0)], schema), folder)
    stored = spark.read.parquet(folder)
    timeline = spark.createDataFrame([("D1", "P1", m, 1.0) for m in (202605, 202606)], "distributor_code STRING, product_code STRING, yyyymm INT, demand DOUBLE")
    stock = spark.createDataFrame([], "distributor_code STRING, year INT, period INT, product_code STRING, cases DOUBLE")
    arrivals = spark.createDataFrame([], "distributor_code STRING, product_code STRING, arrival_yyyymm INT, cases DOUBLE")
    ledger = inventory.stock_ledger(timeline, stock, spark.createDataFrame([], CODES), arrivals, stored)
    assert {r.yyyymm: r.adjustment for r in ledger.collect()} == {202605: 4.0, 202606: 5.0}


def test_export_has_one_file_and_own_counts_for_each_distributor(spark, tmp_path):
    rows = [("D 1", m) for m in range(9)] + [("D-1", m) for m in range(4)] + [("E1", 1)]
    plan = spark.createDataFrame(rows, "distributor_code STRING, yyyymm INT").repartition(4)
    path = str(tmp_path / "export")
    found = {r.distributor_code: r.row_count for r in inventory.export_plan_per_distributor(spark, plan, path).collect()}
    assert found == {"D 1": 9, "D-1": 4, "E1": 1}
    for folder in os.listdir(path):
        if folder.startswith("folder="):
            assert sum(name.endswith(".csv") for name in os.listdir(os.path.join(path, folder))) == 1


def test_single_file_export(spark, tmp_path):
    export_csv(spark.range(100).repartition(5), str(tmp_path / "one"), single_file=True)
    assert sum(name.endswith(".csv") for name in os.listdir(tmp_path / "one")) == 1


def test_closing_stock_needs_the_next_month(spark):
    schema = "distributor_code STRING, product_code STRING, yyyymm INT, demand DOUBLE, arrivals DOUBLE, opening_stock DOUBLE, cover_days DOUBLE"
    plan = spark.createDataFrame([("D1", "P1", m, 1.0, 0.0, s, 0.0) for m, s in ((202511, 5.0), (202512, 6.0), (202601, 7.0), (202603, 9.0))], schema)
    shipments = spark.createDataFrame([], "product_code STRING, sold_to_code BIGINT, ship_yyyymm INT, cases DOUBLE")
    master = spark.createDataFrame([], "sold_to_code BIGINT, distributor_code STRING")
    found = {r.yyyymm: r.closing_stock for r in inventory.operations_model(plan, shipments, master, "1").collect()}
    assert found == {202511: 6.0, 202512: 7.0, 202601: None, 202603: None}


def test_previous_year_is_compared_with_actual_sales(spark):
    monthly = spark.createDataFrame(
        [("D1", 2025, 3, "P1", 10.0), ("D1", 2026, 3, "P1", 16.0)],
        "distributor_code STRING, year INT, period INT, product_code STRING, cases DOUBLE",
    )
    forecast = spark.createDataFrame(
        [], "distributor_code STRING, cycle_year INT, cycle_period INT, version STRING, product_code STRING, "
        "target_yyyymm INT, cases DOUBLE, load_ts TIMESTAMP",
    )
    codes = spark.createDataFrame([("P1", "P1", "d", "B", "C", 0.5)], CODES)
    rows = review.scenario_comparison(monthly, forecast, codes, SETTINGS).collect()
    assert {(r.comparison, r.yyyymm, r.selected, r.compared) for r in rows} == {
        ("previous_cycle", 202603, 8.0, 0.0), ("previous_year", 202603, 8.0, 5.0), ("next_year", 202603, 8.0, 0.0),
    }


def test_report_scan_skips_other_years(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    for job in (sales.sales_report_rollup_job, sales.sales_attainment_job):
        plan = job(spark, small_dir, SETTINGS)._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "cases_mtd" in line]
        assert scans and all("(year,202" in scan.split("PushedFilters")[1] for scan in scans)
