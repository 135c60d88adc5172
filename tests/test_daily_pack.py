"""The daily report in reading order, on made-up rows, and how often it reads the sales."""

from __future__ import annotations

from distriflow.plans import sales

COLUMNS = (
    "country_region STRING, country STRING, category STRING, brand STRING, target DOUBLE, sales_volume DOUBLE, "
    "prior_month_volume DOUBLE, prior_mtd_volume DOUBLE, required_run_rate DOUBLE, balance_to_go DOUBLE, time_gone DOUBLE"
)


def test_rows_stand_before_their_children(spark):
    places = [
        ("SOUTH", "Chad", "TEA", "OLD  brand"), ("EAST", "Mali", None, "B"), ("EAST", "Mali", "TEA", "B"), ("EAST", "Mali", "TEA", "A"),
        (None, "Niger", "TEA", "B"), ("NORTH", "Togo", "OIL", None), ("NORTH", "Benin", "OIL", "B"), ("NORTH", "Benin", "OIL", "B"),
    ]
    rows = spark.createDataFrame([(*place, 8.0, 5.0, 0.0, 0.0, 0.0, 3.0, 0.5) for place in places], COLUMNS)
    overlay = spark.createDataFrame([("EAST", "Mali", "TEA", "INNOVATION 2026", 0.0, 5.0, 0.0, 0.0, 0.0, 0.0, 0.5)], COLUMNS)
    report = sales.daily_report_pack(rows, overlay, ["SOUTH", "NORTH"]).orderBy("position").collect()
    assert [row.position for row in report] == list(range(1, len(report) + 1))
    labels = {}
    for row in report:
        labels.setdefault(row.section, []).append(row.label)
    assert list(labels) == ["regions", "categories", "detail", "innovation"]
    assert labels["regions"] == ["TOTAL", "SOUTH", "NORTH", "EAST", None]
    assert labels["categories"] == ["OIL", "TEA", None]
    assert labels["detail"] == [
        "SOUTH", "Chad", "TEA", "Old Brand", "NORTH", "Benin", "OIL", "B", "Togo", "OIL", None,
        "EAST", "Mali", "TEA", "A", "B", None, "B", None, "Niger", "TEA", "B",
    ]
    assert labels["innovation"] == ["Innovation 2026"]
    assert (report[0].attainment, report[0].target, report[0].balance_to_go, report[-1].attainment) == ("62.50%", 64.0, 24.0, "0.00%")


def test_report_reads_the_sales_twice(spark, small_dir):
    for job in (sales.sales_report_rollup_job, sales.quarter_year_progress_job):
        plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        scans = [line for line in plan.splitlines() if "Relation [" in line and "cases_mtd" in line]
        assert len(scans) <= 2


def test_report_is_one_ordered_file(spark, small_dir, tmp_path):
    from dataclasses import replace

    from distriflow.settings import DEFAULT_SETTINGS

    rows = sales.daily_report_pack_job(spark, small_dir, replace(DEFAULT_SETTINGS, output_dir=str(tmp_path)))
    files = list((tmp_path / "daily_report_pack" / "report").glob("*.csv"))
    lines = files[0].read_text().splitlines()
    assert len(files) == 1 and lines[0].startswith("position,section,label") and len(lines) == rows.count() + 1
    assert [int(line.split(",")[0]) for line in lines[1:]] == list(range(1, len(lines)))
