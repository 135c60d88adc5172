"""Publishes the plan, the demand delta and the sales progress as tables for readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from distriflow.plans import inventory, review, sales
from distriflow.session import checkpoint_root, run_folder
from distriflow.settings import DEFAULT_SETTINGS, RunSettings
from distriflow.sources.published import PublishedReports, rows_by_partition

REPORTS = {"plan": inventory.plan_job, "delta": review.demand_delta_job, "sales": sales.quarter_year_progress_job}


def publish_report_tables_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Publish all reports, publish them again as an update does, and count what readers find under their names."""
    checkpoint_root(spark)
    published = PublishedReports(spark, run_folder(spark, "publish_report_tables", settings.output_dir))
    reports = {name: job(spark, base_dir, settings).checkpoint(eager=True) for name, job in REPORTS.items()}
    for _ in range(2):
        for name, rows in reports.items():
            published.publish(name, rows)
    return rows_by_partition(spark, list(REPORTS))
