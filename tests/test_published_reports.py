"""Published reports: readers see one whole version at any moment."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from distriflow.sources.published import PublishedReports, rows_by_partition


def version(spark, number, size=100):
    return spark.range(size).select(
        F.when(F.col("id") % 5 > 0, F.concat(F.lit("0"), F.col("id") % 5)).alias("distributor_code"), F.lit(number).alias("version"), "id"
    )


def test_readers_see_whole_versions(spark, tmp_path):
    reports = PublishedReports(spark, str(tmp_path))
    reports.publish("stock_report", version(spark, 1))
    reading = spark.table("stock_report")
    assert reading.columns == ["distributor_code", "version", "id"]
    reports.publish("stock_report", version(spark, 2, 60))
    assert {(row.version, row["count"]) for row in reading.groupBy("version").count().collect()} == {(1, 100)}
    assert {(row.version, row["count"]) for row in spark.table("stock_report").groupBy("version").count().collect()} == {(2, 60)}
    failing = version(spark, 3).withColumn("id", F.when(F.col("id") < 50, F.col("id")).otherwise(F.raise_error(F.lit("stopped")).cast("long")))
    with pytest.raises(Exception, match="stopped"):
        reports.publish("stock_report", failing)
    counts = {row.distributor_code: row.row_count for row in rows_by_partition(spark, ["stock_report"]).collect()}
    assert counts == {None: 12, "01": 12, "02": 12, "03": 12, "04": 12}


def test_stored_tables_are_found_again(spark, tmp_path):
    reports = PublishedReports(spark, str(tmp_path))
    assert reports.restore() == []
    for number in (1, 2):
        reports.publish("sales_report", version(spark, number))
    table = spark.sql("SHOW TABLES LIKE 'sales_report_*'").collect()
    spark.sql("DROP VIEW sales_report")
    for row in table:
        spark.sql(f"DROP TABLE IF EXISTS {row.tableName}")
    assert PublishedReports(spark, str(tmp_path)).restore() == ["sales_report"]
    assert spark.table("sales_report").where("version = 2").count() == 100
    assert spark.table("sales_report").where("distributor_code = '03'").count() == 20
