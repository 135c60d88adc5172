"""The month-end outlook learns from what was known on its day, and does better than repeating the month before."""

import os

import pytest
from pyspark.sql import functions as F

from distriflow.plans import sales
from distriflow.plans.outlook import GROUP, month_end_outlook_job


@pytest.fixture(scope="module")
def outlook(spark, small_dir):
    return month_end_outlook_job(spark, small_dir).toPandas()


def keyed(frame, *measures):
    return {tuple(str(v) for v in row[: len(GROUP) + 1]): row[len(GROUP) + 1 :] for row in frame[["yyyymm", *GROUP, *measures]].itertuples(index=False, name=None)}


def test_error_is_below_that_of_the_month_before(spark, small_dir, outlook):
    tests = outlook[outlook.kind == "test"]
    assert set(tests.yyyymm) == {202603, 202604, 202605, 202606} and set(outlook[outlook.kind == "outlook"].yyyymm) == {202607}
    assert outlook.expected.notna().all() and outlook[outlook.kind == "outlook"].actual.isna().all()
    final = keyed(sales.month_to_date_sales_job(spark, small_dir).toPandas(), "sales_volume")
    assert all(final.get(key, (0.0,)) == actual for key, actual in keyed(tests, "actual").items())
    before = [final.get((str(int(key[0]) - 1), *key[1:]), (0.0,))[0] for key in keyed(tests, "actual")]
    assert (tests.expected - tests.actual).abs().sum() < sum(abs(b - a) for b, a in zip(before, tests.actual))


def test_later_snapshots_change_no_earlier_outlook(spark, small_dir, outlook, tmp_path):
    for table in ("material_master", "distributor_master", "sales_targets"):
        os.symlink(os.path.join(small_dir, f"{table}.parquet"), tmp_path / f"{table}.parquet")
    daily = spark.read.parquet(os.path.join(small_dir, "sellout_daily.parquet"))
    later = F.col("load_day") > F.lit("2026-05-15").cast("date")
    daily.withColumn("cases_mtd", F.when(later, F.col("cases_mtd") * 50 + 1000).otherwise(F.col("cases_mtd"))).write.parquet(str(tmp_path / "sellout_daily.parquet"))
    changed = month_end_outlook_job(spark, str(tmp_path)).toPandas()
    measures = ("sales_to_date", "expected")
    assert keyed(changed[changed.yyyymm <= 202605], *measures) == keyed(outlook[outlook.yyyymm <= 202605], *measures)
    assert keyed(changed[changed.yyyymm > 202605], *measures) != keyed(outlook[outlook.yyyymm > 202605], *measures)
