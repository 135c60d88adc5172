"""Expected month-end sales of the running month, from what was sold so far and how earlier months ended.

Everything is learned from the daily snapshots that had been taken by the day of the outlook, so the outlook of a past
month can be repeated and measured against the sales that followed.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from distriflow.functions.measures import exact_product, round2, round2_exact
from distriflow.functions.periods import add_months_to_date, yyyymm, yyyymm_shift
from distriflow.plans.sales import GRAIN, LABEL_GRAIN, SalesReport, brand_targets
from distriflow.session import checkpoint_root
from distriflow.settings import DEFAULT_SETTINGS, RunSettings

GROUP = [c for c in GRAIN if c != "yyyymm"]
#: Takes the place of an outlook month for sales as they are known from all snapshots.
ALL_KNOWN = 999912


def outlook_days(settings: RunSettings, months: int) -> dict[int, date]:
    """The run date and the same day of each of the ``months`` before, by month."""
    run_month = settings.as_of.year * 100 + settings.as_of.month
    return {yyyymm_shift(run_month, -k): add_months_to_date(settings.as_of, -k) for k in range(months, -1, -1)}


def known_sales(daily: DataFrame, labels: DataFrame, geography: DataFrame, days: Mapping[int, date]) -> DataFrame:
    """Sales of every group and month as they were known on each of ``days``, and from all snapshots.

    ``known_in`` is the month of the day. One pass over the snapshots finds the newest one up to each day.
    """
    by_day = daily.where("load_day IS NOT NULL").groupBy(
        "distributor_code", "sku", yyyymm(F.col("year"), F.col("period")).alias("yyyymm"), "load_day"
    ).agg(F.sum(F.coalesce("cases_mtd", F.lit(0.0)).cast("decimal(24,8)")).cast("double").alias("cases"))
    newest = {ALL_KNOWN: F.max_by("cases", "load_day")} | {
        month: F.max_by("cases", F.when(F.col("load_day") <= F.lit(day), F.col("load_day"))) for month, day in days.items()
    }
    known = by_day.groupBy("distributor_code", "sku", "yyyymm").agg(*[pick.alias(f"known_{m}") for m, pick in newest.items()])
    values = [F.when(F.col(f"known_{m}").isNotNull(), F.struct(F.lit(m).alias("known_in"), F.col(f"known_{m}").alias("cases"))) for m in newest]
    rows = known.select("distributor_code", "sku", "yyyymm", F.inline(F.array_compact(F.array(*values))))
    volume = round2_exact(F.sum(exact_product(F.col("cases"), F.col("tons_per_case"))))
    # Summed before the join by distributor, which sends all rows of a large one to a single task.
    sums = rows.join(F.broadcast(labels.where("NOT is_overlay")), "sku").groupBy("known_in", *LABEL_GRAIN).agg(volume.alias("volume"))
    return sums.join(geography, "distributor_code").select("known_in", *GRAIN, "volume")


def _same_group(left: str, right: str) -> Column:
    """Groups are matched with nulls as equal, since a category may be missing."""
    match = F.lit(True)
    for column in GROUP:
        match = match & F.col(f"{left}.{column}").eqNullSafe(F.col(f"{right}.{column}"))
    return match


def _exact_sum(value: Column) -> Column:
    """A sum that doesn't depend on the order of the rows, so that a repeated run gives the same outlook."""
    return F.sum(value.cast("decimal(24,4)")).cast("double")


def month_estimates(known: DataFrame) -> DataFrame:
    """Two estimates of each month's final sales, made on its outlook day from what was known then.

    ``typical`` is the median of the group's earlier months, null for a new group. ``paced`` carries the sales to date on at the
    pace of all groups in earlier months.
    """
    to_date = known.where("yyyymm = known_in").drop("known_in").withColumnRenamed("volume", "sales_to_date")
    earlier = known.where(f"yyyymm < known_in AND known_in < {ALL_KNOWN}")
    typical = earlier.groupBy("known_in", *GROUP).agg(F.median("volume").alias("typical"))
    final = earlier.groupBy("known_in", "yyyymm").agg(_exact_sum(F.col("volume")).alias("final"))
    halfway = to_date.groupBy("yyyymm").agg(_exact_sum(F.col("sales_to_date")).alias("halfway"))
    pace = final.join(halfway, "yyyymm").groupBy("known_in").agg(
        F.try_divide(_exact_sum(F.col("final")), _exact_sum(F.col("halfway"))).alias("pace")
    )
    return (
        to_date.alias("d")
        .join(typical.alias("t"), (F.col("d.yyyymm") == F.col("t.known_in")) & _same_group("d", "t"), "left")
        .join(F.broadcast(pace).alias("p"), F.col("d.yyyymm") == F.col("p.known_in"), "left")
        .select("d.*", "t.typical", (F.col("sales_to_date") * F.coalesce("p.pace", F.lit(1.0))).alias("paced"))
    )


def expected_sales(known: DataFrame) -> DataFrame:
    """Sales to date and expected final sales of every group and outlook month.

    The two estimates of :func:`month_estimates` are averaged. Each counts by the inverse square of the error it made in the
    months before, as known on the outlook day. No month is expected to end below its sales to date.
    """
    estimates = month_estimates(known)
    tried = estimates.where("typical IS NOT NULL").alias("e").join(
        known.where(f"yyyymm < known_in AND known_in < {ALL_KNOWN}").alias("k"),
        (F.col("e.yyyymm") == F.col("k.yyyymm")) & _same_group("e", "k"),
    )
    errors = tried.groupBy(F.col("k.known_in").alias("yyyymm")).agg(
        *[_exact_sum(F.abs(F.col(e) - F.col("k.volume"))).alias(f"{e}_error") for e in ("typical", "paced")]
    )
    typical, paced = F.pow("typical_error", F.lit(2)), F.pow("paced_error", F.lit(2))
    weight = F.coalesce(F.try_divide(typical, typical + paced), F.lit(0.0))
    mixed = F.coalesce(F.col("typical") + weight * (F.col("paced") - F.col("typical")), "paced")
    return estimates.join(F.broadcast(errors), "yyyymm", "left").select(
        *GRAIN, "sales_to_date", round2(F.greatest(mixed, "sales_to_date")).alias("expected")
    )


def month_end_outlook(known: DataFrame, targets: DataFrame, run_month: int, test_months: int = 4) -> DataFrame:
    """Expected sales beside the target for the run month, and the same for earlier months with what was sold in the end."""
    is_test = F.col("e.yyyymm") < run_month
    sold = known.where(F.col("known_in") == ALL_KNOWN)
    return (
        expected_sales(known).where(F.col("yyyymm") >= yyyymm_shift(run_month, -test_months)).alias("e")
        .join(targets.alias("t"), (F.col("e.yyyymm") == F.col("t.yyyymm")) & _same_group("e", "t"), "left")
        .join(sold.alias("s"), (F.col("e.yyyymm") == F.col("s.yyyymm")) & _same_group("e", "s"), "left")
        .select(
            F.when(is_test, "test").otherwise("outlook").alias("kind"), *[f"e.{c}" for c in ["yyyymm", *GROUP]], "sales_to_date", "expected",
            "target", F.when(is_test, F.coalesce("s.volume", F.lit(0.0))).alias("actual"),
        )
    )


def month_end_outlook_job(
    spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS, test_months: int = 4, history_months: int = 6
) -> DataFrame:
    """The outlook of the run month and tests of the months before, each learned from ``history_months`` or more."""
    days = outlook_days(settings, test_months + history_months)
    report = SalesReport(spark, base_dir, settings, since=min(days))
    checkpoint_root(spark)
    # Read by every step, and small beside the snapshots: one row per group, month and outlook day.
    known = known_sales(report.daily, report.labels, report.geography, days).checkpoint(eager=True)
    targets = brand_targets(report.targets, report.material, report.geography, settings).select(*GRAIN, "target")
    return month_end_outlook(known, targets, max(days), test_months)
