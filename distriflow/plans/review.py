"""Demand review: how demand changed between planning cycles, run rates and forecast accuracy.

For cycle c the current view holds actuals up to c-1 and the cycle's newest forecast from c on; the
prior view holds cycle c-1's forecast plus, for a few earlier months, the forecast made in that same
month. Both are converted to tons and compared month by month. Every cycle uses one forecast version:
the one whose newest upload is the latest, so versions are never added together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from distriflow.functions.measures import exact_product, round2_exact, sum_nulls_as_zero
from distriflow.functions.periods import from_month_index, month_index, shift_months, yyyymm, yyyymm_range, yyyymm_shift
from distriflow.operators.mapping import alias_factor, product_alias_dimension, product_factor, remap_codes
from distriflow.plans.sales import dominant_categories
from distriflow.session import checkpoint_root, run_folder
from distriflow.settings import DEFAULT_SETTINGS, RunSettings
from distriflow.sources import curate
from distriflow.sources.feeds import Feeds
from distriflow.sources.sinks import read_table, replace_partitions, spread_folders

ROW_KEY = ["distributor_code", "product_code", "yyyymm"]
SERIES = ["distributor_code", "product_code"]


def newest_version_rows(forecast: DataFrame) -> DataFrame:
    """Forecast rows of the version whose newest upload is the latest in each (distributor, cycle).

    Ties go to the greatest version. Adds ``cycle`` as ``yyyymm``.
    """
    cycle_keys = ["distributor_code", "cycle_year", "cycle_period"]
    per_version = forecast.groupBy(*cycle_keys, "version").agg(F.max("load_ts").alias("newest"))
    best = per_version.groupBy(*cycle_keys).agg(F.max(F.struct("newest", "version")).alias("b")).select(
        *cycle_keys, F.col("b.version").alias("version")
    )
    return forecast.join(best, [*cycle_keys, "version"], "left_semi").withColumn(
        "cycle", yyyymm(F.col("cycle_year"), F.col("cycle_period"))
    )


def _in_tons(rows: DataFrame, factors: DataFrame, round_rows: bool) -> DataFrame:
    """Cases times the code's factor; codes without a factor and null cases contribute nothing."""
    joined = rows.join(F.broadcast(factors.withColumnRenamed("code", "product_code")), "product_code")
    tons = F.col("cases") * F.col("tons_per_case")
    if round_rows:
        known = F.col("cases").isNotNull() & F.col("tons_per_case").isNotNull()
        tons = F.when(known, round2_exact(exact_product(F.col("cases"), F.col("tons_per_case"))))
    return joined.withColumn("tons", tons).where(F.col("tons").isNotNull())


def _tons_view(rows: DataFrame, product_codes: DataFrame, current_codes: bool) -> DataFrame:
    if current_codes:
        rows = remap_codes(rows, product_codes)
    tons = _in_tons(rows, alias_factor(product_codes), round_rows=current_codes)
    return tons.groupBy(*ROW_KEY).agg(F.sum("tons").alias("tons"))


def actuals_window_start(settings: RunSettings) -> int:
    """Actuals and year-to-date look-backs start at the earlier of January and four months before the cycle."""
    return min(settings.cycle_year * 100 + 1, yyyymm_shift(settings.cycle_yyyymm, -4))


def current_demand_rows(monthly: DataFrame, forecast: DataFrame, settings: RunSettings) -> DataFrame:
    c = settings.cycle_yyyymm
    actuals = (
        monthly.withColumn("yyyymm", yyyymm(F.col("year"), F.col("period")))
        .where(F.col("yyyymm").between(actuals_window_start(settings), yyyymm_shift(c, -1)))
        .select(*ROW_KEY, "cases")
    )
    planned = (
        newest_version_rows(forecast)
        .where((F.col("cycle") == c) & (F.col("target_yyyymm") >= c))
        .select("distributor_code", "product_code", F.col("target_yyyymm").alias("yyyymm"), "cases")
    )
    return actuals.unionByName(planned)


def prior_demand_rows(forecast: DataFrame, settings: RunSettings, lookback: list[int]) -> DataFrame:
    """Cycle c-1's forecast from c-1 on, plus each look-back cycle's forecast for its own month."""
    previous = yyyymm_shift(settings.cycle_yyyymm, -1)
    versions = newest_version_rows(forecast)
    keep = ((F.col("cycle") == previous) & (F.col("target_yyyymm") >= previous)) | (
        F.col("cycle").isin(lookback) & (F.col("target_yyyymm") == F.col("cycle"))
    )
    return versions.where(keep).select(
        "distributor_code", "product_code", F.col("target_yyyymm").alias("yyyymm"), "cases"
    )


def rolling_lookback(settings: RunSettings) -> list[int]:
    c = settings.cycle_yyyymm
    return yyyymm_range(yyyymm_shift(c, -5), yyyymm_shift(c, -2))


def ytd_lookback(settings: RunSettings) -> list[int]:
    return yyyymm_range(actuals_window_start(settings), yyyymm_shift(settings.cycle_yyyymm, -2))


def current_demand_view(
    monthly: DataFrame, forecast: DataFrame, product_codes: DataFrame, settings: RunSettings = DEFAULT_SETTINGS,
    current_codes: bool = False,
) -> DataFrame:
    """Actuals to date plus the cycle's newest forecast, in tons, per distributor, product and month."""
    return _tons_view(current_demand_rows(monthly, forecast, settings), product_codes, current_codes)


def prior_demand_view(
    forecast: DataFrame, product_codes: DataFrame, settings: RunSettings = DEFAULT_SETTINGS,
    lookback: list[int] | None = None, current_codes: bool = False,
) -> DataFrame:
    """The previous cycle's forecast plus earlier same-month forecasts, in tons."""
    rows = prior_demand_rows(forecast, settings, lookback if lookback is not None else rolling_lookback(settings))
    return _tons_view(rows, product_codes, current_codes)


def demand_delta(current: DataFrame, prior: DataFrame, matched_only: bool = False) -> DataFrame:
    """Current minus prior demand; a missing side counts 0 unless ``matched_only`` keeps months on both sides."""
    joined = current.withColumnRenamed("tons", "current_tons").join(
        prior.withColumnRenamed("tons", "prior_tons"), ROW_KEY, "inner" if matched_only else "full"
    )
    cur = F.coalesce("current_tons", F.lit(0.0))
    pri = F.coalesce("prior_tons", F.lit(0.0))
    return joined.select(*ROW_KEY, cur.alias("current_tons"), pri.alias("prior_tons"), (cur - pri).alias("delta"))


def _two_range_average(
    view: DataFrame, first: tuple[int, int], second: tuple[int, int], first_div: int, second_div: int,
    names: tuple[str, str, str],
) -> DataFrame:
    in_first = F.col("yyyymm").between(*first)
    in_second = F.col("yyyymm").between(*second)
    grouped = view.groupBy(*SERIES).agg(
        F.sum(F.when(in_first, F.col("tons")).otherwise(F.lit(0.0))).alias("a"),
        F.sum(F.when(in_second, F.col("tons")).otherwise(F.lit(0.0))).alias("b"),
        F.bool_or(in_first).alias("has_a"),
        F.bool_or(in_second).alias("has_b"),
    ).where("has_a AND has_b")
    a = F.col("a") / first_div
    b = F.col("b") / second_div
    return grouped.select(*SERIES, a.alias(names[0]), b.alias(names[1]), (a - b).alias(names[2]))


def ytd_vs_ytg(view: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Average month so far this year against the average month still to go; January yields no rows."""
    y, p = settings.cycle_year, settings.cycle_period
    if p == 1:
        return view.limit(0).select(
            *SERIES, *[F.lit(None).cast("double").alias(n) for n in ("ytd_avg", "ytg_avg", "difference")]
        )
    return _two_range_average(
        view, (y * 100 + 1, y * 100 + p - 1), (y * 100 + p, y * 100 + 12), p - 1, 13 - p,
        ("ytd_avg", "ytg_avg", "difference"),
    )


def run_rate_comparison(view: DataFrame, settings: RunSettings = DEFAULT_SETTINGS, months: int = 4) -> DataFrame:
    """Average of the last ``months`` months against the next ones; missing months count 0."""
    c = settings.cycle_yyyymm
    return _two_range_average(
        view, (yyyymm_shift(c, -months), yyyymm_shift(c, -1)), (c, yyyymm_shift(c, months - 1)), months, months,
        ("last4_avg", "next4_avg", "difference"),
    )


def forecast_accuracy(
    monthly: DataFrame, forecast: DataFrame, product_codes: DataFrame, settings: RunSettings = DEFAULT_SETTINGS,
    in_tons: bool = False,
) -> DataFrame:
    """One- and three-month forecast error, accuracy and bias per distributor, current product and month.

    The forecast of month m is the one made in cycle m-1. Three-month measures sum the month and the two
    before it (missing months 0) with a range frame over the month index of each series.
    """
    actual_rows = monthly.select(*SERIES, yyyymm(F.col("year"), F.col("period")).alias("yyyymm"), "cases")
    forecast_rows = (
        newest_version_rows(forecast)
        .where(F.col("target_yyyymm") == shift_months(F.col("cycle"), 1))
        .select(*SERIES, F.col("target_yyyymm").alias("yyyymm"), "cases")
    )

    def measure(rows: DataFrame, name: str) -> DataFrame:
        rows = remap_codes(rows, product_codes)
        if in_tons:
            rows = rows.join(F.broadcast(product_factor(product_codes)), "product_code").withColumn(
                "cases", F.col("cases") * F.col("tons_per_case")
            )
        return rows.groupBy(*ROW_KEY).agg(sum_nulls_as_zero(F.col("cases")).alias(name))

    both = measure(actual_rows, "actual").join(measure(forecast_rows, "forecast"), ROW_KEY, "full")
    three = Window.partitionBy(*SERIES).orderBy(month_index(F.col("yyyymm"))).rangeBetween(-2, 0)
    with_sums = both.select(
        "*",
        F.sum(F.coalesce("actual", F.lit(0.0))).over(three).alias("actual3"),
        F.sum(F.coalesce("forecast", F.lit(0.0))).over(three).alias("forecast3"),
    )
    run_month = settings.as_of.year * 100 + settings.as_of.month
    rows = with_sums.where(
        F.col("yyyymm").between(yyyymm_shift(run_month, -5), run_month)
        & F.col("actual").isNotNull()
        & F.col("forecast").isNotNull()
        & (F.col("actual") + F.col("forecast") > 0)
    )

    def metrics(f: str, a: str, prefix: str) -> list[F.Column]:
        fc, ac = F.col(f), F.col(a)
        zero = ac == 0
        none = F.lit(None).cast("double")
        return [
            (fc - ac).alias(f"{prefix}_delta"),
            F.when(zero, none).otherwise(F.greatest(F.lit(0.0), 1 - F.abs(fc - ac) / ac)).alias(f"{prefix}_accuracy"),
            F.when(zero, none).otherwise((fc - ac) / ac).alias(f"{prefix}_bias"),
        ]

    return rows.select(
        *ROW_KEY, "actual", "forecast", *metrics("forecast", "actual", "p1"), *metrics("forecast3", "actual3", "p3")
    )


def scenario_comparison(
    monthly: DataFrame, forecast: DataFrame, product_codes: DataFrame, settings: RunSettings = DEFAULT_SETTINGS,
    budget: DataFrame | None = None,
) -> DataFrame:
    """Selected demand (current view, tons) against the previous cycle, the previous year, the next year and, if given, the budget.

    ``previous_cycle`` is the prior view; ``previous_year`` and ``next_year`` are demand of the same month a year
    earlier (actual sales before the current view begins) or later. A missing side counts 0; months and products that are only
    in the budget are listed there as well. Each view is built once:
    its rows are filed under the month that they are compared with, and one aggregation sets the sides side by side.
    """
    current = current_demand_view(monthly, forecast, product_codes, settings)
    earlier = monthly.withColumn("yyyymm", yyyymm(F.col("year"), F.col("period"))).where(
        F.col("yyyymm").between(settings.cycle_year * 100 - 99, actuals_window_start(settings) - 1)
    )
    history = _tons_view(earlier.select(*ROW_KEY, "cases"), product_codes, current_codes=False)
    names = ["selected", "previous_cycle", "previous_year", "next_year"] + ["budget"] * (budget is not None)

    def filed(view: DataFrame, months: dict[str, int]) -> DataFrame:
        rows = F.array(*[F.struct(F.lit(n).alias("side"), (F.col("yyyymm") + shift).alias("month")) for n, shift in months.items()])
        return view.select("distributor_code", "product_code", "tons", F.inline(rows))

    views = (
        filed(current, {"selected": 0, "previous_year": 100, "next_year": -100})
        .unionByName(filed(history, {"previous_year": 100}))
        .unionByName(filed(prior_demand_view(forecast, product_codes, settings), {"previous_cycle": 0}))
    )
    if budget is not None:
        views = views.unionByName(filed(_tons_view(budget, product_codes, current_codes=False), {"budget": 0}))
    sides = views.groupBy("distributor_code", "product_code", F.col("month").alias("yyyymm")).agg(
        *[F.sum(F.when(F.col("side") == name, F.col("tons"))).alias(name) for name in names]
    )
    listed = F.col("selected").isNotNull()
    compared = [
        F.when(listed | F.col(n).isNotNull() if n == "budget" else listed, F.struct(F.lit(n).alias("comparison"), F.coalesce(n, F.lit(0.0)).alias("compared")))
        for n in names[1:]
    ]
    selected = F.coalesce("selected", F.lit(0.0))
    return sides.select(*ROW_KEY, selected.alias("selected"), F.inline(F.array_compact(F.array(*compared)))).select(
        "comparison", *ROW_KEY, "selected", "compared", (F.col("selected") - F.col("compared")).alias("difference")
    )


def budget_bridge(
    monthly: DataFrame, forecast: DataFrame, budget: DataFrame, product_codes: DataFrame, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Why demand differs from budget, in tons per distributor and month: volume, mix, new and dropped products.

    Products with demand but no budget are new, those with a budget but no demand are dropped. Of the others, ``volume`` is
    what the difference in cases weighs at the budget's average weight of a case, and ``mix`` is the rest: cases moved to
    heavier or lighter products. The four parts add up to the difference.
    """
    demand = current_demand_rows(monthly, forecast, settings).select(*ROW_KEY, F.col("cases").alias("d"), F.lit(0.0).alias("b"))
    planned = budget.select(*ROW_KEY, F.lit(0.0).alias("d"), F.col("cases").alias("b"))
    products = demand.unionByName(planned).groupBy(*ROW_KEY).agg(sum_nulls_as_zero(F.col("d")).alias("d"), sum_nulls_as_zero(F.col("b")).alias("b"))
    factors = F.broadcast(alias_factor(product_codes).withColumnRenamed("code", "product_code"))
    weighed = products.join(factors, "product_code").withColumn("wd", F.expr("tons_per_case * d")).withColumn("wb", F.expr("tons_per_case * b"))
    both = (F.col("d") != 0) & (F.col("b") != 0)

    def total(value: str, when: F.Column = F.lit(True)) -> F.Column:
        return F.sum(F.when(when, F.col(value)).otherwise(F.lit(0.0)))

    sums = weighed.groupBy("distributor_code", "yyyymm").agg(
        total("wd").alias("demand_tons"), total("wb").alias("budget_tons"),
        total("wd", F.col("b") == 0).alias("new_products"), (-total("wb", F.col("d") == 0)).alias("dropped_products"),
        *[total(c, both).alias(f"same_{c}") for c in ("d", "b", "wd", "wb")],
    )
    volume = F.when(F.col("same_b") == 0, F.lit(0.0)).otherwise(F.expr("try_divide((same_d - same_b) * same_wb, same_b)"))
    parts = sums.withColumn("difference", F.expr("demand_tons - budget_tons")).withColumn("volume", volume).withColumn("mix", F.expr("same_wd - same_wb - volume"))
    tons = ["demand_tons", "budget_tons", "difference", "volume", "mix", "new_products", "dropped_products"]
    return parts.select("distributor_code", "yyyymm", *[F.round(c, 6).alias(c) for c in tons])


def risk_opportunity_summary(risks: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Reported risks and opportunities by country, category, component and class, as they stood in each month.

    A distributor's report holds from its month until the month of its next report, so one who skips a month still counts.
    ``known_yyyymm`` is the month in which the values stood and ``yyyymm`` the month that they concern; values are cases.
    """
    reports = risks.where(F.col("report_yyyymm") <= settings.cycle_yyyymm).select("distributor_code", "report_yyyymm").distinct()
    following = F.lead("report_yyyymm", 1, yyyymm_shift(settings.cycle_yyyymm, 1)).over(Window.partitionBy("distributor_code").orderBy("report_yyyymm"))
    months = F.sequence(month_index(F.col("report_yyyymm")), month_index(F.col("following")) - 1)
    held = reports.withColumn("following", following).select("distributor_code", "report_yyyymm", F.explode(months).alias("month"))
    held = held.withColumn("known_yyyymm", from_month_index(F.col("month")))
    return (
        risks.join(held, ["distributor_code", "report_yyyymm"])
        .groupBy("known_yyyymm", "country", "category", "component", "entry_class", "yyyymm")
        .agg(F.sum(F.coalesce("amount", F.lit(0)).cast("bigint")).alias("value"), F.count_distinct("distributor_code").alias("distributors"))
    )


def target_gap_summary(
    monthly: DataFrame, targets: DataFrame, material: DataFrame, distributor_master: DataFrame,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Sell-out against brand targets per country, category, brand and closed month, split into risks and opportunities.

    A (distributor, brand, month) below target is a risk of the shortfall; above target, an opportunity
    of the excess. Values are summed per (country, category, component = brand, class, month). Targets of an innovation
    segment are met by the sales of its products. Months from the cycle on have no sales yet and are left out.
    """
    closed = (F.col("year") == settings.cycle_year) & (F.col("period") < settings.cycle_period)
    segments = material.where(F.col("market_segment").contains(settings.segment_marker)).select(
        "product_code", F.upper("market_segment").alias("brand")
    ).distinct()
    sold = monthly.where(closed)
    actual = (
        sold.withColumn("brand", F.upper(F.trim("brand")))
        .unionByName(sold.drop("brand").join(F.broadcast(segments), "product_code"))
        .groupBy("distributor_code", "brand", yyyymm(F.col("year"), F.col("period")).alias("yyyymm"))
        .agg(sum_nulls_as_zero(F.col("cases")).alias("actual"))
    )
    target = (
        targets.where(closed)
        .groupBy("distributor_code", "brand", yyyymm(F.col("year"), F.col("period")).alias("yyyymm"))
        .agg(sum_nulls_as_zero(F.col("cases")).alias("target"))
    )
    keys = ["distributor_code", "brand", "yyyymm"]
    gaps = actual.join(target, keys, "full").withColumn(
        "gap", F.coalesce("actual", F.lit(0.0)) - F.coalesce("target", F.lit(0.0))
    )
    categories = F.broadcast(dominant_categories(material, settings).select("brand", "category"))
    home = curate.distributor_home(distributor_master)
    rows = gaps.join(categories, "brand", "left").join(home, "distributor_code", "left")
    kind = F.when(F.col("gap") < 0, F.lit("risk")).otherwise(F.lit("opportunity"))
    return rows.groupBy("country", "category", F.col("brand").alias("component"), kind.alias("class"), "yyyymm").agg(
        F.sum(F.abs("gap")).alias("value")
    )


def distributor_sales_history(monthly: DataFrame, product_codes: DataFrame) -> DataFrame:
    """Monthly sell-out per distributor and current product over the whole history, across channels."""
    rows = remap_codes(
        monthly.select(
            "distributor_code", "product_code", yyyymm(F.col("year"), F.col("period")).alias("yyyymm"), "cases",
            "channel", "subchannel",
        ),
        product_codes,
    )
    return rows.groupBy(*ROW_KEY).agg(
        sum_nulls_as_zero(F.col("cases")).alias("cases"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("channel", "subchannel").alias("channels"),
    )


# Jobs.


class _Inputs:
    def __init__(self, spark: SparkSession, base_dir: str):
        feeds = Feeds(spark, base_dir)
        self.feeds = feeds
        self.monthly = curate.curate_monthly_sellout(feeds["sellout_monthly"])[0]
        self.forecast = curate.curate_forecast(feeds["demand_forecast"])[0]
        self.product_codes = feeds["product_codes"]


def distributor_sales_history_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    i = _Inputs(spark, base_dir)
    return distributor_sales_history(i.monthly, i.product_codes)


def product_alias_dimension_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return product_alias_dimension(Feeds(spark, base_dir)["product_codes"]).select(
        "code", "new_code", "new_description", "tons_per_case"
    )


def current_demand_view_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    i = _Inputs(spark, base_dir)
    return current_demand_view(i.monthly, i.forecast, i.product_codes, settings)


def prior_demand_view_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    i = _Inputs(spark, base_dir)
    return prior_demand_view(i.forecast, i.product_codes, settings)


def demand_delta_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    i = _Inputs(spark, base_dir)
    return demand_delta(
        current_demand_view(i.monthly, i.forecast, i.product_codes, settings),
        prior_demand_view(i.forecast, i.product_codes, settings),
    )


def demand_delta_matched_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    i = _Inputs(spark, base_dir)
    return demand_delta(
        current_demand_view(i.monthly, i.forecast, i.product_codes, settings, current_codes=True),
        prior_demand_view(i.forecast, i.product_codes, settings, rolling_lookback(settings), current_codes=True),
        matched_only=True,
    )


def demand_delta_matched_ytd_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    i = _Inputs(spark, base_dir)
    return demand_delta(
        current_demand_view(i.monthly, i.forecast, i.product_codes, settings, current_codes=True),
        prior_demand_view(i.forecast, i.product_codes, settings, ytd_lookback(settings), current_codes=True),
        matched_only=True,
    )


def ytd_vs_ytg_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    i = _Inputs(spark, base_dir)
    return ytd_vs_ytg(current_demand_view(i.monthly, i.forecast, i.product_codes, settings), settings)


def run_rate_comparison_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    i = _Inputs(spark, base_dir)
    return run_rate_comparison(current_demand_view(i.monthly, i.forecast, i.product_codes, settings), settings)


def forecast_accuracy_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    i = _Inputs(spark, base_dir)
    return forecast_accuracy(i.monthly, i.forecast, i.product_codes, settings)


def forecast_accuracy_tons_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    i = _Inputs(spark, base_dir)
    return forecast_accuracy(i.monthly, i.forecast, i.product_codes, settings, in_tons=True)


def scenario_comparison_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    i = _Inputs(spark, base_dir)
    return scenario_comparison(i.monthly, i.forecast, i.product_codes, settings, curate.curate_budget(i.feeds["demand_budget"]))


def target_gap_summary_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    i = _Inputs(spark, base_dir)
    targets = curate.curate_sales_targets(i.feeds["sales_targets"])[0]
    material = curate.curate_material_master(i.feeds["material_master"])
    return target_gap_summary(i.monthly, targets, material, i.feeds["distributor_master"], settings)


def risk_opportunity_summary_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return risk_opportunity_summary(curate.curate_risks(Feeds(spark, base_dir)["risk_entries"]), settings)


def budget_bridge_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    i = _Inputs(spark, base_dir)
    return budget_bridge(i.monthly, i.forecast, curate.curate_budget(i.feeds["demand_budget"]), i.product_codes, settings)


DELTA_SCHEMA = (
    "product_code STRING, current_tons DOUBLE, prior_tons DOUBLE, delta DOUBLE, distributor_code STRING, yyyymm INT, "
    "report_period INT"
)


def demand_review_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Write the delta table and both summaries for the report period; a rerun replaces the period's rows."""
    i = _Inputs(spark, base_dir)
    root = run_folder(spark, "demand_review", settings.output_dir)
    period = F.lit(settings.cycle_yyyymm).alias("report_period")
    checkpoint_root(spark)
    # Stored, as all three tables are made from it.
    current = current_demand_view(i.monthly, i.forecast, i.product_codes, settings).checkpoint(eager=True)
    delta = demand_delta(current, prior_demand_view(i.forecast, i.product_codes, settings))
    # The period's folder is replaced as a whole, so that nothing of an earlier run stays. A folder in it has a row per product.
    (
        spread_folders(delta, ["distributor_code", "yyyymm"]).write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy("distributor_code", "yyyymm").parquet(os.path.join(root, "demand_delta", f"report_period={settings.cycle_yyyymm}"))
    )
    replace_partitions(ytd_vs_ytg(current, settings).select("*", period), os.path.join(root, "ytd_vs_ytg"), ["report_period"])
    replace_partitions(
        run_rate_comparison(current, settings).select("*", period), os.path.join(root, "run_rate"), ["report_period"]
    )
    written = read_table(spark, os.path.join(root, "demand_delta"), DELTA_SCHEMA)
    return written.where(F.col("report_period") == settings.cycle_yyyymm).select(
        "report_period", *ROW_KEY, "current_tons", "prior_tons", "delta"
    )
