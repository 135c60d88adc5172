"""Inventory plan: project stock per distributor, product and month and suggest replenishment orders.

The plan for a cycle month chains these steps:

1. ``latest_forecast``: each distributor's newest forecast upload of the cycle.
2. ``demand_timeline``: actuals before the cycle and that forecast from it on, on current product codes.
3. ``stock_ledger``: uploaded opening stock and confirmed arrivals attached to each demand row.
4. ``stock_adjustment``: last month's unexplained stock movement, stored for later cycles.
5. ``current_month_arrivals`` and ``fill_horizon``: what arrives this month and how far firm orders reach.
6. ``project_stock``: the month-by-month recurrence. Each month's stock depends on the previous month's
   suggested order, which depends on that month's stock, so it cannot be a running sum. Each series
   (distributor, product) is gathered into an array ordered by month - bounded by the plan horizon -
   and folded with the SQL ``aggregate`` function; series are independent and spread over tasks.
7. ``stock_cover`` and ``inventory_plan``: days of cover and the published plan.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from distriflow.functions.codes import safe_name
from distriflow.functions.measures import sum_nulls_as_zero
from distriflow.functions.periods import add_months_to_date, shift_months, yyyymm, yyyymm_range, yyyymm_shift
from distriflow.operators.latest import newest_upload_rows
from distriflow.operators.mapping import known_codes, product_dimension, remap_codes
from distriflow.plans import supply
from distriflow.session import checkpoint_root, run_folder
from distriflow.settings import DEFAULT_SETTINGS, RunSettings
from distriflow.sources import curate
from distriflow.sources.feeds import Feeds
from distriflow.sources.sinks import export_csv, read_if_exists, read_table, replace_partitions, spread_folders

SERIES = ["distributor_code", "product_code"]
ROW_KEY = ["distributor_code", "product_code", "yyyymm"]


def latest_forecast(forecast: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each distributor's newest upload of the cycle (over all its files and versions), summed per product and month."""
    cycle_rows = forecast.where(
        (F.col("cycle_year") == settings.cycle_year) & (F.col("cycle_period") == settings.cycle_period)
    )
    newest = newest_upload_rows(cycle_rows, ["distributor_code"])
    return newest.groupBy("distributor_code", "version", "product_code", "target_yyyymm").agg(
        sum_nulls_as_zero(F.col("cases")).alias("cases")
    )


def demand_timeline(
    monthly: DataFrame, forecast: DataFrame, product_codes: DataFrame, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Demand per distributor, current product and month: actuals before the cycle, the newest forecast from it on.

    Only distributors with a forecast in the cycle are planned. Codes without a current code, or whose
    mapping carries no brand, are left out (they are reported by ``unmapped_codes``).
    """
    cycle = settings.cycle_yyyymm
    newest = latest_forecast(forecast, settings)
    scope = newest.select("distributor_code").distinct()
    actuals = (
        monthly.where(F.col("year") >= settings.cycle_year - 1)
        .withColumn("yyyymm", yyyymm(F.col("year"), F.col("period")))
        .where(F.col("yyyymm") < cycle)
        .join(scope, "distributor_code", "left_semi")
        .select("distributor_code", "product_code", "yyyymm", "cases", F.lit("actual").alias("source"))
    )
    planned = newest.where(F.col("target_yyyymm") >= cycle).select(
        "distributor_code", "product_code", F.col("target_yyyymm").alias("yyyymm"), "cases",
        F.lit("forecast").alias("source"),
    )
    rows = remap_codes(actuals.unionByName(planned), product_codes, require_brand=True)
    return rows.groupBy("distributor_code", "product_code", "yyyymm", "source").agg(
        sum_nulls_as_zero(F.col("cases")).alias("demand")
    ).select("distributor_code", "product_code", "yyyymm", "source", "demand")


def stock_ledger(
    timeline: DataFrame,
    stock: DataFrame,
    product_codes: DataFrame,
    arrivals: DataFrame,
    stored_adjustments: DataFrame | None = None,
) -> DataFrame:
    """Each demand row with uploaded opening stock, confirmed arrivals and any stored adjustment.

    Stock and arrivals without a demand row are not reported. Missing stock stays null; a stock
    count whose cases are all null counts 0.
    """
    counted = remap_codes(
        stock.select("distributor_code", yyyymm(F.col("year"), F.col("period")).alias("yyyymm"), "product_code", "cases"),
        product_codes,
    ).groupBy(*ROW_KEY).agg(sum_nulls_as_zero(F.col("cases")).alias("opening_stock"))
    arrived = arrivals.select(
        "distributor_code", "product_code", F.col("arrival_yyyymm").alias("yyyymm"), F.col("cases").alias("arrivals")
    )
    ledger = timeline.join(counted, ROW_KEY, "left").join(arrived, ROW_KEY, "left")
    if stored_adjustments is None:
        ledger = ledger.withColumn("adjustment", F.lit(None).cast("double"))
    else:
        ledger = ledger.join(stored_adjustments.select(*ROW_KEY, "adjustment"), ROW_KEY, "left")
    return ledger.select(*ROW_KEY, "demand", "opening_stock", "arrivals", "adjustment")


def stock_adjustment(ledger: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Last month's stock movement not explained by sales and arrivals, per series with both months.

    ``adjustment = stock[cycle] - (stock[last] + arrivals[last] - demand[last])``; null if any term is.
    """
    cycle = settings.cycle_yyyymm
    last = yyyymm_shift(cycle, -1)
    is_last = F.col("yyyymm") == last
    is_cycle = F.col("yyyymm") == cycle
    both = (
        ledger.where(F.col("yyyymm").isin(last, cycle))
        .groupBy(*SERIES)
        .agg(
            F.bool_or(is_last).alias("has_last"),
            F.bool_or(is_cycle).alias("has_cycle"),
            F.max(F.when(is_cycle, F.col("opening_stock"))).alias("stock_now"),
            F.max(F.when(is_last, F.col("opening_stock"))).alias("stock_last"),
            F.max(F.when(is_last, F.col("arrivals"))).alias("arrivals_last"),
            F.max(F.when(is_last, F.col("demand"))).alias("demand_last"),
        )
        .where("has_last AND has_cycle")
    )
    return both.select(
        *SERIES,
        F.lit(last).alias("yyyymm"),
        (F.col("stock_now") - (F.col("stock_last") + F.col("arrivals_last") - F.col("demand_last"))).alias("adjustment"),
    )


def current_month_arrivals(
    timeline: DataFrame, overdue: DataFrame, consolidated: DataFrame, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Arrivals of the cycle month: overdue shipments plus firm arrivals, replacing confirmed values."""
    cycle = settings.cycle_yyyymm
    rows = timeline.where(F.col("yyyymm") == cycle).select(*SERIES)
    firm = consolidated.where(F.col("arrival_yyyymm") == cycle).select(*SERIES, F.col("cases").alias("firm"))
    joined = rows.join(overdue, SERIES, "left").join(firm, SERIES, "left")
    return joined.select(
        *SERIES, (F.coalesce("overdue_cases", F.lit(0.0)) + F.coalesce("firm", F.lit(0.0))).alias("arrivals")
    )


def fill_horizon(timeline: DataFrame, firm: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Firm-order horizon of each plan row: its product's, else the latest among the distributor's planned products, else 0."""
    rows = timeline.where(F.col("yyyymm") >= settings.cycle_yyyymm).select(*ROW_KEY)
    with_own = rows.join(firm, SERIES, "left")
    per_distributor = (
        with_own.groupBy("distributor_code").agg(F.max("firm_horizon_yyyymm").alias("distributor_horizon"))
    )
    return with_own.join(per_distributor, "distributor_code", "left").select(
        *ROW_KEY,
        F.coalesce("firm_horizon_yyyymm", "distributor_horizon", F.lit(0)).cast("int").alias("horizon"),
    )


def series_cover_days(rows: DataFrame, product_codes: DataFrame, cover_targets: DataFrame) -> DataFrame:
    """Target cover days for each row's distributor and product category (may be null)."""
    categories = F.broadcast(product_dimension(product_codes).select("product_code", "category"))
    return rows.join(categories, "product_code", "left").join(
        cover_targets, ["distributor_code", "category"], "left"
    ).drop("category")


_PROJECTION_TYPE = (
    "array<struct<yyyymm:int,demand:double,opening_stock:double,arrivals:double,is_suggested:boolean>>"
)


def _projection_fold(window_days: int) -> str:
    """SQL fold over one series ``s`` (sorted by month) given its horizon ``h`` and cover days ``days``."""
    row = "get(s, i)"
    prev = "get(acc, i - 1)"
    next1 = "coalesce(get(s, i + 1).demand, 0D)"
    next2 = "coalesce(get(s, i + 2).demand, 0D)"
    stock = (
        f"CASE WHEN i = 0 THEN coalesce({row}.stock, 0D) "
        f"WHEN {prev}.arrivals IS NULL THEN CAST(NULL AS DOUBLE) "
        f"ELSE {prev}.opening_stock + greatest({prev}.arrivals, 0D) - {prev}.demand END"
    )
    need = f"(({next1} + {next2}) / {window_days}D * days - (({stock}) - {row}.demand))"
    first_arrivals = f"coalesce({row}.first_arrivals, 0D)"
    arrivals = (
        f"CASE WHEN i = 0 THEN {first_arrivals} "
        f"WHEN i <= size(s) - 3 THEN (CASE WHEN {row}.yyyymm > h THEN {need} ELSE coalesce({row}.firm, 0D) END) "
        f"ELSE coalesce({row}.firm, {need}) END"
    )
    suggested = (
        f"CASE WHEN i = 0 THEN false "
        f"WHEN i <= size(s) - 3 THEN {row}.yyyymm > h "
        f"ELSE {row}.firm IS NULL END"
    )
    step = (
        f"named_struct('yyyymm', {row}.yyyymm, 'demand', {row}.demand, 'opening_stock', {stock}, "
        f"'arrivals', {arrivals}, 'is_suggested', {suggested})"
    )
    return (
        f"aggregate(sequence(0, size(s) - 1), CAST(array() AS {_PROJECTION_TYPE}), "
        f"(acc, i) -> concat(acc, array({step})))"
    )


def project_stock(
    timeline: DataFrame,
    ledger: DataFrame,
    month_arrivals: DataFrame,
    consolidated: DataFrame,
    horizon: DataFrame,
    product_codes: DataFrame,
    cover_targets: DataFrame,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Stock rolled forward from the cycle month, with suggested orders beyond the firm horizon.

    Row 0 starts from the counted stock and the cycle month's arrivals, or the month's confirmed arrivals if the series
    starts later; missing values count 0. Later rows:
    ``stock[t] = stock[t-1] + max(arrivals[t-1], 0) - demand[t-1]`` (null once arrivals are null) and
    ``need[t] = (demand[t+1] + demand[t+2]) / window * days - (stock[t] - demand[t])``. Up to the third
    row from the end, a month past the horizon gets ``need`` as a suggestion and otherwise its firm
    arrivals; the last two rows take firm arrivals when there are any, else ``need``.
    """
    cycle = settings.cycle_yyyymm
    future = ledger.where(F.col("yyyymm") >= cycle).select(
        *ROW_KEY, "demand", F.col("opening_stock").alias("stock"), F.col("arrivals").alias("confirmed")
    )
    firm = consolidated.select(*SERIES, F.col("arrival_yyyymm").alias("yyyymm"), F.col("cases").alias("firm"))
    current = month_arrivals.select(*SERIES, F.lit(cycle).alias("yyyymm"), F.col("arrivals").alias("current_arrivals"))
    rows = future.join(firm, ROW_KEY, "left").join(current, ROW_KEY, "left").join(horizon, ROW_KEY, "left")
    rows = series_cover_days(rows, product_codes, cover_targets)
    first = F.when(F.col("yyyymm") == cycle, F.col("current_arrivals")).otherwise(F.col("confirmed"))
    month = F.struct("yyyymm", "demand", "firm", "stock", first.alias("first_arrivals"))
    series = rows.groupBy(*SERIES).agg(
        F.sort_array(F.collect_list(month)).alias("s"),
        F.max("horizon").alias("h"),
        F.max("cover_days").alias("days"),
    )
    folded = series.select(*SERIES, F.expr(_projection_fold(settings.cover_window_days)).alias("p"))
    return folded.select(*SERIES, F.inline("p")).select(
        *ROW_KEY, "demand", "opening_stock", "arrivals", "is_suggested"
    )


def stock_cover(plan: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Days of cover: ``stock[t] / (demand[t] + demand[t+1]) * window``, next row's demand 0 past the end.

    A zero divisor gives 0 for non-zero stock and null for zero or missing stock.
    """
    following = F.lead("demand").over(Window.partitionBy(*SERIES).orderBy("yyyymm"))
    divisor = F.col("demand") + F.coalesce(following, F.lit(0.0))
    stock = F.col("opening_stock")
    cover = F.when(divisor == 0, F.when(stock != 0, F.lit(0.0))).otherwise(
        stock / divisor * settings.cover_window_days
    )
    return plan.withColumn("cover_days", cover)


PLAN_COLUMNS = [
    "cycle_yyyymm", "distributor_code", "country", "country_region", "product_code", "brand", "category",
    "yyyymm", "demand", "opening_stock", "arrivals", "adjustment", "is_suggested", "cover_days", "tons_per_case",
]


class InventoryPlanner:
    """All stages of one cycle's plan over the feeds of ``base_dir``, built lazily as DataFrames.

    With ``materialize`` the stages read by several branches (the cycle's forecasts, demand timeline, arrival feed,
    ledger, plan rows) are checkpointed to the session's checkpoint folder when first used, so each is computed
    once and later stages start from a short lineage.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS, materialize: bool = False,
        loaded_until: date | None = None,
    ):
        """``loaded_until`` plans on what was known at the end of that day."""
        self.spark = spark
        self.settings = settings
        self.feeds = Feeds(spark, base_dir, loaded_until)
        self.materialize = materialize
        if materialize:
            checkpoint_root(spark)

    def _shared(self, df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True) if self.materialize else df

    @cached_property
    def product_codes(self) -> DataFrame:
        return self.feeds["product_codes"]

    @cached_property
    def monthly(self) -> DataFrame:
        return curate.curate_monthly_sellout(self.feeds["sellout_monthly"])[0]

    @cached_property
    def forecast(self) -> DataFrame:
        """Forecasts of the cycle, shared because choosing each distributor's newest upload reads them several times."""
        rows = curate.curate_forecast(self.feeds["demand_forecast"])[0]
        s = self.settings
        return self._shared(rows.where((F.col("cycle_year") == s.cycle_year) & (F.col("cycle_period") == s.cycle_period)))

    @cached_property
    def stock(self) -> DataFrame:
        return curate.curate_stock_counts(self.feeds["stock_counts"])[0]

    @cached_property
    def cover_targets(self) -> DataFrame:
        return curate.curate_cover_targets(self.feeds["distributor_master"])

    @cached_property
    def latest_forecast(self) -> DataFrame:
        return latest_forecast(self.forecast, self.settings)

    @cached_property
    def timeline(self) -> DataFrame:
        return self._shared(demand_timeline(self.monthly, self.forecast, self.product_codes, self.settings))

    @cached_property
    def confirmed_arrivals(self) -> DataFrame:
        return supply.confirmed_arrivals(
            self.feeds["shipment_confirmations"], self.feeds["distributor_master"], self.product_codes, self.settings
        )

    @cached_property
    def overdue(self) -> DataFrame:
        return supply.overdue_shipments(
            self.feeds["shipment_confirmations"], self.feeds["distributor_master"], self.product_codes, self.settings
        )

    @cached_property
    def feed(self) -> DataFrame:
        f = self.feeds
        return self._shared(
            supply.arrival_feed(
                f["order_lines"], f["order_headers"], f["invoice_lines"], f["distributor_master"],
                f["material_master"], f["shipment_confirmations"], self.settings,
            )
        )

    @cached_property
    def consolidated(self) -> DataFrame:
        return supply.consolidate_arrivals(self.feed, self.product_codes)

    @cached_property
    def firm_horizon(self) -> DataFrame:
        return supply.firm_order_horizon(self.feed, self.product_codes)

    @cached_property
    def ledger(self) -> DataFrame:
        stored = None
        if self.settings.output_dir:  # adjustments that earlier cycles stored
            stored = read_if_exists(self.spark, adjustments_folder(self.spark, self.settings), ADJUSTMENT_SCHEMA)
        return self._shared(stock_ledger(self.timeline, self.stock, self.product_codes, self.confirmed_arrivals, stored))

    @cached_property
    def adjustments(self) -> DataFrame:
        return stock_adjustment(self.ledger, self.settings)

    @cached_property
    def month_arrivals(self) -> DataFrame:
        return current_month_arrivals(self.timeline, self.overdue, self.consolidated, self.settings)

    @cached_property
    def horizon(self) -> DataFrame:
        return fill_horizon(self.timeline, self.firm_horizon, self.settings)

    @cached_property
    def projection(self) -> DataFrame:
        return project_stock(
            self.timeline, self.ledger, self.month_arrivals, self.consolidated, self.horizon,
            self.product_codes, self.cover_targets, self.settings,
        )

    @cached_property
    def plan_rows(self) -> DataFrame:
        """History from the ledger and the projection from the cycle on, with cover days.

        Last month's adjustment is this cycle's own; earlier months show what their cycles stored.
        """
        cycle = self.settings.cycle_yyyymm
        last_month = F.col("yyyymm") == yyyymm_shift(cycle, -1)
        history = (
            self.ledger.where(F.col("yyyymm") < cycle)
            .withColumnRenamed("adjustment", "stored")
            .join(self.adjustments, ROW_KEY, "left")
            .select(
                *ROW_KEY, "demand", "opening_stock", "arrivals",
                F.when(last_month, F.col("adjustment")).otherwise(F.col("stored")).alias("adjustment"),
                F.lit(False).alias("is_suggested"),
            )
        )
        projected = self.projection.select(
            *ROW_KEY, "demand", "opening_stock", "arrivals", F.lit(0.0).alias("adjustment"), "is_suggested"
        )
        return self._shared(stock_cover(history.unionByName(projected), self.settings))

    @cached_property
    def plan(self) -> DataFrame:
        attributes = F.broadcast(product_dimension(self.product_codes).drop("description"))
        home = curate.distributor_home(self.feeds["distributor_master"])
        return (
            self.plan_rows.join(attributes, "product_code", "left")
            .join(home, "distributor_code", "left")
            .withColumn("cycle_yyyymm", F.lit(self.settings.cycle_yyyymm))
            .select(*PLAN_COLUMNS)
        )


# Plan derivatives.


def densify_months(plan: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per horizon month for every series with a row in the horizon; real rows stay as they are.

    The horizon months are a short literal list exploded per series, so no join multiplies series.
    """
    months = yyyymm_range(settings.cycle_yyyymm, yyyymm_shift(settings.cycle_yyyymm, settings.horizon_months - 1))
    in_horizon = plan.where(F.col("yyyymm").between(months[0], months[-1]))
    grid = in_horizon.select(*SERIES).distinct().select(
        *SERIES, F.explode(F.array(*[F.lit(m) for m in months])).alias("yyyymm")
    )
    real = in_horizon.select(
        *ROW_KEY, "demand", "opening_stock", "arrivals", "adjustment", "cover_days", F.lit(False).alias("padded")
    )
    dense = grid.join(real, ROW_KEY, "left")
    padded = F.col("padded").isNull()
    zero = F.lit(0.0)
    return dense.select(
        *ROW_KEY,
        F.when(padded, zero).otherwise(F.col("demand")).alias("demand"),
        F.when(padded, zero).otherwise(F.col("opening_stock")).alias("opening_stock"),
        F.when(padded, zero).otherwise(F.col("arrivals")).alias("arrivals"),
        F.when(padded, zero).otherwise(F.col("adjustment")).alias("adjustment"),
        "cover_days",
        F.coalesce("padded", F.lit(True)).alias("padded"),
    )


PIVOT_MEASURES = ["cover_days", "opening_stock", "demand", "arrivals", "adjustment"]


def plan_month_pivot(dense: DataFrame) -> DataFrame:
    """One row per series and measure with the horizon months side by side, in month order."""
    months = F.struct("yyyymm", *PIVOT_MEASURES)
    series = dense.groupBy(*SERIES).agg(F.sort_array(F.collect_list(months)).alias("m"))
    per_measure = F.array(
        *[
            F.struct(F.lit(name).alias("measure"), F.expr(f"transform(m, x -> x.{name})").alias("monthly_values"))
            for name in PIVOT_MEASURES
        ]
    )
    return series.select(*SERIES, F.inline(per_measure))


def plan_in_weight(plan: DataFrame) -> DataFrame:
    """Stock, demand and arrivals in tons where the product has a non-zero factor; otherwise in cases."""
    factor = F.col("tons_per_case")
    in_tons = factor.isNotNull() & (factor != 0)
    return plan.select(
        *ROW_KEY,
        in_tons.alias("in_tons"),
        *[F.when(in_tons, F.col(c) * factor).otherwise(F.col(c)).alias(c) for c in ("demand", "opening_stock", "arrivals")],
    )


_FLOORED_TYPE = "array<struct<yyyymm:int,demand:double,opening_stock:double,arrivals:double>>"


def project_stock_floored(
    dense: DataFrame,
    plan: DataFrame,
    product_codes: DataFrame,
    cover_targets: DataFrame,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """A second projection over the dense horizon in which stock and suggestions cannot go negative.

    The cycle month keeps its stock and arrivals. Later months: ``stock[t] = max(0, stock[t-1] +
    arrivals[t-1] - demand[t-1])``; a suggested month orders ``max(0, (demand[t] + demand[t+1]) / window
    * days - (stock[t] - demand[t+2]))``, other months keep the plan's arrivals. Every month gets
    ``adjustment = stock[t] + arrivals[t] - demand[t] - stock[t+1]`` and cover against this and next
    month's demand (0 on a zero divisor). Values past the horizon count 0.
    """
    w = settings.cover_window_days
    flags = plan.select(*ROW_KEY, "is_suggested")
    rows = dense.drop("cover_days").join(flags, ROW_KEY, "left")
    rows = rows.withColumn("is_suggested", F.coalesce("is_suggested", F.lit(False)))
    rows = series_cover_days(rows, product_codes, cover_targets)
    month = F.struct("yyyymm", "demand", "opening_stock", "arrivals", "is_suggested")
    series = rows.groupBy(*SERIES).agg(
        F.sort_array(F.collect_list(month)).alias("s"), F.coalesce(F.max("cover_days"), F.lit(0.0)).alias("days")
    )
    row = "get(s, i)"
    prev = "get(acc, i - 1)"
    floored = "if({0} < 0D, 0D, {0})"  # greatest() would turn a missing value into 0
    stock = f"CASE WHEN i = 0 THEN {row}.opening_stock ELSE {floored.format(f'{prev}.opening_stock + {prev}.arrivals - {prev}.demand')} END"
    d1 = "coalesce(get(s, i + 1).demand, 0D)"
    d2 = "coalesce(get(s, i + 2).demand, 0D)"
    suggestion = floored.format(f"({row}.demand + {d1}) / {w}D * days - (({stock}) - {d2})")
    arrivals = f"CASE WHEN i > 0 AND {row}.is_suggested THEN {suggestion} ELSE {row}.arrivals END"
    step = f"named_struct('yyyymm', {row}.yyyymm, 'demand', {row}.demand, 'opening_stock', {stock}, 'arrivals', {arrivals})"
    fold = f"aggregate(sequence(0, size(s) - 1), CAST(array() AS {_FLOORED_TYPE}), (acc, i) -> concat(acc, array({step})))"
    finish = (
        "transform(p, (x, i) -> named_struct('yyyymm', x.yyyymm, 'demand', x.demand, 'opening_stock', x.opening_stock, "
        "'arrivals', x.arrivals, "
        "'adjustment', x.opening_stock + x.arrivals - x.demand - coalesce(get(p, i + 1).opening_stock, 0D), "
        f"'cover_days', CASE WHEN x.demand + coalesce(get(p, i + 1).demand, 0D) = 0 THEN 0D "
        f"ELSE x.opening_stock / (x.demand + coalesce(get(p, i + 1).demand, 0D)) * {w}D END))"
    )
    folded = series.select(*SERIES, F.expr(fold).alias("p")).select(*SERIES, F.expr(finish).alias("q"))
    return folded.select(*SERIES, F.inline("q"))


def demand_risk(plan: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Demand not covered by opening stock, for the run month, the five before it and later months."""
    first = yyyymm_shift(settings.as_of.year * 100 + settings.as_of.month, -5)
    demand = F.col("demand")
    stock = F.col("opening_stock")
    risk = F.when(demand.isNull() | stock.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(0.0), demand - F.greatest(stock, F.lit(0.0)))
    )
    return plan.where(F.col("yyyymm") >= first).select(*ROW_KEY, "demand", "opening_stock", "cover_days", risk.alias("risk"))


def operations_model(plan: DataFrame, shipments: DataFrame, distributor_master: DataFrame, version: str) -> DataFrame:
    """Demand, factory shipments, arrivals, closing stock and stock days per plan row of a version.

    Shipments are mapped from sold-to to distributor; closing stock is the next month's opening stock, null if the plan lacks that month.
    """
    customers = distributor_master.select(
        F.col("sold_to_code"), F.upper(F.trim("distributor_code")).alias("distributor_code")
    )
    shipped = (
        shipments.join(customers, "sold_to_code")
        .groupBy("distributor_code", "product_code", F.col("ship_yyyymm").alias("yyyymm"))
        .agg(F.sum("cases").alias("factory_shipments"))
    )
    series = Window.partitionBy(*SERIES).orderBy("yyyymm")
    follows = F.lead("yyyymm").over(series) == shift_months(F.col("yyyymm"), 1)
    closing = F.when(follows, F.lead("opening_stock").over(series))
    return (
        plan.join(shipped, ROW_KEY, "left")
        .select(
            F.lit(version).alias("version"),
            *ROW_KEY,
            "demand",
            F.coalesce("factory_shipments", F.lit(0.0)).alias("factory_shipments"),
            "arrivals",
            closing.alias("closing_stock"),
            F.col("cover_days").alias("stock_days"),
        )
    )


def validate_inputs(
    daily: DataFrame,
    monthly: DataFrame,
    forecast: DataFrame,
    stock: DataFrame,
    material_master: DataFrame,
    product_codes: DataFrame,
    distributor_master: DataFrame,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rule-violation counts of the planning inputs, one row per (table, rule), always present.

    Each count is a single aggregate pass; the master tables have a fixed size and are broadcast.
    Missing cover days are counted as all (distributor, category) pairs minus the covered ones, so
    no pairing of distributors with categories is materialised.
    """
    skus = F.broadcast(material_master.select(F.trim("sku").alias("_sku")).distinct())
    codes = F.broadcast(known_codes(product_codes).withColumnRenamed("code", "_code"))

    def count_rows(df: DataFrame, table: str, rule: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"
        )

    null_daily = daily.agg(F.count_if(F.col("cases_mtd").isNull()).alias("violations")).select(
        F.lit("sellout_daily").alias("table_name"), F.lit("null_cases").alias("rule"), "violations"
    )
    unknown_sku = count_rows(
        daily.join(skus, F.trim("sku") == F.col("_sku"), "left_anti"), "sellout_daily", "unknown_sku"
    )
    unknown_product = count_rows(
        monthly.join(codes, F.trim("product_code") == F.col("_code"), "left_anti"), "sellout_monthly", "unknown_product"
    )
    null_stock = stock.agg(F.count_if(F.col("cases").isNull()).alias("violations")).select(
        F.lit("stock_counts").alias("table_name"), F.lit("null_cases").alias("rule"), "violations"
    )
    in_cycle = (F.col("cycle_year") == settings.cycle_year) & (F.trim("cycle_period") == str(settings.cycle_period))
    empty_cycle = forecast.agg(
        F.when(F.count_if(in_cycle) == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("violations")
    ).select(F.lit("demand_forecast").alias("table_name"), F.lit("empty_cycle").alias("rule"), "violations")
    categories = material_master.where(F.col("category").isNotNull()).select("category").distinct()
    distributors = distributor_master.select(F.upper(F.trim("distributor_code")).alias("d")).distinct()
    covered = (
        curate.curate_cover_targets(distributor_master)
        .where(F.col("cover_days").isNotNull())
        .join(F.broadcast(categories), "category", "left_semi")
        .agg(F.count(F.lit(1)).alias("covered"))
    )
    pairs = distributors.agg(F.count(F.lit(1)).alias("n_dist")).crossJoin(
        categories.agg(F.count(F.lit(1)).alias("n_cat"))
    ).crossJoin(covered)
    missing_cover = pairs.select(
        F.lit("distributor_master").alias("table_name"),
        F.lit("missing_cover_days").alias("rule"),
        (F.col("n_dist") * F.col("n_cat") - F.col("covered")).cast("bigint").alias("violations"),
    )
    parts = [null_daily, unknown_sku, unknown_product, null_stock, empty_cycle, missing_cover]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.select("table_name", "rule", F.col("violations").cast("bigint").alias("violations"))


# Jobs.


def _planner(spark: SparkSession, base_dir: str, settings: RunSettings, materialize: bool = True) -> InventoryPlanner:
    return InventoryPlanner(spark, base_dir, settings, materialize)


def latest_forecast_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return _planner(spark, base_dir, settings).latest_forecast


def demand_timeline_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return _planner(spark, base_dir, settings).timeline


def stock_ledger_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return _planner(spark, base_dir, settings).ledger


def current_month_arrivals_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return _planner(spark, base_dir, settings).month_arrivals


def fill_horizon_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return _planner(spark, base_dir, settings).horizon


def project_stock_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return _planner(spark, base_dir, settings).projection


def stock_cover_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return _planner(spark, base_dir, settings).plan_rows.select(*ROW_KEY, "cover_days")


ADJUSTMENT_SCHEMA = "distributor_code STRING, product_code STRING, yyyymm INT, adjustment DOUBLE, year INT, period INT"


def adjustments_folder(spark: SparkSession, settings: RunSettings) -> str:
    """The table of adjustments that all jobs of an output folder share."""
    return os.path.join(run_folder(spark, "stock_adjustment", settings.output_dir), "adjustments")


def write_adjustments(adjustments: DataFrame, path: str, whole_months: bool = False) -> None:
    """Store adjustments for later cycles, replacing the (year, period, distributor) partitions written.

    With ``whole_months`` the table has one partition for all distributors of a month, which is replaced as a whole.
    """
    keyed = adjustments.withColumn("year", (F.col("yyyymm") / 100).cast("int")).withColumn(
        "period", F.pmod(F.col("yyyymm"), F.lit(100)).cast("int")
    )
    if whole_months:
        replace_partitions(keyed, path, ["year", "period"])
    else:
        replace_partitions(keyed, path, ["year", "period", "distributor_code"], small_folders=True)


def stock_adjustment_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Store last month's adjustments for later cycles and read them back."""
    planner = _planner(spark, base_dir, settings)
    path = adjustments_folder(spark, settings)
    write_adjustments(planner.adjustments, path)
    stored = read_table(spark, path, ADJUSTMENT_SCHEMA).where(F.col("yyyymm") == yyyymm_shift(settings.cycle_yyyymm, -1))
    return stored.select("distributor_code", "product_code", "yyyymm", "adjustment")


SNAPSHOT_SCHEMA = (
    "product_code STRING, yyyymm INT, demand DOUBLE, opening_stock DOUBLE, arrivals DOUBLE, adjustment DOUBLE, "
    "is_suggested BOOLEAN, cover_days DOUBLE, load_ts TIMESTAMP, cycle_year INT, cycle_period INT, "
    "distributor_code STRING, version STRING"
)
SNAPSHOT_COLUMNS = [
    "cycle_year", "cycle_period", "version", "distributor_code", "product_code", "yyyymm", "demand",
    "opening_stock", "arrivals", "adjustment", "is_suggested", "cover_days",
]


def publish_plan_snapshot(
    plan: DataFrame, path: str, settings: RunSettings = DEFAULT_SETTINGS, whole_cycles: bool = False
) -> None:
    """Store the plan under (cycle year, cycle period, distributor, version), replacing only those partitions.

    The partition year is the cycle's, not each row's, so history rows never overwrite another year. With ``whole_cycles``
    the table has one partition for all distributors of a cycle and version, which is replaced as a whole.
    """
    snapshot = plan.select(
        "product_code", "yyyymm", "demand", "opening_stock", "arrivals", "adjustment", "is_suggested", "cover_days",
        F.current_timestamp().alias("load_ts"),
        F.lit(settings.cycle_year).alias("cycle_year"),
        F.lit(settings.cycle_period).alias("cycle_period"),
        "distributor_code",
        F.lit(settings.version).alias("version"),
    )
    if whole_cycles:
        replace_partitions(snapshot, path, ["cycle_year", "cycle_period", "version"])
    else:
        replace_partitions(snapshot, path, ["cycle_year", "cycle_period", "distributor_code", "version"], small_folders=True)


def previous_plan_snapshot(snapshots: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """All rows of the version loaded last in the cycle before ``settings.cycle`` (ties: greatest version)."""
    previous = yyyymm_shift(settings.cycle_yyyymm, -1)
    rows = snapshots.where(
        (F.col("cycle_year") == previous // 100) & (F.col("cycle_period") == previous % 100)
    )
    newest = rows.agg(F.max(F.struct("load_ts", "version")).alias("n")).select(F.col("n.version").alias("version"))
    return rows.join(newest, "version", "left_semi")


def export_plan_per_distributor(spark: SparkSession, plan: DataFrame, path: str) -> DataFrame:
    """Write the plan as CSV, one folder with one file per distributor, and report the rows read back for each.

    Distributors whose names give the same folder share its file. A distributor's plan is at most its products times
    the plan months, which one task can write.
    """
    filed = spread_folders(plan.withColumn("folder", safe_name(F.col("distributor_code"))), ["folder"])
    export_csv(filed, path, partition_by=["folder"])
    schema = ", ".join(f"{c} {t}" for c, t in plan.dtypes) + ", folder STRING"
    written = spark.read.schema(schema).option("header", True).csv(path)
    counts = written.groupBy("distributor_code", "folder").agg(F.count(F.lit(1)).alias("row_count"))
    names = plan.select("distributor_code", safe_name(F.col("distributor_code")).alias("folder")).distinct()
    return names.join(counts, ["distributor_code", "folder"], "left").select(
        "distributor_code", "folder", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


def _plan_table(spark: SparkSession, planner: InventoryPlanner, root: str) -> DataFrame:
    """The plan written once and read back, so its sinks do not recompute it."""
    path = os.path.join(root, "plan")
    planner.plan.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*PLAN_COLUMNS)


def inventory_plan_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Validate inputs, store new adjustments, build the plan, publish its snapshot and export it per distributor."""
    planner = _planner(spark, base_dir, settings)
    root = run_folder(spark, "inventory_plan", settings.output_dir)
    f = planner.feeds
    checks = validate_inputs(
        f["sellout_daily"], f["sellout_monthly"], f["demand_forecast"], f["stock_counts"], f["material_master"],
        planner.product_codes, f["distributor_master"], settings,
    )
    checks.write.mode("overwrite").parquet(os.path.join(root, "input_checks"))
    if spark.read.parquet(os.path.join(root, "input_checks")).where(
        "rule = 'empty_cycle' AND violations > 0"
    ).limit(1).count():
        raise ValueError(f"no forecast was uploaded for cycle {settings.cycle_yyyymm}")
    write_adjustments(planner.adjustments, adjustments_folder(spark, settings))
    plan = _plan_table(spark, planner, root)
    publish_plan_snapshot(plan, os.path.join(root, "plan_snapshot"), settings)
    export_plan_per_distributor(spark, plan, os.path.join(root, "export"))
    return plan


def plan_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The plan alone, without its sinks."""
    return _planner(spark, base_dir, settings).plan


def publish_plan_snapshot_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    planner = _planner(spark, base_dir, settings)
    root = run_folder(spark, "publish_plan_snapshot", settings.output_dir)
    plan = _plan_table(spark, planner, root)
    path = os.path.join(root, "plan_snapshot")
    publish_plan_snapshot(plan, path, settings)
    return read_table(spark, path, SNAPSHOT_SCHEMA).select(*SNAPSHOT_COLUMNS)


def previous_plan_snapshot_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Publish the previous cycle's plan in two versions, then read back the version loaded last."""
    root = run_folder(spark, "previous_plan_snapshot", settings.output_dir)
    path = os.path.join(root, "plan_snapshot")
    earlier = replace(
        settings, as_of=add_months_to_date(settings.as_of, -1), cycle=yyyymm_shift(settings.cycle_yyyymm, -1)
    )
    plan = _plan_table(spark, _planner(spark, base_dir, earlier), root)
    for version in ("1", "2"):
        publish_plan_snapshot(plan, path, replace(earlier, version=version))
    snapshots = read_table(spark, path, SNAPSHOT_SCHEMA)
    return previous_plan_snapshot(snapshots, settings).select(*SNAPSHOT_COLUMNS)


REPLAY_COLUMNS = [
    "cycle_yyyymm", "cycle_label", *ROW_KEY, "demand", "opening_stock", "arrivals", "adjustment", "is_suggested", "cover_days",
]


def replay_planning_cycles_job(
    spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS, cycles: Sequence[int] | None = None
) -> DataFrame:
    """Plan every cycle of the run year up to the present one, in order, each on what was known in the middle of its month.

    A cycle stores its adjustment of the month before, which later cycles carry, and its plan in the snapshot table. Both
    replace what an earlier run of the same cycle stored and leave other cycles alone. A cycle is planned for all
    distributors at once, so they share its folders. Returns the plans of ``cycles``.
    """
    root = run_folder(spark, "replay_planning_cycles", settings.output_dir)
    snapshots = os.path.join(root, "plan_snapshot")
    cycles = list(cycles or yyyymm_range(settings.cycle_year * 100 + 1, settings.cycle_yyyymm))
    for cycle in cycles:
        middle = date(cycle // 100, cycle % 100, 15)
        own = replace(settings, as_of=middle, cycle=cycle, output_dir=root)
        planner = InventoryPlanner(spark, base_dir, own, materialize=True, loaded_until=middle)
        write_adjustments(planner.adjustments, adjustments_folder(spark, own), whole_months=True)
        publish_plan_snapshot(planner.plan_rows, snapshots, own, whole_cycles=True)
    period = F.col("cycle_period")
    return (
        read_table(spark, snapshots, SNAPSHOT_SCHEMA)
        .withColumn("cycle_yyyymm", yyyymm(F.col("cycle_year"), period))
        .where(F.col("cycle_yyyymm").isin(cycles) & (F.col("version") == settings.version))
        .withColumn("cycle_label", F.concat(period.cast("string"), F.lit("+"), (12 - period).cast("string")))
        .select(*REPLAY_COLUMNS)
    )


def densify_months_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return densify_months(_planner(spark, base_dir, settings).plan_rows, settings)


def plan_month_pivot_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return plan_month_pivot(densify_months_job(spark, base_dir, settings))


def plan_in_weight_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return plan_in_weight(_planner(spark, base_dir, settings).plan)


def project_stock_floored_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    planner = _planner(spark, base_dir, settings)
    dense = densify_months(planner.plan_rows, settings)
    return project_stock_floored(dense, planner.plan_rows, planner.product_codes, planner.cover_targets, settings)


def export_plan_per_distributor_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    planner = _planner(spark, base_dir, settings)
    root = run_folder(spark, "export_plan_per_distributor", settings.output_dir)
    plan = _plan_table(spark, planner, root)
    return export_plan_per_distributor(spark, plan, os.path.join(root, "export"))


def demand_risk_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return demand_risk(_planner(spark, base_dir, settings).plan, settings)


def operations_model_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    planner = _planner(spark, base_dir, settings)
    shipments = supply.factory_shipments(supply.feed_rows_job(spark, base_dir, settings))
    shipments = remap_codes(shipments, planner.product_codes)
    return operations_model(planner.plan, shipments, planner.feeds["distributor_master"], settings.version)


def validate_inputs_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    f = Feeds(spark, base_dir)
    return validate_inputs(
        f["sellout_daily"], f["sellout_monthly"], f["demand_forecast"], f["stock_counts"], f["material_master"],
        f["product_codes"], f["distributor_master"], settings,
    )

