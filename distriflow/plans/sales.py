"""Daily sales report: month, quarter and year to date against target, with subtotals.

Sales come from month-to-date snapshots restated on every load day: a month's sales are the newest
snapshot of each distributor and SKU. SKUs convert to volume with the material master's tons per case.
SKUs of innovation segments are reported a second time under the segment name (the overlay); this is
done by giving each SKU one or two labels and aggregating once, instead of scanning the sales twice.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import timedelta
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from distriflow.functions.codes import distributor_key, format_percent, title_case
from distriflow.functions.measures import (
    clamp_non_negative,
    exact_product,
    round2,
    round2_exact,
    safe_ratio,
    sum_or_zero,
)
from distriflow.functions.periods import (
    add_months_to_date,
    quarter_label,
    quarter_of,
    shift_months,
    yyyymm,
    yyyymm_shift,
)
from distriflow.operators.latest import rows_at_group_max
from distriflow.operators.mapping import known_codes
from distriflow.operators.ordering import tree_order
from distriflow.session import checkpoint_root, run_folder
from distriflow.settings import DEFAULT_SETTINGS, RunSettings
from distriflow.sources import curate
from distriflow.sources.feeds import Feeds, upload_feed
from distriflow.sources.sinks import export_csv

GRAIN = ["distributor_code", "yyyymm", "brand", "category", "country", "country_region"]
#: What volumes and targets are summed by before the distributor's places are attached.
LABEL_GRAIN = ["distributor_code", "yyyymm", "brand", "category", "is_overlay"]
SERIES = ["distributor_code", "brand", "category", "country", "country_region", "is_overlay"]
#: Rows whose sums by day one task holds in memory, a few hundred MB.
DAILY_ROWS_PER_TASK = 2_000_000


def sku_labels(material: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per (SKU, report label): its brand, plus its upper-cased segment for innovation segments.

    ``material`` is the curated master (one row per SKU); it has a fixed size and is broadcast.
    """
    brand = material.select(
        "sku", "brand", "category", "tons_per_case", F.lit(False).alias("is_overlay")
    )
    segment = material.where(F.col("market_segment").contains(settings.segment_marker)).select(
        "sku", F.upper("market_segment").alias("brand"), "category", "tons_per_case", F.lit(True).alias("is_overlay")
    )
    return brand.unionByName(segment)


def _volume(rows: DataFrame, labels: DataFrame, geography: DataFrame, quantity: str, measure: str) -> DataFrame:
    """Sum ``quantity * tons_per_case`` per grain and label kind; unknown SKUs and distributors drop."""
    labelled = rows.select("distributor_code", "sku", "yyyymm", quantity).join(F.broadcast(labels), "sku")
    volume = exact_product(F.col(quantity), F.col("tons_per_case"))
    sums = labelled.groupBy(*LABEL_GRAIN).agg(round2_exact(F.sum(volume)).alias(measure))
    return _with_geography(sums, geography, measure)


def _with_geography(sums: DataFrame, geography: DataFrame, *measures: str) -> DataFrame:
    """Sums per ``LABEL_GRAIN`` for each place of their distributor (``geography`` lists a place once).

    Joined after the sums, because a join by distributor sends all rows of a large one to a single task.
    """
    return sums.join(geography, "distributor_code").select(*GRAIN, "is_overlay", *measures)


def newest_snapshots(daily: DataFrame) -> DataFrame:
    """All rows of the newest load day per (distributor, SKU, month); ties on that day all stay."""
    return rows_at_group_max(daily, ["distributor_code", "sku", "year", "period"], "load_day").withColumn(
        "yyyymm", yyyymm(F.col("year"), F.col("period"))
    )


def month_to_date(daily: DataFrame, labels: DataFrame, geography: DataFrame) -> DataFrame:
    """Month-to-date volume of every month from its newest snapshot, per grain and label kind."""
    return _volume(newest_snapshots(daily), labels, geography, "cases_mtd", "sales_volume")


def prior_month_to_date_rows(daily: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Last month's newest snapshot on or before the same day a month ago, per distributor and SKU,
    labelled with the run month."""
    run_month = settings.as_of.year * 100 + settings.as_of.month
    last_month = yyyymm_shift(run_month, -1)
    cutoff = add_months_to_date(settings.as_of, -1)
    rows = daily.where(
        (F.col("year") == last_month // 100) & (F.col("period") == last_month % 100) & (F.col("load_day") <= F.lit(cutoff))
    )
    return rows_at_group_max(rows, ["distributor_code", "sku"], "load_day").withColumn("yyyymm", F.lit(run_month))


def prior_month_to_date(
    daily: DataFrame, labels: DataFrame, geography: DataFrame, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Last month's sales up to the same day of the month, reported under the run month."""
    return _volume(prior_month_to_date_rows(daily, settings), labels, geography, "cases_mtd", "prior_mtd_volume")


def prior_month_to_date_peak(
    raw_daily: DataFrame, labels: DataFrame, geography: DataFrame, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Variant of :func:`prior_month_to_date` over every archived upload: the largest quantity by the cutoff."""
    run_month = settings.as_of.year * 100 + settings.as_of.month
    last_month = yyyymm_shift(run_month, -1)
    cutoff = add_months_to_date(settings.as_of, -1)
    rows = (
        raw_daily.withColumn("distributor_code", distributor_key("distributor_code"))
        .withColumn("sku", F.trim("sku"))
        .withColumn("period", F.trim("period").try_cast("int"))
        .where(
            (F.col("year") == last_month // 100)
            & (F.col("period") == last_month % 100)
            & (F.col("load_day") <= F.lit(cutoff))
        )
    )
    peak = rows.groupBy("distributor_code", "sku", "channel", "subchannel").agg(
        F.max("cases_mtd").alias("cases_mtd")
    ).withColumn("yyyymm", F.lit(run_month))
    return _volume(peak, labels, geography, "cases_mtd", "prior_mtd_peak_volume")


def prior_month(
    daily: DataFrame, labels: DataFrame, geography: DataFrame, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each closed month's final sales reported under the following month (December carries into January)."""
    run_month = settings.as_of.year * 100 + settings.as_of.month
    closed = newest_snapshots(daily).where(F.col("yyyymm") < run_month)
    moved = closed.withColumn("yyyymm", shift_months(F.col("yyyymm"), 1))
    return _volume(moved, labels, geography, "cases_mtd", "prior_month_volume")


def dominant_categories(material: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Category of each brand and innovation segment: the one with most distinct SKUs, ties to the smallest.

    A segment name is matched by the SKUs of that segment rather than by a brand of the same name.
    """
    marker = settings.segment_marker.upper()
    with_category = material.where(F.col("category").isNotNull())
    by_brand = with_category.select(F.col("brand").alias("label"), "category", "sku", F.lit(1).alias("rank"))
    by_segment = with_category.where(F.upper("market_segment").contains(marker)).select(
        F.upper("market_segment").alias("label"), "category", "sku", F.lit(0).alias("rank")
    )
    counts = (
        by_brand.unionByName(by_segment)
        .groupBy("label", "rank", "category")
        .agg(F.count_distinct("sku").alias("skus"))
    )
    best = counts.groupBy("label").agg(
        F.min(F.struct("rank", (-F.col("skus")).alias("neg_skus"), "category")).alias("b")
    )
    segments = by_segment.select("label").distinct().withColumn("is_segment", F.lit(True))
    return best.select(F.col("label").alias("brand"), F.col("b.category").alias("category")).join(
        segments.withColumnRenamed("label", "brand"), "brand", "left"
    ).select("brand", "category", F.coalesce("is_segment", F.lit(False)).alias("is_overlay"))


def brand_targets(targets: DataFrame, material: DataFrame, geography: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Targets per grain, filed under the dominant category of the brand (or segment); unknown brands drop."""
    categories = F.broadcast(dominant_categories(material, settings))
    rows = targets.withColumn("yyyymm", yyyymm(F.col("year"), F.col("period"))).join(categories, "brand")
    return _with_geography(rows.groupBy(*LABEL_GRAIN).agg(sum_or_zero(F.col("cases")).alias("target")), geography, "target")


def days_of_month(yyyymm_col: F.Column, settings: RunSettings) -> tuple[F.Column, F.Column, F.Column]:
    """Days in the month, days gone and days remaining as of the run date (today is in neither)."""
    first = F.make_date((yyyymm_col / 100).cast("int"), F.pmod(yyyymm_col, F.lit(100)), F.lit(1))
    in_month = F.dayofmonth(F.last_day(first))
    run_month = settings.as_of.year * 100 + settings.as_of.month
    day = settings.as_of.day
    gone = F.when(yyyymm_col < run_month, in_month).when(yyyymm_col > run_month, F.lit(0)).otherwise(F.lit(day - 1))
    left = F.when(yyyymm_col < run_month, F.lit(0)).when(yyyymm_col > run_month, in_month).otherwise(in_month - day)
    return in_month.cast("int"), gone.cast("int"), left.cast("int")


ATTAINMENT_COLUMNS = [
    *GRAIN, "is_overlay", "target", "sales_volume", "prior_mtd_volume", "prior_month_volume", "days_in_month",
    "days_gone", "days_remaining", "time_gone", "attainment", "balance_to_go", "required_run_rate",
]


class SalesReport:
    """All measures of the daily report over the feeds of ``base_dir`` as lazy DataFrames."""

    def __init__(
        self, spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS, since: int | None = None
    ):
        """``since`` is the first sales month to read (``yyyymm``); by default all months are read."""
        self.spark = spark
        self.settings = settings
        self.feeds = Feeds(spark, base_dir)
        self.raw_daily = self.feeds["sellout_daily"]
        if since:
            self.raw_daily = self.raw_daily.where(F.col("year").between(since // 100, settings.as_of.year))
        self.daily = curate.curate_daily_sellout(self.raw_daily)[0]
        if since:
            self.daily = self.daily.where((F.col("year") > since // 100) | (F.col("period") >= since % 100))
        self.material = curate.curate_material_master(self.feeds["material_master"])
        self.labels = sku_labels(self.material, settings)
        self.geography = curate.distributor_geography(self.feeds["distributor_master"])
        self.targets = curate.curate_sales_targets(self.feeds["sales_targets"])[0]

    @cached_property
    def daily_rows(self) -> int:
        return self.raw_daily.count()

    def _dealt_by_month(self, rows: DataFrame) -> DataFrame:
        """``rows`` with each SKU's month in one task. Tasks grow in number with the daily sales, not in memory.

        Adaptive execution merges tasks by the size of their rows in files, down to one for each core. Where those would hold
        too many rows, the number of tasks is fixed.
        """
        tasks = -(-self.daily_rows // DAILY_ROWS_PER_TASK)
        least = min(self.spark.sparkContext.defaultParallelism, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        return rows.repartition(*([tasks] if tasks > least else []), "distributor_code", "sku", "yyyymm")

    def measures(self, with_targets: bool = True) -> DataFrame:
        """Sales, prior-month-to-date, prior-month and target per grain and label kind, missing as 0.

        One pass finds the newest snapshot of each SKU and month, and the newest up to the same day a month ago. A snapshot
        counts as its own month's sales and, for closed months, as the following month's prior-month sales. Targets are
        stacked under the volumes and summed with them.
        """
        s = self.settings
        run_month = s.as_of.year * 100 + s.as_of.month
        none = F.lit(None).cast("double")
        month = yyyymm(F.col("year"), F.col("period"))
        daily = self.daily.where("load_day IS NOT NULL").select("distributor_code", "sku", month.alias("yyyymm"), "load_day", "cases_mtd")
        by_day = self._dealt_by_month(daily).groupBy("distributor_code", "sku", "yyyymm", "load_day").agg(
            F.sum(F.coalesce("cases_mtd", F.lit(0.0)).cast("decimal(24,8)")).cast("double").alias("cases")
        )
        same_day = (F.col("yyyymm") == yyyymm_shift(run_month, -1)) & (F.col("load_day") <= F.lit(add_months_to_date(s.as_of, -1)))
        # A day has one row here, so there are no ties; unlike the maximum of a struct, max_by needs no sort of all rows.
        newest = by_day.groupBy("distributor_code", "sku", "yyyymm").agg(
            F.max_by("cases", "load_day").alias("cases"), F.max_by("cases", F.when(same_day, F.col("load_day"))).alias("to_date")
        )

        def counted(when: F.Column, ym: F.Column, **measure: F.Column) -> F.Column:
            names = ("sales", "prior_mtd", "prior_month")
            return F.when(when, F.struct(ym.alias("yyyymm"), *[measure.get(n, none).alias(n) for n in names]))

        cases = F.col("cases")
        uses = F.array(
            counted(F.lit(True), F.col("yyyymm"), sales=cases),
            counted(F.col("yyyymm") < run_month, shift_months(F.col("yyyymm"), 1), prior_month=cases),
            counted(F.col("to_date").isNotNull(), F.lit(run_month), prior_mtd=F.col("to_date")),
        )
        rows = newest.select("distributor_code", "sku", F.inline(F.array_compact(uses)))
        names = ["sales_volume", "prior_mtd_volume", "prior_month_volume"]
        sums = rows.join(F.broadcast(self.labels), "sku").groupBy(*LABEL_GRAIN).agg(
            *[
                round2_exact(F.sum(exact_product(F.col(q), F.col("tons_per_case")))).alias(n)
                for q, n in zip(("sales", "prior_mtd", "prior_month"), names, strict=True)
            ]
        )
        volumes = _with_geography(sums, self.geography, *names)
        if not with_targets:
            return volumes
        targets = brand_targets(self.targets, self.material, self.geography, s)
        stacked = volumes.withColumn("target", none).unionByName(
            targets.select(*GRAIN, "is_overlay", *[none.alias(n) for n in names], "target")
        )
        return stacked.groupBy(*GRAIN, "is_overlay").agg(
            *[round2(sum_or_zero(F.col(n))).alias(n) for n in [*names, "target"]]
        )

    def attainment(self) -> DataFrame:
        """Report rows of the run year with time gone, attainment, balance to go and required run rate."""
        rows = self.measures().where(F.floor(F.col("yyyymm") / 100) == self.settings.as_of.year)
        in_month, gone, left = days_of_month(F.col("yyyymm"), self.settings)
        s, t = F.col("sales_volume"), F.col("target")
        balance = round2(clamp_non_negative(t - s))
        return (
            rows.withColumn("days_in_month", in_month)
            .withColumn("days_gone", gone)
            .withColumn("days_remaining", left)
            .withColumn("time_gone", round2(F.col("days_gone") / F.col("days_in_month")))
            .withColumn("attainment", round2(safe_ratio(s, t)))
            .withColumn("balance_to_go", balance)
            .withColumn(
                "required_run_rate",
                round2(F.when(F.col("days_remaining") == 0, F.lit(0.0)).otherwise(balance / F.col("days_remaining"))),
            )
            .select(*ATTAINMENT_COLUMNS)
        )

    def progress(self) -> DataFrame:
        """Quarter and year target, achieved to date, percent to go and remaining days per report row.

        Windows are partitioned by the full report grain plus quarter or year, so a series holds at most
        twelve rows.
        """
        rows = self.attainment().withColumn("quarter", quarter_of(F.col("yyyymm")))
        quarter = Window.partitionBy(*SERIES, "quarter")
        year = Window.partitionBy(*SERIES)
        to_date_q = quarter.orderBy("yyyymm").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        to_date_y = year.orderBy("yyyymm").rowsBetween(Window.unboundedPreceding, Window.currentRow)

        def pct_to_go(w: Window) -> F.Column:
            total = F.sum("target").over(w)
            return F.when(total == 0, F.lit(None).cast("double")).otherwise(
                100 * F.sum(F.col("target") - F.col("sales_volume")).over(w) / total
            )

        return rows.select(
            "*",
            round2(F.sum("target").over(quarter)).alias("quarter_target"),
            round2(F.sum("sales_volume").over(to_date_q)).alias("qtd_achieved"),
            round2(pct_to_go(quarter)).alias("q_pct_to_go"),
            F.sum("days_remaining").over(quarter).cast("bigint").alias("q_remaining_days"),
            round2(F.sum("target").over(year)).alias("year_target"),
            round2(F.sum("sales_volume").over(to_date_y)).alias("ytd_achieved"),
            round2(pct_to_go(year)).alias("y_pct_to_go"),
            F.sum("days_remaining").over(year).cast("bigint").alias("y_remaining_days"),
        )

    def report_month_rows(self, overlay: bool) -> DataFrame:
        run_month = self.settings.as_of.year * 100 + self.settings.as_of.month
        return self.attainment().where((F.col("yyyymm") == run_month) & (F.col("is_overlay") == overlay))


def _ratios(df: DataFrame) -> list[F.Column]:
    t, s = F.col("target"), F.col("sales_volume")
    return [
        round2(F.when(t == 0, F.lit(0.0)).otherwise(100 * s / t)).alias("attainment_pct"),
        round2(clamp_non_negative(t - s)).alias("balance_to_go"),
    ]


ROLLUP_LEVELS = ["country_region", "country", "category", "brand"]
LEVEL_NAMES = ["total", "region", "country", "category", "brand"]


def sales_report_rollup(month_rows: DataFrame) -> DataFrame:
    """One row per level of region > country > category > brand, including the grand total.

    A single ``rollup`` computes every level in one pass; ``grouping_id`` labels each row by its deepest
    level, so a real null category is not mistaken for a subtotal.
    """
    sums = ["target", "sales_volume", "prior_month_volume", "prior_mtd_volume", "required_run_rate"]
    grouped = month_rows.rollup(*ROLLUP_LEVELS).agg(
        *[F.sum(c).alias(c) for c in sums], F.grouping_id().alias("gid")
    )
    depth = 4 - F.bit_count(F.col("gid"))
    level = F.element_at(F.array(*[F.lit(n) for n in LEVEL_NAMES]), (depth + 1).cast("int"))
    return grouped.select(
        level.alias("report_level"),
        *ROLLUP_LEVELS,
        *[round2(F.col(c)).alias(c) for c in ["target", "sales_volume", "prior_month_volume", "prior_mtd_volume"]],
        *_ratios(grouped),
        round2(F.col("required_run_rate")).alias("required_run_rate"),
    ).select(
        "report_level", *ROLLUP_LEVELS, "target", "sales_volume", "prior_month_volume", "prior_mtd_volume",
        "attainment_pct", "balance_to_go", "required_run_rate",
    )


def sales_report_totals(month_rows: DataFrame) -> DataFrame:
    """Separate totals by region, by category and by country, plus a grand total, in one grouping-sets pass."""
    grouped = month_rows.groupingSets(
        [["country_region"], ["category"], ["country"], []], "country_region", "category", "country"
    ).agg(F.sum("target").alias("target"), F.sum("sales_volume").alias("sales_volume"), F.grouping_id().alias("gid"))
    dimension = (
        F.when(F.col("gid") == 7, "total")
        .when(F.col("gid") == 3, "region")
        .when(F.col("gid") == 5, "category")
        .otherwise("country")
    )
    value = (
        F.when(F.col("gid") == 3, F.col("country_region"))
        .when(F.col("gid") == 5, F.col("category"))
        .when(F.col("gid") == 6, F.col("country"))
    )
    return grouped.select(
        dimension.alias("dimension"),
        value.alias("group_value"),
        round2(F.col("target")).alias("target"),
        round2(F.col("sales_volume")).alias("sales_volume"),
        *_ratios(grouped),
    )


def segment_report(overlay_rows: DataFrame) -> DataFrame:
    """Innovation segment rows per country, category and segment for the report month."""
    grouped = overlay_rows.groupBy("country", "category", F.col("brand").alias("segment")).agg(
        *[F.sum(c).alias(c) for c in ["target", "sales_volume", "prior_month_volume", "prior_mtd_volume", "balance_to_go"]],
        F.min("time_gone").alias("time_gone"),
    )
    t, s = F.col("target"), F.col("sales_volume")
    return grouped.select(
        "country",
        "category",
        "segment",
        *[round2(F.col(c)).alias(c) for c in ["target", "sales_volume", "prior_month_volume", "prior_mtd_volume", "balance_to_go"]],
        "time_gone",
        round2(F.when(t == 0, F.lit(0.0)).otherwise(100 * s / t)).alias("attainment_pct"),
    )


#: Regions in the order that readers of the report expect.
REGION_ORDER = ("WEST AFRICA", "NORTH AFRICA")
PACK_SCHEMA = (
    "position INT, section STRING, label STRING, target DOUBLE, sales_volume DOUBLE, attainment STRING, balance_to_go DOUBLE"
)


def daily_report_pack(month_rows: DataFrame, overlay_rows: DataFrame, region_order: Sequence[str] = REGION_ORDER) -> DataFrame:
    """The report of one month in reading order: regions, categories, the detail tree and the innovation segments.

    Regions in ``region_order`` come first, others follow by name, and so do all other names; missing names come last. In
    the detail every row is followed by its children. ``position`` numbers the whole report, which has a row for each
    region, country, category and brand, however many sales are behind them.
    """
    measures = ["target", "sales_volume", "attainment_pct", "balance_to_go"]
    totals, tree = sales_report_totals(month_rows), sales_report_rollup(month_rows)
    levels = [F.col(c) for c in ROLLUP_LEVELS]
    depth = F.array_position(F.array(*map(F.lit, LEVEL_NAMES)), F.col("report_level")) - 1
    region, group = F.col("dimension") == "region", F.col("group_value")
    segments = [F.col(c) for c in ("country", "category", "segment")]

    def section(rows: DataFrame, number: int, name: str, label: F.Column, order: F.Column) -> DataFrame:
        return rows.select(F.lit(number).alias("number"), F.lit(name).alias("section"), label.alias("label"), order.alias("order"), *measures)

    parts = [
        section(
            totals.where("dimension IN ('total', 'region')"), 1, "regions", F.when(region, group).otherwise(F.lit("TOTAL")),
            tree_order([group], F.when(region, 1).otherwise(0), region_order),
        ),
        section(totals.where("dimension = 'category'"), 2, "categories", group, tree_order([group])),
        section(
            tree.where("report_level <> 'total'"), 3, "detail",
            F.element_at(F.array(*levels[:3], title_case(levels[3])), depth.cast("int")), tree_order(levels, depth, region_order),
        ),
        section(segment_report(overlay_rows), 4, "innovation", title_case(segments[2]), tree_order(segments)),
    ]
    report = reduce(DataFrame.unionByName, parts)
    return report.select(
        F.row_number().over(Window.orderBy("number", "order")).alias("position"), "section", "label", "target", "sales_volume",
        format_percent(F.col("attainment_pct")).alias("attainment"), "balance_to_go",
    )


def upload_log(raw_daily: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Uploads of the report month received from yesterday's cutoff to today's, both inclusive.

    The report month is the month of the day before the run date. Rows are shown with the display
    offset added to the load time.
    """
    report_day = settings.as_of - timedelta(days=1)
    start = F.to_timestamp(F.lit(f"{report_day.isoformat()} {settings.upload_cutoff}"))
    end = F.to_timestamp(F.lit(f"{settings.as_of.isoformat()} {settings.upload_cutoff}"))
    rows = raw_daily.where(
        (F.col("year") == report_day.year)
        & (F.trim("period").try_cast("int") == report_day.month)
        & F.col("load_ts").between(start, end)
    )
    return rows.select(distributor_key("distributor_code").alias("distributor_code"), "source_file", "load_ts").distinct().withColumn(
        "shown_ts", F.col("load_ts") + F.make_dt_interval(hours=F.lit(settings.upload_display_offset_hours))
    )


def unmapped_codes(raw_daily: DataFrame, material_master: DataFrame, monthly: DataFrame, product_codes: DataFrame) -> DataFrame:
    """SKUs sold but absent from the material master, and reported products absent from the code mapping.

    Each code is reported once, with the newest row's distributor and load time (ties: smallest distributor).
    """
    skus = F.broadcast(material_master.select(F.trim("sku").alias("code")).distinct())
    codes = F.broadcast(known_codes(product_codes))

    def newest(df: DataFrame, kind: str) -> DataFrame:
        pick = F.min(F.struct((-F.unix_micros("load_ts")).alias("k"), "distributor_code", "load_ts"))
        return df.groupBy("code").agg(pick.alias("n")).select(
            F.lit(kind).alias("kind"), "code", F.col("n.distributor_code").alias("distributor_code"), F.col("n.load_ts").alias("load_ts")
        )

    sold = raw_daily.select(F.trim("sku").alias("code"), distributor_key("distributor_code").alias("distributor_code"), "load_ts")
    reported = monthly.select(
        F.trim("product_code").alias("code"), distributor_key("distributor_code").alias("distributor_code"), "load_ts"
    )
    return newest(sold.join(skus, "code", "left_anti"), "sku").unionByName(
        newest(reported.join(codes, "code", "left_anti"), "product")
    )


def classify_uploads(file_names: DataFrame) -> DataFrame:
    """Feed of each uploaded file name."""
    return file_names.select("source_file").distinct().select("source_file", upload_feed(F.col("source_file")).alias("feed"))


# Jobs.


def _report(spark: SparkSession, base_dir: str, settings: RunSettings) -> SalesReport:
    return SalesReport(spark, base_dir, settings)


def _year_report(spark: SparkSession, base_dir: str, settings: RunSettings) -> SalesReport:
    """The run year's report, which needs its months and the December before them."""
    return SalesReport(spark, base_dir, settings, since=(settings.as_of.year - 1) * 100 + 12)


def _month_report(spark: SparkSession, base_dir: str, settings: RunSettings) -> SalesReport:
    """The run month's report, which needs that month and the one before it."""
    return SalesReport(spark, base_dir, settings, since=yyyymm_shift(settings.as_of.year * 100 + settings.as_of.month, -1))


def _grain_measure(df: DataFrame, measure: str, overlay: bool = False) -> DataFrame:
    return df.where(F.col("is_overlay") == overlay).select(*GRAIN, measure)


def month_to_date_sales_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    r = _report(spark, base_dir, settings)
    return _grain_measure(month_to_date(r.daily, r.labels, r.geography), "sales_volume")


def prior_month_to_date_sales_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    r = _report(spark, base_dir, settings)
    return _grain_measure(prior_month_to_date(r.daily, r.labels, r.geography, settings), "prior_mtd_volume")


def prior_month_to_date_peak_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    r = _report(spark, base_dir, settings)
    return _grain_measure(prior_month_to_date_peak(r.raw_daily, r.labels, r.geography, settings), "prior_mtd_peak_volume")


def prior_month_sales_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    r = _report(spark, base_dir, settings)
    return _grain_measure(prior_month(r.daily, r.labels, r.geography, settings), "prior_month_volume")


def brand_targets_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    r = _report(spark, base_dir, settings)
    return brand_targets(r.targets, r.material, r.geography, settings).select(*GRAIN, "target")


def segment_overlay_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    r = _report(spark, base_dir, settings)
    return r.measures(with_targets=False).where(F.col("is_overlay")).select(*GRAIN, "sales_volume", "prior_mtd_volume", "prior_month_volume")


def sales_attainment_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return _year_report(spark, base_dir, settings).attainment()


def quarter_year_progress_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return _year_report(spark, base_dir, settings).progress().select(
        *GRAIN, "is_overlay", "quarter_target", "qtd_achieved", "q_pct_to_go", "q_remaining_days",
        "year_target", "ytd_achieved", "y_pct_to_go", "y_remaining_days",
    )


def sales_report_rollup_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return sales_report_rollup(_month_report(spark, base_dir, settings).report_month_rows(overlay=False))


def sales_report_totals_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return sales_report_totals(_month_report(spark, base_dir, settings).report_month_rows(overlay=False))


def segment_report_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return segment_report(_month_report(spark, base_dir, settings).report_month_rows(overlay=True))


def upload_log_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return upload_log(Feeds(spark, base_dir)["sellout_daily"], settings)


def unmapped_codes_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    f = Feeds(spark, base_dir)
    return unmapped_codes(f["sellout_daily"], f["material_master"], f["sellout_monthly"], f["product_codes"])


def classify_uploads_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    f = Feeds(spark, base_dir)
    names = None
    for feed in ("sellout_daily", "sellout_monthly", "demand_forecast", "stock_counts", "sales_targets"):
        files = f[feed].select("source_file")
        names = files if names is None else names.unionByName(files)
    return classify_uploads(names)


REPORT_COLUMNS = [
    "distributor_code", "yyyymm", "quarter", "brand", "category", "country", "country_region", "is_overlay",
    "target", "sales_volume", "attainment", "balance_to_go", "required_run_rate", "quarter_target",
    "qtd_achieved", "year_target", "ytd_achieved",
]
REPORT_SCHEMA = (
    "distributor_code STRING, yyyymm INT, quarter STRING, brand STRING, category STRING, country STRING, "
    "country_region STRING, is_overlay BOOLEAN, target DOUBLE, sales_volume DOUBLE, attainment DOUBLE, "
    "balance_to_go DOUBLE, required_run_rate DOUBLE, quarter_target DOUBLE, qtd_achieved DOUBLE, "
    "year_target DOUBLE, ytd_achieved DOUBLE"
)


def daily_report_pack_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The run month's report in reading order, written as one CSV file with a header and read back."""
    checkpoint_root(spark)
    run_month = settings.as_of.year * 100 + settings.as_of.month
    # The rows of one month, summed by brand and country, are read by all four sections.
    rows = _month_report(spark, base_dir, settings).attainment().where(F.col("yyyymm") == run_month).checkpoint(eager=True)
    report = daily_report_pack(rows.where("NOT is_overlay"), rows.where("is_overlay"))
    path = os.path.join(run_folder(spark, "daily_report_pack", settings.output_dir), "report")
    export_csv(report, path, single_file=True, order_by=["position"])
    return spark.read.schema(PACK_SCHEMA).option("header", True).csv(path)


def daily_sales_report_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The full report for the run year, exported as one CSV file with a header and read back."""
    report = _year_report(spark, base_dir, settings).progress().withColumn("quarter", quarter_label(F.col("yyyymm")))
    path = os.path.join(run_folder(spark, "daily_sales_report", settings.output_dir), "report")
    export_csv(report.select(*REPORT_COLUMNS), path, single_file=True)
    return spark.read.schema(REPORT_SCHEMA).option("header", True).csv(path)

