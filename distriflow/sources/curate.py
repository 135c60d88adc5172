"""Curation of uploaded feeds: normalise keys, parse periods and money, keep the newest upload per unit.

Each function is a pure transform of the raw feed. Functions for feeds with a period return
``(curated, quarantined)``: rows whose unit cannot be parsed are set aside with a reason instead of
being loaded. A unit is what one upload replaces (for example a distributor's month), so keeping the
newest upload per unit makes a reload of the same files change nothing. With ``newest_only=False`` they keep the
rows of every upload, for callers that choose uploads themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from distriflow.functions.codes import (
    clean_name,
    distributor_key,
    numeric_code,
    parse_dmy,
    parse_money,
    plant_number,
    sku_to_product,
)
from distriflow.functions.periods import date_yyyymm, parse_period, parse_period_label, shift_months, yyyymm
from distriflow.operators.latest import newest_upload_rows


#: What one upload replaces, by feed.
MONTH_UNIT = ["distributor_code", "year", "period"]
DAY_UNIT = [*MONTH_UNIT, "load_day"]
FORECAST_UNIT = ["distributor_code", "cycle_year", "cycle_period", "version"]
#: Reason for rows that are set aside although their unit is known.
BAD_TARGET = "bad target period"


def _split(df: DataFrame, ok: F.Column, reason: str) -> tuple[DataFrame, DataFrame]:
    flagged = df.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    good = flagged.where("_ok").drop("_ok")
    bad = flagged.where(~F.col("_ok")).drop("_ok").withColumn("quarantine_reason", F.lit(reason))
    return good, bad


def curate_monthly_sellout(raw: DataFrame, newest_only: bool = True) -> tuple[DataFrame, DataFrame]:
    """Monthly sell-out: unit (distributor, year, period)."""
    parsed = raw.withColumn("distributor_code", distributor_key("distributor_code")).withColumn(
        "period_number", parse_period(F.col("period"))
    )
    good, bad = _split(parsed, F.col("period_number").isNotNull(), "bad period")
    good = good.withColumn("period", F.col("period_number")).drop("period_number")
    kept = newest_upload_rows(good, MONTH_UNIT) if newest_only else good
    curated = kept.select(
        "distributor_code",
        "year",
        "period",
        F.trim("product_code").alias("product_code"),
        "brand",
        "channel",
        "subchannel",
        "cases",
        parse_money(F.col("gsv")).alias("gsv"),
        "load_ts",
        "source_file",
    )
    return curated, bad.drop("period_number")


def curate_daily_sellout(raw: DataFrame, newest_only: bool = True) -> tuple[DataFrame, DataFrame]:
    """Daily month-to-date snapshots: unit (distributor, year, period, load day)."""
    parsed = (
        raw.withColumn("distributor_code", distributor_key("distributor_code"))
        .withColumn("sku", F.trim("sku"))
        .withColumn("period_number", parse_period(F.col("period")))
    )
    good, bad = _split(parsed, F.col("period_number").isNotNull(), "bad period")
    good = good.withColumn("period", F.col("period_number")).drop("period_number")
    kept = newest_upload_rows(good, DAY_UNIT) if newest_only else good
    curated = kept.select(
        "distributor_code",
        "year",
        "period",
        "sku",
        "brand",
        "channel",
        "subchannel",
        "cases_mtd",
        "delta_cases",
        parse_money(F.col("gsv")).alias("gsv"),
        "load_ts",
        "load_day",
        "source_file",
    )
    return curated, bad.drop("period_number")


def curate_forecast(raw: DataFrame, newest_only: bool = True) -> tuple[DataFrame, DataFrame]:
    """Forecast uploads: unit (distributor, cycle year, cycle period, version).

    The newest upload of a unit is chosen first; rows of it whose target month does not parse are
    then quarantined, so a bad row never lets an older upload of the unit come back.
    """
    parsed = (
        raw.withColumn("distributor_code", distributor_key("distributor_code"))
        .withColumn("cycle_number", parse_period(F.col("cycle_period")))
        .withColumn("target_yyyymm", parse_period_label(F.col("target_period")))
    )
    with_cycle, bad_cycle = _split(parsed, F.col("cycle_number").isNotNull(), "bad cycle period")
    with_cycle = with_cycle.withColumn("cycle_period", F.col("cycle_number")).drop("cycle_number")
    kept = newest_upload_rows(with_cycle, FORECAST_UNIT) if newest_only else with_cycle
    good, bad_target = _split(kept, F.col("target_yyyymm").isNotNull(), BAD_TARGET)
    curated = good.select(
        "distributor_code",
        "cycle_year",
        "cycle_period",
        "version",
        F.trim("product_code").alias("product_code"),
        "channel",
        "subchannel",
        "target_yyyymm",
        "cases",
        "load_ts",
        "source_file",
    )
    bad = bad_cycle.drop("cycle_number").unionByName(
        bad_target.withColumn("cycle_period", F.col("cycle_period").cast("string")),
        allowMissingColumns=True,
    )
    return curated, bad


def curate_stock_counts(raw: DataFrame, newest_only: bool = True) -> tuple[DataFrame, DataFrame]:
    """Opening stock counts: unit (distributor, year, period)."""
    parsed = raw.withColumn("distributor_code", distributor_key("distributor_code")).withColumn(
        "period_number", parse_period(F.col("period"))
    )
    good, bad = _split(parsed, F.col("period_number").isNotNull(), "bad period")
    good = good.withColumn("period", F.col("period_number")).drop("period_number")
    kept = newest_upload_rows(good, MONTH_UNIT) if newest_only else good
    curated = kept.select(
        "distributor_code",
        "year",
        "period",
        F.trim("product_code").alias("product_code"),
        "cases",
        "load_ts",
        "source_file",
    )
    return curated, bad.drop("period_number")


def curate_sales_targets(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Monthly brand targets: unit (distributor, year, period); cases summed per normalised brand."""
    kept, bad = target_rows(raw)
    return sum_targets(kept), bad


def target_rows(raw: DataFrame, newest_only: bool = True) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`curate_sales_targets` before they are summed."""
    parsed = (
        raw.withColumn("distributor_code", distributor_key("distributor_code"))
        .withColumn("brand", F.upper(F.trim("brand")))
        .withColumn("period_number", parse_period(F.col("period")))
    )
    good, bad = _split(parsed, F.col("period_number").isNotNull(), "bad period")
    good = good.withColumn("period", F.col("period_number")).drop("period_number")
    kept = newest_upload_rows(good, MONTH_UNIT) if newest_only else good
    return kept, bad.drop("period_number")


def sum_targets(rows: DataFrame) -> DataFrame:
    """Cases per distributor, month and brand; all rows of a month come from one upload."""
    return rows.groupBy(*MONTH_UNIT, "brand").agg(
        F.sum("cases").alias("cases"), F.max("load_ts").alias("load_ts"), F.max("source_file").alias("source_file")
    )


def curate_budget(raw: DataFrame) -> DataFrame:
    """Demand budget: unit (distributor, year), whatever the upload calls its version."""
    rows = raw.withColumn("distributor_code", distributor_key("distributor_code")).where(F.col("month").between(1, 12))
    return newest_upload_rows(rows, ["distributor_code", "year"]).select(
        "distributor_code", F.trim("product_code").alias("product_code"), yyyymm(F.col("year"), F.col("month")).alias("yyyymm"), "cases",
    )


def curate_risks(raw: DataFrame) -> DataFrame:
    """Reported risks and opportunities: unit (distributor, month of the report). Entries that concern no month are left out."""
    rows = raw.select(
        distributor_key("distributor_code").alias("distributor_code"),
        yyyymm(F.col("report_year"), parse_period(F.col("report_period"))).alias("report_yyyymm"),
        yyyymm(F.col("target_year"), parse_period(F.col("target_period"))).alias("yyyymm"),
        *[clean_name(F.col(c)).alias(c) for c in ("country", "category", "component", "entry_class")],
        "amount", "load_ts", "source_file",
    ).where("report_yyyymm IS NOT NULL")
    return newest_upload_rows(rows, ["distributor_code", "report_yyyymm"]).where("yyyymm IS NOT NULL")


def curate_confirmations(raw: DataFrame) -> DataFrame:
    """Shipment confirmations with exact repeats removed and typed columns.

    A line listed in several uploads keeps one row per upload.
    """
    year = F.trim("planned_arrival_year").try_cast("int")
    period = F.trim("planned_arrival_period").try_cast("int")
    return raw.dropDuplicates().select(
        F.trim("sales_document").alias("sales_document"),
        F.trim("material").alias("material"),
        numeric_code(F.col("bill_to")).alias("bill_to_code"),
        plant_number(F.col("plant")).alias("plant"),
        parse_dmy(F.col("invoice_date")).alias("invoice_date"),
        parse_dmy(F.col("eta")).alias("eta"),
        (year * 100 + period).cast("int").alias("arrival_yyyymm"),
        F.regexp_extract(F.trim("transit_time"), r"^P\+([0-9]+)$", 1).try_cast("int").alias("transit_months"),
        "cases",
        "po_number",
        "billing_doc",
        "arrived",
        F.trim("cycle").try_cast("int").alias("cycle"),
        "load_ts",
    )


def curate_material_master(raw: DataFrame) -> DataFrame:
    """One row per trimmed SKU: the newest row, ties going to the smallest description.

    The master has a fixed size (it does not grow with distributors), so ranking it is cheap.
    """
    ranked = raw.withColumn("sku", F.trim("sku")).withColumn(
        "_rank",
        F.row_number().over(
            Window.partitionBy("sku").orderBy(F.col("load_ts").desc(), F.col("sku_description").asc_nulls_last())
        ),
    )
    return ranked.where("_rank = 1").select(
        "sku",
        sku_to_product(F.col("sku"), F.lit(None), ()).alias("product_code"),
        "sku_description",
        F.upper(F.trim("brand")).alias("brand"),
        "category",
        "market_segment",
        "tons_per_case",
        F.when(F.col("pallet_den") != 0, F.col("pallet_num") / F.col("pallet_den")).alias("pallet_ratio"),
        "load_ts",
    )


def curate_distributor_lanes(raw: DataFrame) -> DataFrame:
    """Customer master with one row per (sold-to, supply lane); a sold-to without lanes keeps one row."""
    return raw.select(
        "sold_to_code",
        distributor_key("distributor_code").alias("distributor_code"),
        "country",
        "country_region",
        "channel",
        "subchannel",
        F.explode_outer("lanes").alias("lane"),
    ).select(
        "sold_to_code",
        "distributor_code",
        "country",
        "country_region",
        "channel",
        "subchannel",
        F.col("lane.plant").alias("plant"),
        F.col("lane.transit_months").alias("transit_months"),
        F.col("lane.transit_days").alias("transit_days"),
    )


def curate_cover_targets(raw: DataFrame) -> DataFrame:
    """Target stock cover per (distributor, category): the greatest non-null days over its sold-tos."""
    return (
        raw.select(distributor_key("distributor_code").alias("distributor_code"), F.explode("cover_targets").alias("t"))
        .select("distributor_code", F.col("t.category").alias("category"), F.col("t.days").alias("days"))
        .where(F.col("category").isNotNull())
        .groupBy("distributor_code", "category")
        .agg(F.max("days").alias("cover_days"))
    )


def distributor_geography(raw: DataFrame) -> DataFrame:
    """Distinct (distributor, country, region) triples used to attach geography to sales."""
    return raw.select(
        distributor_key("distributor_code").alias("distributor_code"), "country", "country_region"
    ).distinct()


def distributor_home(raw: DataFrame) -> DataFrame:
    """Country and region of each distributor, taken from its sold-to with the smallest code."""
    return (
        raw.groupBy(distributor_key("distributor_code").alias("distributor_code"))
        .agg(F.min(F.struct("sold_to_code", "country", "country_region")).alias("_home"))
        .select("distributor_code", F.col("_home.country").alias("country"), F.col("_home.country_region").alias("country_region"))
    )


def supply_lanes(raw: DataFrame) -> DataFrame:
    """Distinct (sold-to, plant) lanes with their transit times and distributor.

    A lane listed twice contributes one row, so joining to lanes never multiplies documents.
    """
    return (
        curate_distributor_lanes(raw)
        .where(F.col("plant").isNotNull())
        .groupBy("sold_to_code", "plant")
        .agg(
            F.max("distributor_code").alias("distributor_code"),
            F.max("transit_months").alias("transit_months"),
            F.max("transit_days").alias("transit_days"),
        )
    )


def arrival_month_of_invoice(billed_on: F.Column, transit_months: F.Column) -> F.Column:
    """Month of billing moved forward by the lane's transit months."""
    return shift_months(date_yyyymm(billed_on), transit_months)
