"""Inbound supply: ERP order and invoice change logs and distributor confirmations turned into arrivals.

The ERP tables are change logs; the current version of a document line is its newest load, then its
highest sequence number. Validity rules are applied only after that choice, so a cancelled line never
falls back to an older, uncancelled version.
"""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distriflow.functions.codes import (
    distributor_key,
    numeric_code,
    parse_dmy,
    plant_number,
    sku_to_product,
    strip_leading_zeros,
)
from distriflow.functions.fiscal import fiscal_calendar
from distriflow.functions.measures import sum_nulls_as_zero, sum_or_zero
from distriflow.functions.periods import date_yyyymm, shift_months
from distriflow.operators.latest import current_records
from distriflow.operators.mapping import code_map, remap_codes
from distriflow.session import run_folder
from distriflow.settings import DEFAULT_SETTINGS, RunSettings
from distriflow.sources.curate import curate_material_master, supply_lanes
from distriflow.sources.feeds import Feeds
from distriflow.sources.sinks import overwrite_table, read_table

EXCLUDED_INVOICE_CATEGORIES = ("O", "P", "U")


def lookback_start(settings: RunSettings) -> date:
    """Documents older than the look-back, counted from the first day of the run month, are ignored."""
    return settings.as_of.replace(day=1) - timedelta(days=settings.lookback_days)


def current_order_lines(order_lines: DataFrame) -> DataFrame:
    """Current version of every order line with the number of its change rows."""
    current = current_records(order_lines, ["order_no", "line_no"], count_as="versions")
    return current.select(
        "order_no", "line_no", "material", "plant", "cases", "reject_code", "cancel_flag", "order_type",
        "load_ts", "seq_no", "versions",
    )


def current_order_headers(order_headers: DataFrame) -> DataFrame:
    return current_records(order_headers, ["order_no"])


def current_invoice_lines(invoice_lines: DataFrame) -> DataFrame:
    return current_records(invoice_lines, ["invoice_no", "invoice_line"])


def valid_order_lines(lines: DataFrame) -> DataFrame:
    """Lines not rejected, not cancelled and not of the excluded type; a null flag or type drops the line."""
    not_rejected = F.coalesce(F.trim("reject_code"), F.lit("")) == ""
    ok = not_rejected & (F.col("cancel_flag") != "r") & (F.col("order_type") != "G2")
    return lines.where(F.coalesce(ok, F.lit(False)))


def valid_invoice_lines(lines: DataFrame) -> DataFrame:
    """Invoice documents (a known category that is not one of the excluded kinds)."""
    ok = F.col("doc_category").isNotNull() & ~F.col("doc_category").isin(*EXCLUDED_INVOICE_CATEGORIES)
    return lines.where(ok)


def _lanes(distributor_master: DataFrame) -> DataFrame:
    return supply_lanes(distributor_master).select(
        F.col("sold_to_code").alias("lane_sold_to"),
        F.col("plant").alias("lane_plant"),
        "distributor_code",
        "transit_months",
        "transit_days",
    )


def _on_lane(df: DataFrame, distributor_master: DataFrame) -> DataFrame:
    """Documents whose (sold-to, plant) is a supply lane, with the lane's distributor and transit times."""
    keyed = df.withColumn("sold_to_code", numeric_code(strip_leading_zeros(F.trim("sold_to")))).withColumn(
        "plant_no", plant_number(F.col("plant"))
    )
    lanes = _lanes(distributor_master)
    joined = keyed.join(
        lanes, (F.col("sold_to_code") == F.col("lane_sold_to")) & (F.col("plant_no") == F.col("lane_plant"))
    )
    return joined.drop("lane_sold_to", "lane_plant")


def open_order_lines(
    order_lines: DataFrame,
    order_headers: DataFrame,
    invoice_lines: DataFrame,
    distributor_master: DataFrame,
    material_master: DataFrame,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Open order lines with their lane's transit months and the header's sales organisation kept."""
    lines = valid_order_lines(current_records(order_lines, ["order_no", "line_no"]))
    headers = (
        current_order_headers(order_headers)
        .where(F.col("created_on") >= F.lit(lookback_start(settings)))
        .select("order_no", "sold_to", "requested_on", "sales_org")
    )
    on_lane = _on_lane(lines.join(headers, "order_no"), distributor_master)
    invoiced = invoice_lines.select("order_no").distinct()
    open_lines = on_lane.join(invoiced, "order_no", "left_anti")
    pallet = F.broadcast(curate_material_master(material_master).select("sku", "pallet_ratio"))
    with_sku = open_lines.withColumn("sku", strip_leading_zeros(F.col("material")))
    return with_sku.join(pallet, "sku", "left").select(
        "order_no",
        "line_no",
        "sold_to_code",
        "distributor_code",
        F.col("plant_no").alias("plant"),
        "sku",
        "cases",
        F.round(F.col("pallet_ratio") * F.col("pallet_base_qty"), 0).alias("pallets"),
        "requested_on",
        F.date_sub(F.col("requested_on"), F.col("transit_days")).alias("ship_date"),
        "transit_months",
        "sales_org",
    )


OPEN_ORDER_COLUMNS = [
    "order_no", "line_no", "sold_to_code", "distributor_code", "plant", "sku", "cases", "pallets",
    "requested_on", "ship_date",
]


def open_orders(
    order_lines: DataFrame,
    order_headers: DataFrame,
    invoice_lines: DataFrame,
    distributor_master: DataFrame,
    material_master: DataFrame,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Current, valid, uninvoiced order lines of recent orders on a supply lane, with pallets and ship date.

    Any invoice against an order removes all of its lines.
    """
    return open_order_lines(
        order_lines, order_headers, invoice_lines, distributor_master, material_master, settings
    ).select(*OPEN_ORDER_COLUMNS)


def planned_shipment_report(
    order_lines: DataFrame,
    order_headers: DataFrame,
    invoice_lines: DataFrame,
    distributor_master: DataFrame,
    material_master: DataFrame,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Open orders by sales organisation with the planned ship month."""
    return open_order_lines(
        order_lines, order_headers, invoice_lines, distributor_master, material_master, settings
    ).select(
        "sales_org", "order_no", "line_no", "distributor_code", "plant", "sku", "cases", "pallets",
        "requested_on", "ship_date", date_yyyymm(F.col("ship_date")).alias("ship_yyyymm"),
    )


def in_transit_invoice_lines(
    invoice_lines: DataFrame,
    distributor_master: DataFrame,
    confirmations: DataFrame,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Current valid invoice lines of the look-back on a supply lane and not yet confirmed by a distributor."""
    lines = valid_invoice_lines(current_invoice_lines(invoice_lines)).where(
        F.col("billed_on") >= F.lit(lookback_start(settings))
    )
    on_lane = _on_lane(lines, distributor_master)
    confirmed_docs = confirmations.select(F.col("billing_doc").alias("_doc")).where("_doc IS NOT NULL").distinct()
    travelling = on_lane.join(
        confirmed_docs, numeric_code(F.col("invoice_no")) == F.col("_doc"), "left_anti"
    )
    return travelling.select(
        "invoice_no",
        "invoice_line",
        "order_no",
        "sold_to_code",
        "distributor_code",
        F.col("plant_no").alias("plant"),
        F.trim("product_code").alias("product_code"),
        "cases",
        "billed_on",
        "transit_months",
        shift_months(date_yyyymm(F.col("billed_on")), F.col("transit_months")).alias("arrival_yyyymm"),
    )


def actual_shipment_report(
    invoice_lines: DataFrame, order_headers: DataFrame, distributor_master: DataFrame
) -> DataFrame:
    """Every current invoice line with its sales organisation, distributor and country."""
    lines = valid_invoice_lines(current_invoice_lines(invoice_lines))
    orgs = current_order_headers(order_headers).select("order_no", "sales_org")
    customers = distributor_master.select(
        F.col("sold_to_code").alias("_sold_to"),
        distributor_key("distributor_code").alias("distributor_code"),
        "country",
    )
    joined = lines.join(orgs, "order_no", "left").join(
        customers, numeric_code(strip_leading_zeros(F.trim("sold_to"))) == F.col("_sold_to"), "left"
    )
    return joined.select(
        "sales_org",
        "invoice_no",
        "invoice_line",
        "order_no",
        "distributor_code",
        "country",
        "plant",
        F.trim("product_code").alias("product_code"),
        strip_leading_zeros(F.col("material")).alias("material"),
        "billed_on",
        date_yyyymm(F.col("billed_on")).alias("billed_yyyymm"),
        "cases",
    )


def _feed_rows(
    order_lines: DataFrame,
    order_headers: DataFrame,
    invoice_lines: DataFrame,
    distributor_master: DataFrame,
    material_master: DataFrame,
    confirmations: DataFrame,
    settings: RunSettings,
) -> DataFrame:
    """Open orders and in-transit invoices in one layout, with the month each leaves the factory."""
    orders = open_order_lines(
        order_lines, order_headers, invoice_lines, distributor_master, material_master, settings
    ).select(
        F.lit("order").alias("kind"),
        F.col("order_no").alias("doc_no"),
        "line_no",
        "sold_to_code",
        "distributor_code",
        "plant",
        sku_to_product(F.col("sku"), F.col("plant"), settings.exempt_plants).alias("product_code"),
        F.concat(F.lit("P+"), F.col("transit_months").cast("string")).alias("transit"),
        "cases",
        date_yyyymm(F.col("requested_on")).alias("arrival_yyyymm"),
        date_yyyymm(F.col("ship_date")).alias("ship_yyyymm"),
    )
    invoices = in_transit_invoice_lines(invoice_lines, distributor_master, confirmations, settings).select(
        F.lit("invoice").alias("kind"),
        F.col("invoice_no").alias("doc_no"),
        F.col("invoice_line").alias("line_no"),
        "sold_to_code",
        "distributor_code",
        "plant",
        "product_code",
        F.concat(F.lit("P+"), F.col("transit_months").cast("string")).alias("transit"),
        "cases",
        "arrival_yyyymm",
        date_yyyymm(F.col("billed_on")).alias("ship_yyyymm"),
    )
    return orders.unionByName(invoices).distinct()


ARRIVAL_FEED_COLUMNS = [
    "kind", "doc_no", "line_no", "sold_to_code", "distributor_code", "plant", "product_code", "transit",
    "cases", "arrival_yyyymm",
]


def arrival_feed(
    order_lines: DataFrame,
    order_headers: DataFrame,
    invoice_lines: DataFrame,
    distributor_master: DataFrame,
    material_master: DataFrame,
    confirmations: DataFrame,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Open orders and in-transit invoices with planning product, transit and arrival month."""
    return _feed_rows(
        order_lines, order_headers, invoice_lines, distributor_master, material_master, confirmations, settings
    ).select(*ARRIVAL_FEED_COLUMNS).distinct()


def _remapped_feed(feed: DataFrame, product_codes: DataFrame) -> DataFrame:
    remapped = remap_codes(feed, product_codes, keep_unmapped=True)
    return remapped.where(
        F.col("distributor_code").isNotNull()
        & F.col("product_code").isNotNull()
        & F.col("arrival_yyyymm").isNotNull()
    )


def consolidate_arrivals(feed: DataFrame, product_codes: DataFrame) -> DataFrame:
    """Ordered and invoiced cases per distributor, current product and arrival month; old codes merge."""
    return (
        _remapped_feed(feed, product_codes)
        .groupBy("distributor_code", "product_code", "arrival_yyyymm")
        .agg(sum_or_zero(F.col("cases")).alias("cases"))
    )


def firm_order_horizon(feed: DataFrame, product_codes: DataFrame) -> DataFrame:
    """Last month covered by firm orders per distributor and product.

    The last arrival month is taken per (distributor, transit time); each product then gets the latest
    of those over the transit times its rows carry, so products sharing a lane share a horizon.
    """
    rows = _remapped_feed(feed, product_codes)
    per_transit = rows.groupBy("distributor_code", "transit").agg(F.max("arrival_yyyymm").alias("horizon"))
    product_transits = rows.select("distributor_code", "product_code", "transit").distinct()
    joined = product_transits.alias("p").join(
        per_transit.alias("t"),
        (F.col("p.distributor_code") == F.col("t.distributor_code"))
        & F.col("p.transit").eqNullSafe(F.col("t.transit")),
    )
    return joined.groupBy(F.col("p.distributor_code").alias("distributor_code"), F.col("p.product_code").alias("product_code")).agg(
        F.max("t.horizon").alias("firm_horizon_yyyymm")
    )


def fiscal_period_shipments(shipments: DataFrame, product_codes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Invoiced cases of :func:`actual_shipment_report` per distributor, current product and fiscal period.

    Products without a current code are summed under null, so that no cases are lost.
    """
    keyed = remap_codes(shipments.select("distributor_code", "product_code", "billed_on", "cases"), product_codes, keep_unmapped=True)
    period = ["fiscal_year", "fiscal_period", "period_start", "period_end"]
    return (
        keyed.join(calendar.withColumnRenamed("day", "billed_on"), "billed_on", "left")
        .groupBy("distributor_code", "product_code", *period, "period_weeks")
        .agg(sum_or_zero(F.col("cases")).alias("cases"))
        .select("distributor_code", "product_code", *period, "cases", (F.col("cases") / F.col("period_weeks")).alias("cases_per_week"))
    )


def factory_shipments(feed_rows: DataFrame) -> DataFrame:
    """Cases leaving the factory per product, plant, customer and shipment month.

    Invoices leave in their billing month and open orders in the month of their planned ship date.
    """
    return (
        feed_rows.where(F.col("ship_yyyymm").isNotNull())
        .groupBy("product_code", "plant", "sold_to_code", "ship_yyyymm")
        .agg(sum_or_zero(F.col("cases")).alias("cases"))
    )


def supply_variance(
    order_lines: DataFrame,
    order_headers: DataFrame,
    invoice_lines: DataFrame,
    distributor_master: DataFrame,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ordered against invoiced cases per country, product and month (ordered minus shipped)."""
    countries = distributor_master.select(F.col("sold_to_code").alias("_sold_to"), "country")
    lines = valid_order_lines(current_records(order_lines, ["order_no", "line_no"]))
    headers = current_order_headers(order_headers).select("order_no", "sold_to", "requested_on")
    ordered = (
        lines.join(headers, "order_no")
        .withColumn("product_code", sku_to_product(strip_leading_zeros(F.col("material")), F.col("plant"), settings.exempt_plants))
        .withColumn("yyyymm", date_yyyymm(F.col("requested_on")))
    )
    shipped = (
        valid_invoice_lines(current_invoice_lines(invoice_lines))
        .withColumn("product_code", F.trim("product_code"))
        .withColumn("yyyymm", date_yyyymm(F.col("billed_on")))
    )

    def by_country(df: DataFrame, measure: str) -> DataFrame:
        keyed = df.join(countries, numeric_code(strip_leading_zeros(F.trim("sold_to"))) == F.col("_sold_to"))
        return (
            keyed.where(F.col("yyyymm").isNotNull())
            .groupBy("country", "product_code", "yyyymm")
            .agg(sum_or_zero(F.col("cases")).alias(measure))
        )

    both = by_country(ordered, "ordered").join(
        by_country(shipped, "shipped"), ["country", "product_code", "yyyymm"], "full"
    )
    return both.select(
        "country",
        "product_code",
        "yyyymm",
        F.coalesce("ordered", F.lit(0.0)).alias("ordered"),
        F.coalesce("shipped", F.lit(0.0)).alias("shipped"),
        (F.coalesce("ordered", F.lit(0.0)) - F.coalesce("shipped", F.lit(0.0))).alias("variance"),
    )


def split_confirmations(confirmations: DataFrame) -> DataFrame:
    """Newest state of each confirmed shipment line, flagged confirmed or not.

    A line is (sales document, billing document, material). Its newest upload wins; if that upload
    lists the line twice, the row with the greatest cases wins.
    """
    keyed = confirmations.withColumn("sales_document", F.trim("sales_document")).withColumn(
        "material", F.trim("material")
    )
    state = F.struct(
        "load_ts", "cases", "distributor_code", "bill_to", "plant", "invoice_date", "planned_arrival_year",
        "planned_arrival_period", "cycle", "arrived",
    )
    newest = keyed.groupBy("sales_document", "billing_doc", "material").agg(F.max(state).alias("s"))
    year = F.trim("s.planned_arrival_year").try_cast("int")
    period = F.trim("s.planned_arrival_period").try_cast("int")
    return newest.select(
        "sales_document",
        "billing_doc",
        "material",
        distributor_key("s.distributor_code").alias("distributor_code"),
        numeric_code(F.col("s.bill_to")).alias("bill_to_code"),
        plant_number(F.col("s.plant")).alias("plant"),
        F.col("s.cases").alias("cases"),
        date_yyyymm(parse_dmy(F.col("s.invoice_date"))).alias("invoice_yyyymm"),
        (year * 100 + period).cast("int").alias("arrival_yyyymm"),
        F.trim("s.cycle").try_cast("int").alias("cycle"),
        F.coalesce(F.upper(F.trim("s.arrived")).isin("Y", "YES"), F.lit(False)).alias("confirmed"),
        F.col("s.load_ts").alias("load_ts"),
    )


def stamp_confirmations(confirmations: DataFrame, distributor_master: DataFrame) -> DataFrame:
    """Confirmation rows on a known supply lane, booked in the month before their upload cycle."""
    lanes = supply_lanes(distributor_master).select(
        F.col("sold_to_code").alias("_sold_to"), F.col("plant").alias("_plant")
    )
    typed = confirmations.select(
        F.trim("sales_document").alias("sales_document"),
        "billing_doc",
        F.trim("material").alias("material"),
        numeric_code(F.col("bill_to")).alias("bill_to_code"),
        plant_number(F.col("plant")).alias("plant"),
        "cases",
        F.trim("cycle").try_cast("int").alias("cycle"),
        "load_ts",
    )
    kept = typed.join(
        lanes, (F.col("bill_to_code") == F.col("_sold_to")) & (F.col("plant") == F.col("_plant")), "left_semi"
    )
    return kept.select(
        "sales_document", "billing_doc", "material", "bill_to_code", "plant", "cases", "cycle",
        shift_months(F.col("cycle"), -1).alias("booked_yyyymm"), "load_ts",
    )


def _with_plan_keys(
    lines: DataFrame, distributor_master: DataFrame, product_codes: DataFrame, settings: RunSettings
) -> DataFrame:
    """Confirmation lines keyed by distributor and current planning product; unknown ones drop."""
    customers = distributor_master.select(
        F.col("sold_to_code").alias("_sold_to"), distributor_key("distributor_code").alias("_distributor")
    )
    keyed = lines.withColumn(
        "product_code", sku_to_product(F.col("material"), F.col("plant"), settings.exempt_plants)
    )
    keyed = remap_codes(keyed, product_codes, keep_unmapped=True)
    keyed = keyed.join(customers, F.col("bill_to_code") == F.col("_sold_to"), "left")
    keyed = keyed.drop("distributor_code").withColumnRenamed("_distributor", "distributor_code").drop("_sold_to")
    return keyed.where(F.col("distributor_code").isNotNull() & F.col("product_code").isNotNull())


def confirmed_arrivals(
    confirmations: DataFrame,
    distributor_master: DataFrame,
    product_codes: DataFrame,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Confirmed cases shipped no later than their arrival month, per distributor, product and arrival month."""
    lines = split_confirmations(confirmations).where(
        F.col("confirmed") & (F.col("invoice_yyyymm") <= F.col("arrival_yyyymm"))
    )
    keyed = _with_plan_keys(lines, distributor_master, product_codes, settings)
    return (
        keyed.where(F.col("arrival_yyyymm").isNotNull())
        .groupBy("distributor_code", "product_code", "arrival_yyyymm")
        .agg(sum_or_zero(F.col("cases")).alias("cases"))
    )


def overdue_shipments(
    confirmations: DataFrame,
    distributor_master: DataFrame,
    product_codes: DataFrame,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Unconfirmed cases planned to arrive before the cycle of their upload, per distributor and product."""
    lines = split_confirmations(confirmations).where(
        ~F.col("confirmed") & (F.col("arrival_yyyymm") < F.col("cycle"))
    )
    keyed = _with_plan_keys(lines, distributor_master, product_codes, settings)
    return keyed.groupBy("distributor_code", "product_code").agg(
        sum_or_zero(F.col("cases")).alias("overdue_cases")
    )


def transit_time_review(confirmations: DataFrame, distributor_master: DataFrame) -> DataFrame:
    """Measured days from invoice to arrival per bill-to and plant, against the transit days of the master data.

    A shipment line starts on its earliest invoice date and arrives when an upload first reports it as arrived. Lines
    without either date, or that arrive before they start, count as shipment lines only.
    """
    route = ["bill_to_code", "plant"]
    arrived = F.upper(F.trim("arrived")).isin("Y", "YES")
    lines = (
        confirmations.select(
            numeric_code(F.col("bill_to")).alias("bill_to_code"),
            plant_number(F.col("plant")).alias("plant"),
            F.trim("sales_document").alias("sales_document"),
            "billing_doc",
            F.trim("material").alias("material"),
            parse_dmy(F.col("invoice_date")).alias("invoiced_on"),
            F.when(arrived, F.to_date("load_ts")).alias("arrived_on"),
        )
        .where("bill_to_code IS NOT NULL AND plant IS NOT NULL")
        .groupBy(*route, "sales_document", "billing_doc", "material")
        .agg(F.datediff(F.min("arrived_on"), F.min("invoiced_on")).alias("days"))
    )
    measured = F.when(F.col("days") >= 0, F.col("days"))
    routes = lines.groupBy(*route).agg(
        F.count("*").alias("shipment_lines"),
        F.count(measured).alias("measured_lines"),
        F.median(measured).alias("median_days"),
    )
    planned = (
        distributor_master.select(F.col("sold_to_code").alias("bill_to_code"), F.explode("lanes").alias("lane"))
        .groupBy("bill_to_code", F.col("lane.plant").alias("plant"))
        .agg(F.min("lane.transit_days").alias("planned_days"))
    )
    return routes.join(planned, route, "left").select(
        *route, "shipment_lines", "measured_lines", "median_days", "planned_days",
        (F.col("median_days") - F.col("planned_days")).alias("deviation_days"),
    )


def sku_products(order_lines: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Planning product of each ordered (material, plant) pair."""
    pairs = order_lines.select("material", "plant").distinct()
    sku = strip_leading_zeros(F.col("material"))
    return pairs.select(
        "material", "plant", sku.alias("sku"), sku_to_product(sku, F.col("plant"), settings.exempt_plants).alias("product_code")
    )


def resolve_distributor(confirmations: DataFrame, distributor_master: DataFrame) -> DataFrame:
    """Distributor of each bill-to code on confirmations, and whether uploads wrote the same distributor."""
    customers = distributor_master.select(
        F.col("sold_to_code").alias("_sold_to"), distributor_key("distributor_code").alias("resolved_code")
    )
    pairs = confirmations.select(
        F.trim("bill_to").alias("bill_to"), distributor_key("distributor_code").alias("written_code")
    ).distinct()
    resolved = pairs.join(customers, numeric_code(F.col("bill_to")) == F.col("_sold_to"), "left")
    return resolved.groupBy("bill_to").agg(
        F.max("resolved_code").alias("resolved_code"),
        F.coalesce(F.bool_or(F.col("written_code") == F.col("resolved_code")), F.lit(False)).alias("matches_upload"),
    )


def remap_product_codes(sellout_monthly: DataFrame, product_codes: DataFrame) -> DataFrame:
    """Each reported product code with its current code (null when unknown) and its total cases."""
    reported = sellout_monthly.groupBy(F.trim("product_code").alias("product_code")).agg(
        sum_nulls_as_zero(F.col("cases")).alias("cases")
    )
    mapping = F.broadcast(code_map(product_codes).select(F.col("code").alias("product_code"), "current_code"))
    return reported.join(mapping, "product_code", "left").select("product_code", "current_code", "cases")


# Jobs: each reads the feeds of one base folder and returns the query's rows.


def _supply_inputs(spark: SparkSession, base_dir: str):
    feeds = Feeds(spark, base_dir)
    return (
        feeds["order_lines"], feeds["order_headers"], feeds["invoice_lines"], feeds["distributor_master"],
        feeds["material_master"], feeds["shipment_confirmations"], feeds["product_codes"],
    )


def current_order_lines_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return current_order_lines(Feeds(spark, base_dir)["order_lines"])


def open_orders_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    lines, headers, invoices, customers, materials, _, _ = _supply_inputs(spark, base_dir)
    return open_orders(lines, headers, invoices, customers, materials, settings)


def planned_shipment_report_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    lines, headers, invoices, customers, materials, _, _ = _supply_inputs(spark, base_dir)
    return planned_shipment_report(lines, headers, invoices, customers, materials, settings)


def invoices_in_transit_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    _, _, invoices, customers, _, confirmations, _ = _supply_inputs(spark, base_dir)
    return in_transit_invoice_lines(invoices, customers, confirmations, settings)


def actual_shipment_report_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    _, headers, invoices, customers, _, _, _ = _supply_inputs(spark, base_dir)
    return actual_shipment_report(invoices, headers, customers)


def arrival_feed_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    lines, headers, invoices, customers, materials, confirmations, _ = _supply_inputs(spark, base_dir)
    return arrival_feed(lines, headers, invoices, customers, materials, confirmations, settings)


def feed_rows_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    lines, headers, invoices, customers, materials, confirmations, _ = _supply_inputs(spark, base_dir)
    return _feed_rows(lines, headers, invoices, customers, materials, confirmations, settings)


def consolidate_arrivals_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    feed = arrival_feed_job(spark, base_dir, settings)
    return consolidate_arrivals(feed, Feeds(spark, base_dir)["product_codes"])


def firm_order_horizon_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    feed = arrival_feed_job(spark, base_dir, settings)
    return firm_order_horizon(feed, Feeds(spark, base_dir)["product_codes"])


def factory_shipments_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return factory_shipments(feed_rows_job(spark, base_dir, settings))


def supply_variance_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    lines, headers, invoices, customers, _, _, _ = _supply_inputs(spark, base_dir)
    return supply_variance(lines, headers, invoices, customers, settings)


def split_confirmations_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return split_confirmations(Feeds(spark, base_dir)["shipment_confirmations"])


def stamp_confirmations_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    feeds = Feeds(spark, base_dir)
    return stamp_confirmations(feeds["shipment_confirmations"], feeds["distributor_master"])


def confirmed_arrivals_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    feeds = Feeds(spark, base_dir)
    return confirmed_arrivals(
        feeds["shipment_confirmations"], feeds["distributor_master"], feeds["product_codes"], settings
    )


def overdue_shipments_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    feeds = Feeds(spark, base_dir)
    return overdue_shipments(
        feeds["shipment_confirmations"], feeds["distributor_master"], feeds["product_codes"], settings
    )


def sku_to_product_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return sku_products(Feeds(spark, base_dir)["order_lines"], settings)


def resolve_distributor_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    feeds = Feeds(spark, base_dir)
    return resolve_distributor(feeds["shipment_confirmations"], feeds["distributor_master"])


def remap_product_codes_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    feeds = Feeds(spark, base_dir)
    return remap_product_codes(feeds["sellout_monthly"], feeds["product_codes"])


def transit_time_review_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    feeds = Feeds(spark, base_dir)
    return transit_time_review(feeds["shipment_confirmations"], feeds["distributor_master"])


CALENDAR_SCHEMA = (
    "day DATE, fiscal_year INT, fiscal_period INT, period_start DATE, period_end DATE, period_weeks DOUBLE"
)


def fiscal_period_shipments_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Write the fiscal calendar of all years with invoices, one row per day, and sum the invoiced cases by its periods."""
    feeds = Feeds(spark, base_dir)
    shipments = actual_shipment_report(feeds["invoice_lines"], feeds["order_headers"], feeds["distributor_master"])
    first, last = feeds["invoice_lines"].agg(F.min("billed_on"), F.max("billed_on")).first()
    path = os.path.join(run_folder(spark, "fiscal_period_shipments", settings.output_dir), "fiscal_calendar")
    overwrite_table(fiscal_calendar(spark, first or settings.as_of, last or settings.as_of), path)
    return fiscal_period_shipments(shipments, feeds["product_codes"], read_table(spark, path, CALENDAR_SCHEMA))
