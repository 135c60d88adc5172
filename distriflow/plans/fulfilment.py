"""Following orders to their arrival, and what the plants must ship so that planned stock arrives in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distriflow.functions.codes import distributor_key, numeric_code, plant_number, sku_to_product, strip_leading_zeros
from distriflow.functions.measures import sum_nulls_as_zero
from distriflow.functions.periods import date_yyyymm, shift_months
from distriflow.operators.latest import current_records
from distriflow.operators.mapping import remap_codes
from distriflow.plans import inventory, supply
from distriflow.settings import DEFAULT_SETTINGS, RunSettings
from distriflow.sources.feeds import Feeds


def order_tracking(
    order_lines: DataFrame,
    order_headers: DataFrame,
    invoice_lines: DataFrame,
    confirmations: DataFrame,
    distributor_master: DataFrame,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cases ordered, invoiced, arrived and still open of every valid order line.

    An invoice line has arrived when a distributor has confirmed its document and material. An order line is overdue while
    cases are open after the requested day; without such a day it never is.
    """
    arrived = supply.split_confirmations(confirmations).where("confirmed").select(
        F.col("billing_doc").alias("_doc"), F.col("material").alias("_material"), F.lit(True).alias("arrived")
    ).distinct()
    invoiced = (
        supply.valid_invoice_lines(supply.current_invoice_lines(invoice_lines))
        .select(
            "order_no", F.col("order_line").alias("line_no"), "cases",
            numeric_code(F.col("invoice_no")).alias("_doc"), strip_leading_zeros(F.col("material")).alias("_material"),
        )
        .join(arrived, ["_doc", "_material"], "left")
        .groupBy("order_no", "line_no")
        .agg(sum_nulls_as_zero(F.col("cases")).alias("invoiced"), sum_nulls_as_zero(F.when(F.col("arrived"), F.col("cases"))).alias("arrived"))
    )
    lines = supply.valid_order_lines(current_records(order_lines, ["order_no", "line_no"])).select("order_no", "line_no", "cases")
    headers = supply.current_order_headers(order_headers).select(
        "order_no", "requested_on", numeric_code(strip_leading_zeros(F.trim("sold_to"))).alias("sold_to_code")
    )
    customers = distributor_master.select("sold_to_code", distributor_key("distributor_code").alias("distributor_code"))
    ordered, billed = F.coalesce("cases", F.lit(0.0)), F.coalesce("invoiced", F.lit(0.0))
    tracked = (
        lines.join(headers, "order_no", "left")
        .join(customers, "sold_to_code", "left")
        .join(invoiced, ["order_no", "line_no"], "left")
        .select(
            "order_no", "line_no", "distributor_code", "requested_on", ordered.alias("ordered_cases"), billed.alias("invoiced_cases"),
            F.coalesce("arrived", F.lit(0.0)).alias("arrived_cases"), F.greatest(ordered - billed, F.lit(0.0)).alias("open_cases"),
        )
    )
    late = (F.col("open_cases") > 0) & (F.col("requested_on") < F.lit(settings.as_of))
    return tracked.withColumn("overdue", F.coalesce(late, F.lit(False)))


def distributor_lanes(distributor_master: DataFrame) -> DataFrame:
    """The plants that supply each distributor under any of its sold-to codes, with the fewest months in transit."""
    lanes = distributor_master.select(distributor_key("distributor_code").alias("distributor_code"), F.explode("lanes").alias("lane"))
    return (
        lanes.where("lane.plant IS NOT NULL")
        .groupBy("distributor_code", F.col("lane.plant").alias("plant"))
        .agg(F.min("lane.transit_months").alias("transit_months"))
    )


def planned_shipments(plan: DataFrame, shipments: DataFrame, lanes: DataFrame, product_codes: DataFrame) -> DataFrame:
    """Suggested orders of the plan with the plant that should send them and the month they must leave.

    Goods come from the plant that last sent the product to the distributor, as long as it still supplies it, otherwise from
    the supplying plant with the shortest transit. Without such a plant, plant and month are null.
    """
    sent = remap_codes(
        shipments.select("distributor_code", "product_code", plant_number(F.col("plant")).alias("plant"), "billed_on"), product_codes
    )
    newest = F.min_by(F.struct("plant", "transit_months"), F.struct(-F.unix_date("billed_on"), "plant"))
    usual = (
        sent.where("billed_on IS NOT NULL")
        .join(lanes, ["distributor_code", "plant"])
        .groupBy("distributor_code", "product_code")
        .agg(newest.alias("usual"))
    )
    shortest = F.min_by(F.struct("plant", "transit_months"), F.struct(F.col("transit_months").isNull(), "transit_months", "plant"))
    nearest = lanes.groupBy("distributor_code").agg(shortest.alias("nearest"))
    lane = F.coalesce("usual", "nearest")
    return (
        plan.where("is_suggested AND arrivals > 0")
        .join(usual, ["distributor_code", "product_code"], "left")
        .join(nearest, "distributor_code", "left")
        .select(
            "distributor_code", "product_code", lane["plant"].alias("plant"),
            shift_months(F.col("yyyymm"), -lane["transit_months"]).alias("ship_yyyymm"), F.col("arrivals").alias("cases"),
        )
    )


def shipment_forecast(
    plan: DataFrame,
    open_orders: DataFrame,
    shipments: DataFrame,
    distributor_master: DataFrame,
    product_codes: DataFrame,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cases that each plant must ship per distributor, product and month: firm orders and the plan's suggestions.

    Months that have already passed are kept, as they show what should have left by now.
    """
    suggested = planned_shipments(plan, shipments, distributor_lanes(distributor_master), product_codes)
    firm = open_orders.select(
        "distributor_code",
        sku_to_product(F.col("sku"), F.col("plant"), settings.exempt_plants).alias("product_code"),
        "plant",
        date_yyyymm(F.col("ship_date")).alias("ship_yyyymm"),
        "cases",
    )
    none = F.lit(0.0)
    stacked = remap_codes(firm, product_codes).withColumns({"firm": F.col("cases"), "suggested": none}).unionByName(
        suggested.withColumns({"firm": none, "suggested": F.col("cases")})
    )
    return stacked.groupBy("distributor_code", "product_code", "plant", "ship_yyyymm").agg(
        sum_nulls_as_zero(F.col("firm")).alias("firm_cases"), sum_nulls_as_zero(F.col("suggested")).alias("suggested_cases")
    )


# Jobs: each reads the feeds of one base folder and returns the query's rows.


def order_tracking_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    feeds = Feeds(spark, base_dir)
    return order_tracking(
        feeds["order_lines"], feeds["order_headers"], feeds["invoice_lines"], feeds["shipment_confirmations"],
        feeds["distributor_master"], settings,
    )


def shipment_forecast_job(spark: SparkSession, base_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    feeds = Feeds(spark, base_dir)
    return shipment_forecast(
        inventory.plan_job(spark, base_dir, settings),
        supply.open_orders_job(spark, base_dir, settings),
        supply.actual_shipment_report_job(spark, base_dir, settings),
        feeds["distributor_master"], feeds["product_codes"], settings,
    )
