"""Declared schemas of the raw feeds. Feeds are read with these and never inferred."""

from __future__ import annotations

FEED_SCHEMAS: dict[str, str] = {
    "product_codes": (
        "old_code STRING, new_code STRING, new_description STRING, brand STRING, category STRING, "
        "tons_per_case DOUBLE"
    ),
    "material_master": (
        "sku STRING, sku_description STRING, brand STRING, category STRING, market_segment STRING, "
        "pack_format STRING, net_weight_kg DOUBLE, tons_per_case DOUBLE, pallet_num DOUBLE, pallet_den DOUBLE, "
        "load_ts TIMESTAMP"
    ),
    "distributor_master": (
        "sold_to_code BIGINT, distributor_code STRING, customer_name STRING, country STRING, "
        "country_region STRING, channel STRING, subchannel STRING, "
        "lanes ARRAY<STRUCT<plant: INT, transit_months: INT, transit_days: INT>>, "
        "cover_targets ARRAY<STRUCT<category: STRING, days: DOUBLE>>, load_ts TIMESTAMP"
    ),
    "sellout_daily": (
        "distributor_code STRING, year INT, period STRING, sku STRING, sku_description STRING, brand STRING, "
        "pack_size_g DOUBLE, case_weight_g DOUBLE, promo_flag STRING, channel STRING, subchannel STRING, "
        "cases_mtd DOUBLE, gsv STRING, delta_cases DOUBLE, load_ts TIMESTAMP, load_day DATE, source_file STRING"
    ),
    "sellout_monthly": (
        "distributor_code STRING, year INT, period STRING, product_code STRING, product_description STRING, "
        "brand STRING, pack_size_g DOUBLE, case_weight_g DOUBLE, promo_flag STRING, channel STRING, "
        "subchannel STRING, cases DOUBLE, gsv STRING, load_ts TIMESTAMP, source_file STRING"
    ),
    "demand_forecast": (
        "distributor_code STRING, cycle_year INT, cycle_period STRING, version STRING, product_code STRING, "
        "product_description STRING, brand STRING, pack_size_g DOUBLE, case_weight_g DOUBLE, promo_flag STRING, "
        "channel STRING, subchannel STRING, target_period STRING, cases DOUBLE, load_ts TIMESTAMP, "
        "source_file STRING"
    ),
    "stock_counts": (
        "distributor_code STRING, year INT, period STRING, product_code STRING, product_description STRING, "
        "brand STRING, cases DOUBLE, load_ts TIMESTAMP, source_file STRING"
    ),
    "sales_targets": (
        "distributor_code STRING, year INT, period STRING, brand STRING, cases DOUBLE, load_ts TIMESTAMP, "
        "source_file STRING"
    ),
    "demand_budget": (
        "distributor_code STRING, year INT, month INT, version STRING, product_code STRING, product_description STRING, "
        "brand STRING, cases DOUBLE, load_ts TIMESTAMP, source_file STRING"
    ),
    "risk_entries": (
        "distributor_code STRING, report_year INT, report_period STRING, country STRING, component STRING, "
        "category STRING, entry_class STRING, target_year INT, target_period STRING, amount INT, load_ts TIMESTAMP, "
        "source_file STRING"
    ),
    "shipment_confirmations": (
        "sales_document STRING, shipment_period STRING, category STRING, plant_desc STRING, "
        "distributor_name STRING, distributor_code STRING, bill_to STRING, plant STRING, material STRING, "
        "description STRING, kilos DOUBLE, gsv DOUBLE, cases DOUBLE, po_number BIGINT, billing_doc BIGINT, "
        "invoice_date STRING, transit_time STRING, planned_arrival_year STRING, planned_arrival_period STRING, "
        "eta STRING, arrived STRING, cycle STRING, load_ts TIMESTAMP"
    ),
    "order_headers": (
        "order_no STRING, created_on DATE, requested_on DATE, sold_to STRING, sales_org STRING, "
        "load_ts TIMESTAMP, seq_no BIGINT"
    ),
    "order_lines": (
        "order_no STRING, line_no STRING, material STRING, material_group STRING, plant STRING, cases DOUBLE, "
        "pallet_base_qty DOUBLE, net_weight DOUBLE, weight_unit STRING, reject_code STRING, cancel_flag STRING, "
        "order_type STRING, load_ts TIMESTAMP, seq_no BIGINT"
    ),
    "invoice_lines": (
        "invoice_no STRING, invoice_line STRING, order_no STRING, order_line STRING, billed_on DATE, "
        "cases DOUBLE, sold_to STRING, product_code STRING, material STRING, material_group STRING, "
        "plant STRING, doc_category STRING, load_ts TIMESTAMP, seq_no BIGINT"
    ),
}
