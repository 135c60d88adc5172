"""Edge cases of the building blocks, on small rows built here."""

import os
import tempfile
from datetime import date, datetime

from pyspark.sql import functions as F

from distriflow.functions.codes import sku_to_product, strip_leading_zeros
from distriflow.functions.periods import parse_period_label, shift_months
from distriflow.operators.latest import current_records, newest_upload_rows, rows_at_group_max
from distriflow.operators.mapping import code_map
from distriflow.plans import sales, supply
from distriflow.settings import EXEMPT_PLANTS, RunSettings
from distriflow.sources.feeds import read_feed
from distriflow.sources.sinks import read_table, replace_partitions
from tests.feeds import write_feed

CODES = "old_code STRING, new_code STRING, new_description STRING, brand STRING, category STRING, tons_per_case DOUBLE"


def test_one_hop_mapping(spark):
    codes = spark.createDataFrame([("A", "B", "b", "X", "C", 1.0), ("B", "C", "c", "X", "C", 1.0), ("C", "C", "c", "X", "C", 1.0)], CODES)
    mapping = {r.code: r.current_code for r in code_map(codes).collect()}
    assert [mapping.get(c) for c in ("A", "B", "C", "Z")] == ["B", "B", "C", None]


def test_smallest_successor_wins(spark):
    codes = spark.createDataFrame([("O", "N2", "x", None, None, None), ("O", "N1", "y", None, None, None)], CODES)
    assert {r.code: r.current_code for r in code_map(codes).collect()}["O"] == "N1"


def test_sku_to_product_plants(spark):
    df = spark.createDataFrame([("1000007123", "4101"), ("1000007123", "5919"), ("1000007123", None), ("1000007123", "x")], "sku STRING, plant STRING")
    got = [r.p for r in df.select(sku_to_product(F.col("sku"), F.col("plant"), EXEMPT_PLANTS).alias("p")).collect()]
    assert got == ["1000007000", "1000007123", "1000007000", "1000007000"]


def test_strip_leading_zeros(spark):
    df = spark.createDataFrame([("000000001000007123",), ("000",), ("120",)], "m STRING")
    assert [r.s for r in df.select(strip_leading_zeros(F.col("m")).alias("s")).collect()] == ["1000007123", "0", "120"]


def test_period_labels(spark):
    df = spark.createDataFrame(
        [("P72026",), ("P122026",), ("P132026",), ("7-2026",), (None,), (" P012027 ",), ("P 72026",), ("PX2026",)], "t STRING"
    )
    got = [r.m for r in df.select(parse_period_label(F.col("t")).alias("m")).collect()]
    assert got == [202607, 202612, None, None, None, 202701, None, None]


def test_month_shift_carries_years(spark):
    df = spark.createDataFrame([(202111, 3), (202201, -1), (202112, 1), (202601, -13)], "m INT, n INT")
    got = [r.s for r in df.select(shift_months(F.col("m"), F.col("n")).alias("s")).collect()]
    assert got == [202202, 202112, 202201, 202412]


def test_ties_on_newest_day_all_stay(spark):
    df = spark.createDataFrame(
        [("D", "S", 1, date(2026, 1, 5), "C1"), ("D", "S", 1, date(2026, 1, 5), "C2"), ("D", "S", 1, date(2026, 1, 4), "C1")],
        "d STRING, sku STRING, p INT, load_day DATE, channel STRING",
    )
    assert rows_at_group_max(df, ["d", "sku", "p"], "load_day").count() == 2


def test_newest_upload_keeps_repeats_and_breaks_ties_by_name(spark):
    t = datetime(2026, 1, 1, 8)
    df = spark.createDataFrame(
        [("D", t, "F1", 1.0), ("D", t, "F2", 2.0), ("D", t, "F2", 2.0), ("E", datetime(2025, 1, 1), "F0", 3.0)],
        "d STRING, load_ts TIMESTAMP, source_file STRING, v DOUBLE",
    )
    kept = sorted((r.d, r.source_file) for r in newest_upload_rows(df, ["d"]).collect())
    assert kept == [("D", "F2"), ("D", "F2"), ("E", "F0")]


def test_current_record_counts_versions(spark):
    df = spark.createDataFrame(
        [("O1", "10", datetime(2026, 1, 1), 1, "a"), ("O1", "10", datetime(2026, 1, 2), 1, "b"), ("O1", "10", datetime(2026, 1, 2), 0, "c")],
        "order_no STRING, line_no STRING, load_ts TIMESTAMP, seq_no INT, v STRING",
    )
    (row,) = current_records(df, ["order_no", "line_no"], count_as="versions").collect()
    assert (row.v, row.versions) == ("b", 3)


def _erp_feeds(spark, folder):
    created = date(2026, 6, 1)
    write_feed(spark, folder, "order_headers", [
        {"order_no": o, "created_on": created, "requested_on": date(2026, 8, 20), "sold_to": "0000000001",
         "sales_org": "S1", "load_ts": datetime(2026, 6, 1), "seq_no": 1}
        for o in ("0000000001", "0000000002")
    ])
    line = {"material": "000000001000007123", "material_group": "g", "plant": "4101", "cases": 5.0, "pallet_base_qty": 10.0,
            "net_weight": 1.0, "weight_unit": "KG", "reject_code": "", "cancel_flag": "", "order_type": "ZOR", "seq_no": 1}
    write_feed(spark, folder, "order_lines", [
        # Order 1, line 10: newest version rejected, older one valid.
        {**line, "order_no": "0000000001", "line_no": "000010", "load_ts": datetime(2026, 6, 1)},
        {**line, "order_no": "0000000001", "line_no": "000010", "load_ts": datetime(2026, 6, 2), "reject_code": "Z2"},
        # Order 2: two lines, one of them invoiced.
        {**line, "order_no": "0000000002", "line_no": "000010", "load_ts": datetime(2026, 6, 1)},
        {**line, "order_no": "0000000002", "line_no": "000020", "load_ts": datetime(2026, 6, 1)},
    ])
    write_feed(spark, folder, "invoice_lines", [{
        "invoice_no": "90000001", "invoice_line": "10", "order_no": "0000000002", "order_line": "000020",
        "billed_on": date(2026, 6, 5), "cases": 5.0, "sold_to": "0000000001", "product_code": "1000007000",
        "material": "000000001000007123", "material_group": "g", "plant": "4101", "doc_category": "M",
        "load_ts": datetime(2026, 6, 5), "seq_no": 1,
    }])
    write_feed(spark, folder, "distributor_master", [{
        "sold_to_code": 1, "distributor_code": "D1", "country": "C", "country_region": "R", "channel": "c", "subchannel": "s",
        "lanes": [{"plant": 4101, "transit_months": 3, "transit_days": 20}], "cover_targets": [], "load_ts": datetime(2026, 1, 1),
    }])
    write_feed(spark, folder, "material_master", [{
        "sku": "1000007123", "sku_description": "d", "brand": "b", "market_segment": "Core", "pack_format": "p",
        "net_weight_kg": 1.0, "tons_per_case": 0.1, "pallet_num": 1.0, "pallet_den": 4.0, "load_ts": datetime(2026, 1, 1),
    }])
    write_feed(spark, folder, "shipment_confirmations", [])
    write_feed(spark, folder, "product_codes", [])


def test_open_orders_rules(spark):
    folder = tempfile.mkdtemp(prefix="erp-feeds-")
    _erp_feeds(spark, folder)
    assert supply.open_orders_job(spark, folder).count() == 0
    (row,) = supply.invoices_in_transit_job(spark, folder).collect()
    assert (row.arrival_yyyymm, row.transit_months) == (202609, 3)


def test_firm_horizon_shared_by_transit(spark):
    feed = spark.createDataFrame(
        [("D", "X", "P+2", 5.0, 202104), ("D", "Y", "P+2", 5.0, 202106), ("D", "Z", "P+1", 5.0, 202103)],
        "distributor_code STRING, product_code STRING, transit STRING, cases DOUBLE, arrival_yyyymm INT",
    )
    codes = spark.createDataFrame([(c, c, c, "b", "c", 1.0) for c in "XYZ"], CODES)
    got = {r.product_code: r.firm_horizon_yyyymm for r in supply.firm_order_horizon(feed, codes).collect()}
    assert got == {"X": 202106, "Y": 202106, "Z": 202103}


def test_booking_month_before_cycle(spark):
    folder = tempfile.mkdtemp(prefix="conf-feeds-")
    _erp_feeds(spark, folder)
    write_feed(spark, folder, "shipment_confirmations", [{
        "sales_document": " 1 ", "bill_to": "1", "plant": "4101", "material": "1000007123", "cases": 2.0,
        "billing_doc": 7, "cycle": "202201", "load_ts": datetime(2022, 1, 3),
    }])
    (row,) = supply.stamp_confirmations_job(spark, folder).collect()
    assert (row.cycle, row.booked_yyyymm, row.sales_document) == (202201, 202112, "1")


def test_december_is_prior_month_of_january(spark):
    daily = spark.createDataFrame(
        [("D", 2021, 12, "S", 10.0, date(2021, 12, 31))],
        "distributor_code STRING, year INT, period INT, sku STRING, cases_mtd DOUBLE, load_day DATE",
    )
    labels = spark.createDataFrame([("S", "B", "C", 1.0, False)], "sku STRING, brand STRING, category STRING, tons_per_case DOUBLE, is_overlay BOOLEAN")
    geography = spark.createDataFrame([("D", "X", "R")], "distributor_code STRING, country STRING, country_region STRING")
    (row,) = sales.prior_month(daily, labels, geography, RunSettings(as_of=date(2022, 1, 10))).collect()
    assert (row.yyyymm, row.prior_month_volume) == (202201, 10.0)


def test_upload_at_cutoff_is_in_two_logs(spark):
    folder = tempfile.mkdtemp(prefix="log-feeds-")
    write_feed(spark, folder, "sellout_daily", [{
        "distributor_code": "d1", "year": 2026, "period": "5", "sku": "S", "load_ts": datetime(2026, 5, 14, 9, 30),
        "load_day": date(2026, 5, 14), "source_file": "DAILY_SELLOUT_1",
    }])
    raw = read_feed(spark, folder, "sellout_daily")
    for day in (14, 15):
        (row,) = sales.upload_log(raw, RunSettings(as_of=date(2026, 5, day))).collect()
        assert row.shown_ts == datetime(2026, 5, 14, 13, 30) and row.distributor_code == "D1"
    assert sales.upload_log(raw, RunSettings(as_of=date(2026, 5, 16))).count() == 0


def test_reupload_replaces_only_its_partition(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-parts-"), "t")
    schema = "k STRING, v INT, p STRING"
    first = spark.createDataFrame([("a", 1, "P1"), ("b", 2, "P1"), ("c", 3, "P2")], schema)
    replace_partitions(first, path, ["p"])
    replace_partitions(first, path, ["p"])
    assert read_table(spark, path, schema).count() == 3
    replace_partitions(spark.createDataFrame([("a", 9, "P1")], schema), path, ["p"])
    got = sorted((r.k, r.v, r.p) for r in read_table(spark, path, schema).collect())
    assert got == [("a", 9, "P1"), ("c", 3, "P2")]


def test_ranked_order_and_text_helpers(spark):
    from distriflow.functions.codes import format_percent, title_case
    from distriflow.operators.ordering import order_by_ranking

    df = spark.createDataFrame([("B",), ("Z",), ("A",), ("C",)], "r STRING")
    assert [r.r for r in order_by_ranking(df, "r", ["C", "A"]).collect()] == ["C", "A", "B", "Z"]
    text = spark.createDataFrame([("  west   africa ", 0.12345), ("KSA", None)], "t STRING, v DOUBLE")
    got = text.select(title_case(F.col("t"), ["KSA"]).alias("t"), format_percent(F.col("v")).alias("v")).collect()
    assert [(r.t, r.v) for r in got] == [("West Africa", "0.12%"), ("KSA", "0.00%")]


def test_csv_feed_with_declared_schema(spark):
    from distriflow.sources.feeds import read_feed_csv

    folder = tempfile.mkdtemp(prefix="csv-feeds-")
    with open(os.path.join(folder, "TARGETS_1.csv"), "w") as handle:
        handle.write("distributor_code,year,period,brand,cases,load_ts,source_file\nD1,2026,P3,Brand,1.5,2026-03-01 08:00:00,TARGETS_1\n")
    with open(os.path.join(folder, "OTHER.csv"), "w") as handle:
        handle.write("x\n1\n")
    (row,) = read_feed_csv(spark, folder, "sales_targets", "*TARGETS*.csv").collect()
    assert (row.distributor_code, row.year, row.period, row.cases) == ("D1", 2026, "P3", 1.5)


def test_transit_time_is_measured_per_route(spark):
    line = "bill_to STRING, plant STRING, sales_document STRING, billing_doc LONG, material STRING, invoice_date STRING, arrived STRING, load_ts TIMESTAMP"
    may = lambda day: datetime(2026, 5, day, 12)
    rows = [
        ("7", "10", "a", 1, "m", "03.05.2026", "N", may(5)),
        ("7", "10", "a ", 1, "m", "01.05.2026", " yes", may(11)),
        ("7", "10", "a", 1, "m", "01.05.2026", "Y", may(20)),
        ("7", "10", "b", 2, "m", "01.05.2026", "Y", may(16)),
        ("7", "10", "c", 3, "m", "09.05.2026", "Y", may(8)),
        ("7", "10", "d", 4, "m", "no date", "Y", may(8)),
        ("8", "10", "e", 5, "m", "01.05.2026", None, may(8)),
        ("x", "10", "f", 6, "m", "01.05.2026", "Y", may(8)),
    ]
    confirmations = spark.createDataFrame(rows + rows[:2], line)
    lanes = "sold_to_code LONG, lanes ARRAY<STRUCT<plant: INT, transit_months: INT, transit_days: INT>>"
    master = spark.createDataFrame([(7, [(10, 1, None), (10, 1, 9), (10, 1, 30), (11, 1, 2)]), (8, [])], lanes)
    found = {r.bill_to_code: tuple(r)[1:] for r in supply.transit_time_review(confirmations, master).collect()}
    assert found == {7: (10, 4, 2, 12.5, 9, 3.5), 8: (10, 1, 0, None, None, None)}
