"""Budget bridge, reported risks and fiscal periods on made-up rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from distriflow.plans import review, supply
from distriflow.settings import RunSettings
from distriflow.sources import curate
from distriflow.sources.schemas import FEED_SCHEMAS

SETTINGS = RunSettings(as_of=date(2026, 7, 15))
CODES = "old_code STRING, new_code STRING, new_description STRING, brand STRING, category STRING, tons_per_case DOUBLE"
MONTHLY = "distributor_code STRING, year INT, period INT, product_code STRING, cases DOUBLE"
FORECAST = (
    "distributor_code STRING, cycle_year INT, cycle_period INT, version STRING, product_code STRING, target_yyyymm INT, "
    "cases DOUBLE, load_ts TIMESTAMP"
)


def plain_bridge(products):
    """Parts of the gap from (demand, budget, weight) of each product."""
    same = [p for p in products if p[0] and p[1]]
    cases, planned, planned_tons = sum(d for d, _, _ in same), sum(b for _, b, _ in same), sum(b * w for _, b, w in same)
    volume = (cases - planned) * planned_tons / planned if planned else 0.0
    mix = sum(d * w for d, _, w in same) - planned_tons - volume
    return volume, mix, sum(d * w for d, b, w in products if not b), -sum(b * w for d, b, w in products if not d)


def test_parts_add_up_to_the_difference(spark):
    months = {3: [(10.0, 8.0, 0.5), (20.0, 40.0, 0.1), (3.0, 0.0, 0.7), (0.0, 6.0, 0.2)], 4: [(0.0, 5.0, 0.4)], 5: [(2.0, 0.0, 0.3)]}
    codes, sold, planned = [("none", "none", "d", "B", "C", None)], [("D1", 2026, 3, "none", 900.0)], []
    for month, products in months.items():
        for k, (demand, budget, weight) in enumerate(products):
            code = f"P{month}{k}"
            codes.append((code, code, "d", "B", "C", weight))
            sold += [("D1", 2026, month, code, demand / 2)] * 2 if demand else []
            planned += [("D1", 2026, month, "V1", code, None, "b", budget, datetime(2026, 2, 1), "new.csv")] if budget else []
    planned.append(("d1 ", 2026, 3, "V2", "P30", None, "b", 999.0, datetime(2026, 1, 1), "old.csv"))
    budget = curate.curate_budget(spark.createDataFrame(planned, FEED_SCHEMAS["demand_budget"]))
    inputs = spark.createDataFrame(sold, MONTHLY), spark.createDataFrame([], FORECAST)
    products = spark.createDataFrame(codes, CODES)
    found = {row.yyyymm % 100: row for row in review.budget_bridge(*inputs, budget, products, SETTINGS).collect()}
    assert sorted(found) == [3, 4, 5]
    for month, rows in months.items():
        row = found[month]
        parts = (row.volume, row.mix, row.new_products, row.dropped_products)
        assert all(abs(a - b) < 1e-5 for a, b in zip(parts, plain_bridge(rows)))
        assert abs(sum(parts) - row.difference) < 1e-5 and abs(row.demand_tons - row.budget_tons - row.difference) < 1e-5
    compared = review.scenario_comparison(*inputs, products, SETTINGS, budget).where("comparison = 'budget'").collect()
    assert abs(sum(row.difference for row in compared) - sum(row.difference for row in found.values())) < 1e-5


def test_a_report_holds_until_the_next_one(spark):
    def entry(distributor, report, amount, received=1, target="P9", category="TEA"):
        return (distributor, 2026, f"P{report}", "Mali", " price ", category, "Risk", 2026, target, amount, datetime(2026, report, received), f"{received}.csv")

    rows = [
        entry("D1", 3, -5), entry("D1", 3, -7, 2), entry("d1 ", 3, -7, 2), entry("D1", 5, -1), entry("D2", 4, -100),
        entry("D2", 4, None), entry("D2", 4, -9, target="year"), entry("D3", 7, 4, category=None),
    ]
    found = review.risk_opportunity_summary(curate.curate_risks(spark.createDataFrame(rows, FEED_SCHEMAS["risk_entries"])), SETTINGS)
    values = {(row.known_yyyymm % 100, row.category): row.value for row in found.collect()}
    assert values == {(3, "TEA"): -14, (4, "TEA"): -114, (5, "TEA"): -101, (6, "TEA"): -101, (7, "TEA"): -101, (7, None): 4}
    assert {(row.component, row.entry_class, row.yyyymm) for row in found.collect()} == {("PRICE", "RISK", 202609)}


def plain_periods(first, last):
    """Start of each fiscal period by counting weeks from the Monday nearest to 1 January."""
    starts = {}
    for year in range(first, last + 1):
        begin, end = (min((date(y, 1, 1) + timedelta(d) for d in range(-3, 4)), key=lambda day: day.weekday()) for y in (year, year + 1))
        for period, weeks in enumerate((4, 4, 5) * 4, 1):
            starts[year, period] = (begin, end - timedelta(1) if period == 12 else begin + timedelta(7 * weeks - 1))
            begin += timedelta(7 * weeks)
    return starts


def test_no_invoiced_cases_are_lost(spark, small_dir):
    periods = supply.fiscal_period_shipments_job(spark, small_dir).agg({"cases": "sum"}).first()[0]
    assert abs(periods - supply.actual_shipment_report_job(spark, small_dir).agg({"cases": "sum"}).first()[0]) < 1e-6
