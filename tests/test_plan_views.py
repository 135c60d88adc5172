"""Other views of the plan, over a few made-up plan rows and worked out by hand or by plain loops."""

from __future__ import annotations

import random

import pytest

from distriflow.functions.periods import yyyymm_range
from distriflow.plans import inventory
from distriflow.sources.schemas import FEED_SCHEMAS

PLAN = (
    "distributor_code STRING, product_code STRING, yyyymm INT, demand DOUBLE, opening_stock DOUBLE, arrivals DOUBLE, "
    "adjustment DOUBLE, is_suggested BOOLEAN, cover_days DOUBLE, tons_per_case DOUBLE"
)
MONTHS = yyyymm_range(202607, 202712)
rng = random.Random(5)


@pytest.fixture(scope="module")
def plan_rows():
    rows = [
        ("D1", "P1", 202601, 5.0, 1.0, 0.0, None, False, 3.0, 0.5), ("D1", "P1", 202602, 5.0, -2.0, 0.0, None, False, 3.0, 0.5),
        ("D1", "P1", 202607, 9.0, -4.0, 2.0, 0.0, False, None, 0.5), ("D1", "P1", 202609, None, 4.0, 2.0, 1.0, False, 8.0, 0.5),
        ("D1", "P2", 202608, 3.0, None, 1.0, 0.0, False, 7.0, None), ("D1", "P3", 202606, 3.0, 8.0, 1.0, 0.0, False, 7.0, 0.0),
    ]
    for month in MONTHS:
        if month != 202611:
            rows.append(("D2", "P1", month, float(rng.randint(0, 50)), float(rng.randint(-20, 90)), float(rng.randint(0, 60)), 0.0, month > 202609, 5.0, 0.5))
    return rows


@pytest.fixture(scope="module")
def plan(spark, plan_rows):
    return spark.createDataFrame(plan_rows, PLAN)


def test_every_series_has_all_months(plan, plan_rows):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in inventory.densify_months(plan).collect()}
    real = {row[:3]: (*row[3:7], row[8], False) for row in plan_rows}
    series = {row[:2] for row in plan_rows if row[2] >= 202607}
    assert ("D1", "P3") not in series
    assert found == {(*s, m): real.get((*s, m), (0.0, 0.0, 0.0, 0.0, None, True)) for s in series for m in MONTHS}


def test_months_side_by_side(plan):
    dense = inventory.densify_months(plan)
    rows = dense.collect()
    wide = {(r.distributor_code, r.product_code, r.measure): r.monthly_values for r in inventory.plan_month_pivot(dense).collect()}
    assert len(wide) == 3 * 5
    for (distributor, product, measure), values in wide.items():
        series = sorted((r for r in rows if (r.distributor_code, r.product_code) == (distributor, product)), key=lambda r: r.yyyymm)
        assert values == [r[measure] for r in series]


def test_weight_needs_a_factor(plan):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in inventory.plan_in_weight(plan).collect()}
    assert found["D1", "P1", 202607] == (True, 4.5, -2.0, 1.0) and found["D1", "P1", 202609] == (True, None, 2.0, 1.0)
    assert found["D1", "P2", 202608] == (False, 3.0, None, 1.0) and found["D1", "P3", 202606] == (False, 3.0, 8.0, 1.0)


def test_risk_counts_negative_stock_as_none(plan):
    found = {tuple(r)[:3]: r.risk for r in inventory.demand_risk(plan).collect()}
    assert ("D1", "P1", 202601) not in found and found["D1", "P1", 202602] == 5.0 and found["D1", "P1", 202607] == 9.0
    assert found["D1", "P1", 202609] is None and found["D1", "P2", 202608] is None and found["D1", "P3", 202606] == 0.0


def test_floored_stock_equals_a_plain_loop(spark, plan, plan_rows):
    codes = spark.createDataFrame([("P1", "P1", "d", "B", "SNACKS", 0.5)], FEED_SCHEMAS["product_codes"])
    targets = spark.createDataFrame([("D2", "SNACKS", 45.0)], "distributor_code STRING, category STRING, cover_days DOUBLE")
    rows = inventory.project_stock_floored(inventory.densify_months(plan), plan, codes, targets).where("distributor_code = 'D2'").collect()
    given = {row[2]: row for row in plan_rows if row[0] == "D2"}
    demand = [given[m][3] if m in given else 0.0 for m in MONTHS] + [0.0, 0.0]
    stock, arrivals = [given[202607][4]], [given[202607][5]]
    for t, month in enumerate(MONTHS[1:], 1):
        stock.append(max(0.0, stock[-1] + arrivals[-1] - demand[t - 1]))
        row = given.get(month)
        suggested = max(0.0, (demand[t] + demand[t + 1]) / 61 * 45 - (stock[t] - demand[t + 2]))
        arrivals.append(0.0 if row is None else suggested if row[7] else row[5])
    stock.append(0.0)
    for t, r in enumerate(sorted(rows, key=lambda r: r.yyyymm)):
        need = demand[t] + demand[t + 1]
        expected = (demand[t], stock[t], arrivals[t], stock[t] + arrivals[t] - demand[t] - stock[t + 1], stock[t] / need * 61 if need else 0.0)
        assert (r.demand, r.opening_stock, r.arrivals, r.adjustment, r.cover_days) == pytest.approx(expected)
    assert len(rows) == len(MONTHS)
