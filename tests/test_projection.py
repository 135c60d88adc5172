"""The stock projection fold against the worked example and a brute-force recurrence."""

import random
from datetime import date

from distriflow.plans.inventory import project_stock, stock_adjustment, stock_cover
from distriflow.settings import RunSettings

SETTINGS = RunSettings(as_of=date(2021, 3, 15), cycle=202103)
LEDGER_SCHEMA = "distributor_code STRING, product_code STRING, yyyymm INT, demand DOUBLE, opening_stock DOUBLE, arrivals DOUBLE, adjustment DOUBLE"
CODES_SCHEMA = "old_code STRING, new_code STRING, new_description STRING, brand STRING, category STRING, tons_per_case DOUBLE"


def _inputs(spark, series):
    """series: list of (dist, product, months[(yyyymm, demand, stock, confirmed, firm)], cma, horizon, days)."""
    ledger, firm, cma, horizon, codes, cover = [], [], [], [], [], []
    for dist, product, months, arrivals_now, h, days in series:
        for ym, demand, stock, confirmed, firm_cases in months:
            ledger.append((dist, product, ym, demand, stock, confirmed, None))
            if firm_cases is not None:
                firm.append((dist, product, ym, firm_cases))
            if ym >= SETTINGS.cycle_yyyymm:
                horizon.append((dist, product, ym, h))
        cma.append((dist, product, arrivals_now))
        codes.append((product, product, "d", "B", f"CAT{product}", 1.0))
        cover.append((dist, f"CAT{product}", days))
    return (
        spark.createDataFrame(ledger, LEDGER_SCHEMA),
        spark.createDataFrame(cma, "distributor_code STRING, product_code STRING, arrivals DOUBLE"),
        spark.createDataFrame(firm, "distributor_code STRING, product_code STRING, arrival_yyyymm INT, cases DOUBLE"),
        spark.createDataFrame(horizon, "distributor_code STRING, product_code STRING, yyyymm INT, horizon INT"),
        spark.createDataFrame(codes, CODES_SCHEMA),
        spark.createDataFrame(cover, "distributor_code STRING, category STRING, cover_days DOUBLE"),
    )


def _project(spark, series):
    ledger, cma, firm, horizon, codes, cover = _inputs(spark, series)
    out = project_stock(ledger, ledger, cma, firm, horizon, codes, cover, SETTINGS)
    return {(r.distributor_code, r.product_code, r.yyyymm): r for r in out.collect()}


WORKED = [
    (
        "D1",
        "P1",
        [
            (202102, 40.0, 100.0, 50.0, None),
            (202103, 60.0, 105.0, None, 20.0),
            (202104, 50.0, None, None, None),
            (202105, 40.0, None, None, 200.0),
            (202106, 60.0, None, None, None),
            (202107, 80.0, None, None, None),
            (202108, 40.0, None, None, None),
            (202109, 100.0, None, None, None),
        ],
        30.0,
        202105,
        30.5,
    )
]


def test_worked_example(spark):
    got = _project(spark, WORKED)
    stock = [got[("D1", "P1", m)].opening_stock for m in range(202103, 202110)]
    arrivals = [got[("D1", "P1", m)].arrivals for m in range(202103, 202110)]
    suggested = [got[("D1", "P1", m)].is_suggested for m in range(202103, 202110)]
    assert stock == [105, 75, 25, 185, 125, 70, 50]
    assert arrivals == [30, 0, 200, -65, 25, 20, 50]
    assert suggested == [False, False, False, True, True, True, True]


def test_adjustment_of_last_month(spark):
    ledger = spark.createDataFrame(
        [("D1", "P1", 202102, 40.0, 100.0, 50.0, None), ("D1", "P1", 202103, 60.0, 105.0, None, None),
         ("D1", "P2", 202103, 1.0, 1.0, None, None)],
        LEDGER_SCHEMA,
    )
    rows = stock_adjustment(ledger, SETTINGS).collect()
    assert [(r.product_code, r.yyyymm, r.adjustment) for r in rows] == [("P1", 202102, -5.0)]


def test_cover_zero_divisor(spark):
    plan = spark.createDataFrame(
        [("D", "P", 202103, 0.0, 5.0, None, None), ("D", "P", 202104, 0.0, 0.0, None, None),
         ("D", "Q", 202103, 0.0, None, None, None), ("D", "R", 202103, 10.0, 20.0, None, None)],
        LEDGER_SCHEMA,
    )
    cover = {(r.product_code, r.yyyymm): r.cover_days for r in stock_cover(plan, SETTINGS).collect()}
    assert cover[("P", 202103)] == 0.0
    assert cover[("P", 202104)] is None
    assert cover[("Q", 202103)] is None
    assert cover[("R", 202103)] == 20.0 / 10.0 * 61


def _brute_force(months, arrivals_now, h, days, window=61):
    """The projection written as a plain loop over one series, months from the cycle on."""
    rows = [m for m in months if m[0] >= SETTINGS.cycle_yyyymm]
    n = len(rows)
    out = []
    for t, (ym, demand, stock, confirmed, firm) in enumerate(rows):
        if t == 0:
            os_t = stock if stock is not None else 0.0
            arr, sug = arrivals_now, False
        else:
            prev = out[-1]
            os_t = None if prev[2] is None or prev[1] is None else prev[1] + max(prev[2], 0.0) - prev[0]
            d1 = rows[t + 1][1] if t + 1 < n else 0.0
            d2 = rows[t + 2][1] if t + 2 < n else 0.0
            need = None if os_t is None or days is None else (d1 + d2) / window * days - (os_t - demand)
            if t <= n - 3:
                arr, sug = (need, True) if ym > h else ((firm or 0.0), False)
            else:
                arr, sug = (firm, False) if firm is not None else (need, True)
        out.append((demand, os_t, arr, sug))
    return [(rows[t][0],) + out[t][1:] for t in range(n)]


def test_matches_brute_force_on_random_series(spark):
    rng = random.Random(7)
    series = []
    for k in range(12):
        start = 202103 if k % 4 else 202104
        months = []
        ym = 202101
        for _ in range(rng.randint(3, 14)):
            firm = rng.choice([None, None, float(rng.randint(-20, 200))])
            stock = rng.choice([None, float(rng.randint(-50, 300))])
            if ym >= start or ym < SETTINGS.cycle_yyyymm:
                months.append((ym, float(rng.randint(0, 120)), stock, None, firm))
            ym = ym + 1 if ym % 100 < 12 else ym + 89
        days = rng.choice([None, 30.5, 45.0])
        series.append((f"D{k % 3}", f"P{k}", months, float(rng.randint(0, 50)), rng.choice([0, 202104, 202106, 202112]), days))
    got = _project(spark, series)
    for dist, product, months, arrivals_now, h, days in series:
        first = min(m[0] for m in months if m[0] >= SETTINGS.cycle_yyyymm)
        now = arrivals_now if first == SETTINGS.cycle_yyyymm else 0.0
        for ym, os_t, arr, sug in _brute_force(months, now, h, days):
            row = got[(dist, product, ym)]
            for a, b in ((row.opening_stock, os_t), (row.arrivals, arr)):
                assert (a is None and b is None) or abs(a - b) < 1e-9, (dist, product, ym, a, b)
            assert row.is_suggested == sug
