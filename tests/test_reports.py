"""Daily sales and demand review over small made-up feeds."""

import tempfile
from datetime import date, datetime

import pytest

from distriflow.plans import review, sales
from distriflow.settings import RunSettings
from tests.feeds import write_feed


def _ts(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, 8, 0, 0)


@pytest.fixture(scope="module")
def sales_dir(spark):
    folder = tempfile.mkdtemp(prefix="sales-feeds-")
    snapshots = [(date(2021, 4, 10), 60.0), (date(2021, 4, 30), 200.0), (date(2021, 5, 5), 40.0), (date(2021, 5, 10), 100.0)]
    daily = []
    for day, cases in snapshots:
        base = {
            "distributor_code": "d1 ", "year": 2021, "period": str(day.month), "sku": "1000007123 ", "brand": "x",
            "channel": "C", "subchannel": "S", "cases_mtd": cases, "load_ts": _ts(day), "load_day": day,
            "source_file": f"DAILY_SELLOUT_D1_{day.isoformat()}",
        }
        daily.append(base)
    write_feed(spark, folder, "sellout_daily", daily)
    write_feed(spark, folder, "material_master", [{
        "sku": "1000007123", "sku_description": "Biscuits", "brand": "Brand A", "category": "SNACKS",
        "market_segment": "Core", "tons_per_case": 0.5, "load_ts": datetime(2021, 1, 1),
    }])
    write_feed(spark, folder, "distributor_master", [{
        "sold_to_code": 1, "distributor_code": "D1", "country": "C1", "country_region": "R1", "channel": "C",
        "subchannel": "S", "lanes": [], "cover_targets": [], "load_ts": datetime(2021, 1, 1),
    }])
    write_feed(spark, folder, "sales_targets", [
        {"distributor_code": "D1", "year": 2021, "period": f"P{m}", "brand": " brand a", "cases": t,
         "load_ts": datetime(2021, 1, 1), "source_file": "TARGETS_D1"}
        for m, t in ((4, 120.0), (5, 150.0), (6, 130.0))
    ])
    return folder


SALES_SETTINGS = RunSettings(as_of=date(2021, 5, 11))


def test_attainment_row(spark, sales_dir):
    rows = {r.yyyymm: r for r in sales.sales_attainment_job(spark, sales_dir, SALES_SETTINGS).collect() if not r.is_overlay}
    may = rows[202105]
    assert (may.sales_volume, may.prior_month_volume, may.prior_mtd_volume) == (50.0, 100.0, 30.0)
    assert (may.days_in_month, may.days_gone, may.days_remaining) == (31, 10, 20)
    assert (may.attainment, may.balance_to_go, may.required_run_rate) == (0.33, 100.0, 5.0)
    assert rows[202106].days_remaining == 30 and rows[202104].days_remaining == 0


def test_quarter_progress(spark, sales_dir):
    rows = {r.yyyymm: r for r in sales.quarter_year_progress_job(spark, sales_dir, SALES_SETTINGS).collect()}
    may = rows[202105]
    assert (may.quarter_target, may.qtd_achieved, may.q_pct_to_go, may.q_remaining_days) == (400.0, 150.0, 62.5, 50)


def test_rollup_levels_reconcile(spark, sales_dir):
    rows = sales.sales_report_rollup_job(spark, sales_dir, SALES_SETTINGS).collect()
    levels = {r.report_level: r for r in rows}
    assert set(levels) == {"total", "region", "country", "category", "brand"}
    assert len({r.sales_volume for r in rows}) == 1


@pytest.fixture(scope="module")
def review_dir(spark):
    folder = tempfile.mkdtemp(prefix="review-feeds-")
    monthly = [
        {"distributor_code": "D1", "year": 2021, "period": str(m), "product_code": "P1", "brand": "B", "channel": "C",
         "subchannel": "S", "cases": 10.0 * m, "load_ts": datetime(2021, m, 28), "source_file": f"MONTHLY_SELLOUT_{m}",
         "pack_size_g": 1.0, "promo_flag": "NON PROMO"}
        for m in range(1, 7)
    ]
    write_feed(spark, folder, "sellout_monthly", monthly)
    forecast = []

    def add(cycle: int, months: range, cases: float):
        for m in months:
            forecast.append({
                "distributor_code": "D1", "cycle_year": 2021, "cycle_period": str(cycle), "version": "1",
                "product_code": "P1", "target_period": f"P{m}2021", "cases": cases,
                "load_ts": datetime(2021, cycle, 2), "source_file": f"FORECAST_{cycle}",
            })

    add(7, range(7, 13), 70.0)
    add(6, range(6, 13), 65.0)
    for c in range(1, 6):
        add(c, range(c, c + 1), 25.0)
    write_feed(spark, folder, "demand_forecast", forecast)
    write_feed(spark, folder, "product_codes", [
        {"old_code": "P1", "new_code": "P1", "new_description": "p", "brand": "B", "category": "C", "tons_per_case": 1.0}
    ])
    return folder


REVIEW_SETTINGS = RunSettings(as_of=date(2021, 7, 15))


def _by_month(rows):
    return {r.yyyymm: r.delta for r in rows}


def test_demand_delta_example(spark, review_dir):
    got = _by_month(review.demand_delta_job(spark, review_dir, REVIEW_SETTINGS).collect())
    assert [got[202100 + m] for m in range(1, 7)] == [10, -5, 5, 15, 25, -5]
    assert all(got[202100 + m] == 5 for m in range(7, 13))


def test_matched_variants(spark, review_dir):
    rolling = _by_month(review.demand_delta_matched_job(spark, review_dir, REVIEW_SETTINGS).collect())
    ytd = _by_month(review.demand_delta_matched_ytd_job(spark, review_dir, REVIEW_SETTINGS).collect())
    assert 202101 not in rolling and rolling[202102] == -5
    assert ytd[202101] == -15


def test_summaries(spark, review_dir):
    (ytd,) = review.ytd_vs_ytg_job(spark, review_dir, REVIEW_SETTINGS).collect()
    (rate,) = review.run_rate_comparison_job(spark, review_dir, REVIEW_SETTINGS).collect()
    assert (ytd.ytd_avg, ytd.ytg_avg, ytd.difference) == (35, 70, -35)
    assert (rate.last4_avg, rate.next4_avg, rate.difference) == (45, 70, -25)


def test_january_has_no_ytd_rows(spark, review_dir):
    january = RunSettings(as_of=date(2021, 1, 15))
    assert review.ytd_vs_ytg_job(spark, review_dir, january).count() == 0
