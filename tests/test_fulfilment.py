"""Orders followed to their arrival and the shipments that the plan asks for, over small made-up rows."""

from datetime import date, datetime

import pytest

from distriflow.plans.fulfilment import shipment_forecast
from distriflow.sources.schemas import FEED_SCHEMAS

PLAN = "distributor_code STRING, product_code STRING, yyyymm INT, arrivals DOUBLE, is_suggested BOOLEAN"
ORDERS = "distributor_code STRING, sku STRING, plant INT, ship_date DATE, cases DOUBLE"
SHIPMENTS = "distributor_code STRING, product_code STRING, plant STRING, billed_on DATE"


@pytest.fixture(scope="module")
def masters(spark):
    def feed(name, rows):
        schema = spark.createDataFrame([], FEED_SCHEMAS[name]).schema
        return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)

    def lane(plant, months):
        return {"plant": plant, "transit_months": months, "transit_days": None}

    loaded = datetime(2026, 1, 1)
    distributors = feed("distributor_master", [
        {"sold_to_code": 1, "distributor_code": "D1", "lanes": [lane(10, 3), lane(20, 1)], "load_ts": loaded},
        {"sold_to_code": 2, "distributor_code": " d1", "lanes": [lane(10, 2), lane(30, None)], "load_ts": loaded},
        {"sold_to_code": 3, "distributor_code": "D2", "lanes": [], "load_ts": loaded},
    ])
    codes = feed("product_codes", [{"old_code": "OLD000", "new_code": "P1000"}, {"old_code": "P1000", "new_code": "P1000"}, {"old_code": "P2000", "new_code": "P2000"}])
    return distributors, codes


def forecast(spark, masters, plan=(), orders=(), shipments=()):
    rows = shipment_forecast(
        spark.createDataFrame(list(plan), PLAN), spark.createDataFrame(list(orders), ORDERS), spark.createDataFrame(list(shipments), SHIPMENTS), *masters
    ).collect()
    found = {(r.distributor_code, r.product_code, r.plant, r.ship_yyyymm): (r.firm_cases, r.suggested_cases) for r in rows}
    assert len(found) == len(rows)
    return found


def test_suggestions_leave_from_the_usual_plant_in_time(spark, masters):
    plan = [
        ("D1", "P1000", 202601, 5.0, True), ("D1", "P1000", 202602, 7.0, True), ("D1", "P1000", 202603, 9.0, False), ("D1", "P1000", 202604, 0.0, True),
        ("D1", "P2000", 202609, 4.0, True), ("D2", "P1000", 202609, 3.0, True),
    ]
    # Plant 99 sent last but no longer supplies the distributor; two plants sent on the same day.
    shipments = [
        ("D1", "OLD000", "0010", date(2026, 5, 2)), ("D1", "P1000", "20", date(2026, 5, 2)), ("D1", "P1000", "99", date(2026, 6, 2)),
        ("D1", "P1000", "20", date(2026, 4, 2)), ("D1", "UNKNOWN", "10", date(2026, 7, 2)), (None, "P2000", "10", None),
    ]
    assert forecast(spark, masters, plan, (), shipments) == {
        ("D1", "P1000", 10, 202511): (0.0, 5.0), ("D1", "P1000", 10, 202512): (0.0, 7.0),
        ("D1", "P2000", 20, 202608): (0.0, 4.0), ("D2", "P1000", None, None): (0.0, 3.0),
    }


def test_firm_orders_meet_suggestions_in_one_row(spark, masters):
    orders = [
        ("D1", "OLD123", 20, date(2026, 8, 9), 2.0), ("D1", "P1777", 20, date(2026, 8, 1), None), ("D1", "P1777", 20, None, 1.0), ("D1", "NEW777", 20, None, 8.0),
    ]
    assert forecast(spark, masters, [("D1", "P1000", 202609, 4.0, True)], orders) == {
        ("D1", "P1000", 20, 202608): (2.0, 4.0), ("D1", "P1000", 20, None): (1.0, 0.0)
    }
    assert forecast(spark, masters) == {}
