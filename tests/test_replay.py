"""Planning cycles replayed in order on made-up feeds."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from distriflow.plans import inventory
from distriflow.settings import RunSettings
from tests.feeds import write_empty, write_feed
from tests.uploads import folders

CYCLES = [202602, 202603]


def test_later_data_changes_no_earlier_cycle(spark, tmp_path):
    feeds, settings = str(tmp_path / "feeds"), RunSettings(as_of=date(2026, 3, 15), output_dir=str(tmp_path / "out"))
    common = {"distributor_code": "D1", "product_code": "1000001000", "year": 2026}
    write_empty(spark, feeds, "shipment_confirmations", "order_headers", "order_lines", "invoice_lines", "material_master")
    write_feed(spark, feeds, "distributor_master", [{"sold_to_code": 1, "distributor_code": "D1", "lanes": [(1, 1, 30)], "cover_targets": [("C", 30.0)]}])
    write_feed(spark, feeds, "product_codes", [{"old_code": "1000001000", "new_code": "1000001000", "new_description": "d", "brand": "B", "category": "C"}])

    def upload(table, month, received, cases, **more):
        return table, common | {"period": str(month), "cases": cases, "load_ts": received, "source_file": f"{received}.csv"} | more

    def forecast(cycle, target, cases):
        return upload("demand_forecast", cycle, datetime(2026, cycle, 2), cases, cycle_year=2026, cycle_period=str(cycle), version="1", target_period=f"P{target}2026")

    known = [upload("stock_counts", m, datetime(2026, m, 3), s) for m, s in ((1, 50.0), (2, 30.0), (3, 25.0))]
    known += [upload("sellout_monthly", m, datetime(2026, m + 1, 1), 10.0 * m) for m in (1, 2)]
    known += [forecast(cycle, target, 5.0 + target) for cycle in (2, 3) for target in range(cycle, 7)]
    # One arrival in January and February each, so that movements can be explained.
    arrival = {"bill_to": "1", "plant": "1", "material": "1000001234", "cases": 4.0, "arrived": "Y", "planned_arrival_year": "2026", "invoice_date": "01.01.2026"}
    confirmations = [arrival | {"planned_arrival_period": str(m), "cycle": f"20260{m}", "load_ts": datetime(2026, m, 1), "sales_document": str(m)} for m in (1, 2)]

    def plans(rows):
        for table in ("stock_counts", "sellout_monthly", "demand_forecast"):
            write_feed(spark, feeds, table, [row for name, row in rows if name == table])
        write_feed(spark, feeds, "shipment_confirmations", confirmations)
        found = inventory.replay_planning_cycles_job(spark, feeds, settings, CYCLES).drop("arrivals").collect()
        assert len({(r.cycle_yyyymm, r.yyyymm) for r in found}) == len(found)
        return {cycle: {r.yyyymm: r for r in found if r.cycle_yyyymm == cycle} for cycle in CYCLES}

    first = plans(known)
    assert first[202602][202601].cycle_label == "2+10" and sorted(first[202603]) == [202601, 202602, 202603, 202604, 202605, 202606]
    stored = first[202602][202601].adjustment
    assert stored is not None
    assert first[202603][202601].adjustment == stored  # carried, not computed again
    assert not folders(tmp_path / "out", "distributor_code")  # a cycle is stored whole
    later = [upload("stock_counts", 1, datetime(2026, 3, 9), 99.0), upload("sellout_monthly", 1, datetime(2026, 3, 9), 77.0)]
    second = plans([row for row in known if row[1]["period"] != "1" or row[0] == "demand_forecast"] + known[:1] + known[3:4] + later)
    assert second[202602] == first[202602]
    assert (second[202603][202601].demand, second[202603][202601].adjustment) == (77.0, stored)
    own = inventory.InventoryPlanner(spark, feeds, replace(settings, output_dir=None)).plan_rows
    assert {r.yyyymm: r.demand for r in own.collect()} == {m: r.demand for m, r in second[202603].items()}
