"""Folders of landed tables, and a made-up upload for them."""

from __future__ import annotations

import os
from datetime import date, datetime


def snapshot(distributor, cases, received, day=15):
    return {
        "distributor_code": distributor, "year": 2026, "period": "6", "sku": "S1", "cases_mtd": cases, "load_day": date(2026, 6, day),
        "channel": "c", "subchannel": "s", "load_ts": datetime(2026, 6, received), "source_file": f"DAILY_SELLOUT_{distributor}_{received}.csv",
    }


def folders(path, last):
    return [where for where, _, _ in os.walk(path) if os.path.basename(where).startswith(f"{last}=")]
