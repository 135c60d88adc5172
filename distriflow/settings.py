"""Run parameters shared by the jobs.

Every job takes its clock from ``as_of`` instead of the wall clock, so a run can be repeated for any day.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

# Plants whose SKUs are planned as themselves instead of rolling up to a planning product.
EXEMPT_PLANTS = (5919, 5920, 6900, 6902, 6903, 344, 339, 370)


@dataclass(frozen=True)
class RunSettings:
    """Parameters of one planning or reporting run.

    ``cycle`` is the planning month as ``yyyymm``; by default it is the month of ``as_of``.
    """

    as_of: date = date(2026, 7, 15)
    cycle: int | None = None
    version: str = "1"
    exempt_plants: tuple[int, ...] = EXEMPT_PLANTS
    # Orders and invoices older than this many days before the first day of the run month are ignored.
    lookback_days: int = 160
    # Days in the two-month window that target cover is measured against.
    cover_window_days: int = 61
    # Months in the plan horizon, counted from the cycle month.
    horizon_months: int = 18
    # Market segments whose SKUs are reported a second time under the segment name.
    segment_marker: str = "Innovation"
    # Daily upload log window: from this time yesterday to this time today, shown this many hours later.
    upload_cutoff: str = "09:30:00"
    upload_display_offset_hours: int = 4
    output_dir: str | None = field(default=None, compare=False)

    @property
    def cycle_yyyymm(self) -> int:
        if self.cycle is not None:
            return self.cycle
        return self.as_of.year * 100 + self.as_of.month

    @property
    def cycle_year(self) -> int:
        return self.cycle_yyyymm // 100

    @property
    def cycle_period(self) -> int:
        return self.cycle_yyyymm % 100


DEFAULT_SETTINGS = RunSettings()
