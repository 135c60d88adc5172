"""Month arithmetic.

Months arrive as a year plus a period text (``"3"``, ``"P3"``, ``"P32026"``). They are parsed at the
boundary into ``yyyymm`` integers; arithmetic goes through the month index ``year * 12 + month - 1``
so that shifts carry across years.
"""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def yyyymm_shift(yyyymm: int, months: int) -> int:
    """Python counterpart of :func:`shift_months` for run parameters."""
    index = (yyyymm // 100) * 12 + yyyymm % 100 - 1 + months
    return (index // 12) * 100 + index % 12 + 1


def add_months_to_date(day: date, months: int) -> date:
    """Calendar-month shift of a run date; the day is clamped to the end of a shorter month."""
    index = day.year * 12 + day.month - 1 + months
    year, month = index // 12, index % 12 + 1
    return date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def yyyymm_range(first: int, last: int) -> list[int]:
    """Every month from ``first`` to ``last`` inclusive."""
    months = []
    current = first
    while current <= last:
        months.append(current)
        current = yyyymm_shift(current, 1)
    return months


def month_index(yyyymm: Column) -> Column:
    return F.floor(yyyymm / 100) * 12 + F.pmod(yyyymm, F.lit(100)) - 1


def from_month_index(index: Column) -> Column:
    return (F.floor(index / 12) * 100 + F.pmod(index, F.lit(12)) + 1).cast("int")


def shift_months(yyyymm: Column, months: Column | int) -> Column:
    """``yyyymm`` moved by ``months`` (negative goes back), carrying the year."""
    return from_month_index(month_index(yyyymm) + months)


def yyyymm(year: Column, period: Column) -> Column:
    return (year * 100 + period).cast("int")


def date_yyyymm(day: Column) -> Column:
    return (F.year(day) * 100 + F.month(day)).cast("int")


#: Every way to write a period, with the forms that feeds mostly use first.
_PERIODS = {
    f"{prefix}{digits}": month
    for prefix in ("", "P", "p")
    for form in ("{}", "{:02}")
    for month in range(1, 13)
    for digits in [form.format(month)]
}


def parse_period(text: Column) -> Column:
    """Period number from ``"3"`` or ``"P3"``; null unless it is 1-12.

    A lookup, so that the expression stays short: Spark repeats it in every filter, projection and join key made from it,
    and it runs on every row of the largest feeds.
    """
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in _PERIODS.items() for x in pair]), F.trim(text))


def parse_period_label(text: Column) -> Column:
    """``yyyymm`` from ``"P<m><yyyy>"``: the last four digits are the year; null unless m is 1-12."""
    trimmed = F.trim(text)
    digits = F.substring(trimmed, 2, 6).try_cast("int")
    well_formed = trimmed.rlike(r"^P(0?[1-9]|1[0-2])[0-9]{4}\z")
    return F.when(well_formed, digits % 10000 * 100 + F.floor(digits / 10000).cast("int"))


def quarter_label(yyyymm_col: Column) -> Column:
    """``Q01`` to ``Q04``."""
    quarter = F.floor((F.pmod(yyyymm_col, F.lit(100)) - 1) / 3) + 1
    return F.concat(F.lit("Q"), F.lpad(quarter.cast("string"), 2, "0"))


def quarter_of(yyyymm_col: Column) -> Column:
    return (F.floor((F.pmod(yyyymm_col, F.lit(100)) - 1) / 3) + 1).cast("int")
