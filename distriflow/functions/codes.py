"""Code normalisation: distributor codes, SKUs, document numbers and folder names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def distributor_key(code: Column) -> Column:
    """Distributor codes match after trimming and upper-casing."""
    return F.upper(F.trim(code))


def strip_leading_zeros(code: Column) -> Column:
    """ERP zero padding removed; an all-zero code keeps one ``0``."""
    return F.regexp_replace(code, r"^0+(?=.)", "")


def numeric_code(code: Column) -> Column:
    """A text code read as a number, or null when it is not numeric."""
    return F.trim(code).try_cast("bigint")


def plant_number(plant: Column) -> Column:
    return F.trim(plant.cast("string")).try_cast("int")


def sku_to_product(sku: Column, plant: Column, exempt_plants: Iterable[int]) -> Column:
    """Planning product of a SKU: its last three characters become ``000`` unless the plant is exempt.

    A null or non-numeric plant is not exempt.
    """
    exempt = plant_number(plant).isin(list(exempt_plants))
    prefix = F.substring(sku, F.lit(1), F.greatest(F.length(sku) - 3, F.lit(0)))
    return F.when(exempt, sku).otherwise(F.concat(prefix, F.lit("000")))


def clean_name(text: Column) -> Column:
    """Upper-cased, with single spaces between words and none around them."""
    return F.upper(F.trim(F.regexp_replace(text, r"\s+", " ")))


def safe_name(text: Column) -> Column:
    """Each run of characters other than letters and digits becomes ``_``."""
    return F.regexp_replace(text, r"[^A-Za-z0-9]+", "_")


def parse_money(text: Column) -> Column:
    """Money written as text (``1,234.50``) as decimal(18,2); empty or unparsable text gives null."""
    return F.regexp_replace(F.trim(text), ",", "").try_cast("decimal(18,2)")


def parse_dmy(text: Column) -> Column:
    """A ``dd.mm.yyyy`` date, null when the text is not one."""
    return F.try_to_date(F.trim(text), "dd.MM.yyyy")


def title_case(text: Column, keep_as_is: Iterable[str] = ()) -> Column:
    """Each word capitalised and runs of spaces collapsed, except names listed in ``keep_as_is``."""
    titled = F.initcap(F.regexp_replace(F.trim(text), r"\s+", " "))
    kept = list(keep_as_is)
    return F.when(text.isin(kept), text).otherwise(titled) if kept else titled


def format_percent(value: Column) -> Column:
    """Two decimals and a percent sign; a missing value prints ``0.00%``."""
    return F.format_string("%.2f%%", F.coalesce(value.cast("double"), F.lit(0.0)))
