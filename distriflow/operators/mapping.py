"""Product-code mapping.

Reported product codes are mapped to current planning codes in one hop: a code that is a current
(new) code stays; an old code becomes its successor, which is not mapped again even when it is itself
retired; anything else has no current code. The mapping table has a fixed size, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def code_map(product_codes: DataFrame) -> DataFrame:
    """One row per known code: ``code``, ``current_code`` and the mapped row's attributes.

    A current code maps to itself and wins over an old-code row; among several rows the smallest
    current code (then the smallest description) wins, which makes repeated rows harmless.
    """
    new_side = product_codes.select(
        F.trim("new_code").alias("code"),
        F.lit(0).alias("priority"),
        F.trim("new_code").alias("current_code"),
        "new_description",
        "brand",
        "category",
        "tons_per_case",
    )
    old_side = product_codes.select(
        F.trim("old_code").alias("code"),
        F.lit(1).alias("priority"),
        F.trim("new_code").alias("current_code"),
        "new_description",
        "brand",
        "category",
        "tons_per_case",
    )
    best = F.min(F.struct("priority", "current_code", "new_description", "brand", "category", "tons_per_case"))
    return (
        new_side.unionByName(old_side)
        .where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(best.alias("m"))
        .select(
            "code",
            F.col("m.current_code").alias("current_code"),
            F.col("m.brand").alias("brand"),
            F.col("m.category").alias("category"),
            F.col("m.tons_per_case").alias("tons_per_case"),
        )
    )


def remap_codes(
    df: DataFrame,
    product_codes: DataFrame,
    column: str = "product_code",
    keep_unmapped: bool = False,
    require_brand: bool = False,
) -> DataFrame:
    """Replace ``column`` by its current code.

    Unmapped codes become null when ``keep_unmapped`` is set and are dropped otherwise.
    ``require_brand`` also drops codes whose mapping row carries no brand (a retired successor).
    """
    mapping = F.broadcast(
        code_map(product_codes).select(
            F.col("code").alias("_code"), F.col("current_code").alias("_current"), F.col("brand").alias("_brand")
        )
    )
    how = "left" if keep_unmapped else "inner"
    joined = df.join(mapping, F.col(column) == F.col("_code"), how)
    if require_brand:
        joined = joined.where(F.col("_brand").isNotNull())
    return joined.withColumn(column, F.col("_current")).drop("_code", "_current", "_brand")


def product_dimension(product_codes: DataFrame) -> DataFrame:
    """Attributes of each current code from its rows, the smallest description first."""
    best = F.min(F.struct("new_description", "brand", "category", "tons_per_case"))
    return (
        product_codes.groupBy(F.trim("new_code").alias("product_code"))
        .agg(best.alias("d"))
        .select(
            "product_code",
            F.col("d.new_description").alias("description"),
            F.col("d.brand").alias("brand"),
            F.col("d.category").alias("category"),
            F.col("d.tons_per_case").alias("tons_per_case"),
        )
    )


def product_factor(product_codes: DataFrame) -> DataFrame:
    """Greatest tons-per-case factor of each current code; codes without a factor are absent."""
    return (
        product_codes.groupBy(F.trim("new_code").alias("product_code"))
        .agg(F.max("tons_per_case").alias("tons_per_case"))
        .where(F.col("tons_per_case").isNotNull())
    )


def product_alias_dimension(product_codes: DataFrame) -> DataFrame:
    """Old and new codes side by side, each with its row's current code, description and factor.

    Unlike :func:`code_map`, an old code keeps its own identity; a code taking part in several
    mapping rows appears once per distinct row.
    """
    columns = ["new_code", "new_description", "tons_per_case"]
    old = product_codes.select(F.trim("old_code").alias("code"), *columns)
    new = product_codes.select(F.trim("new_code").alias("code"), *columns)
    return old.unionByName(new).distinct()


def alias_factor(product_codes: DataFrame) -> DataFrame:
    """Greatest factor of each code of the alias dimension; codes without one are absent."""
    return (
        product_alias_dimension(product_codes)
        .groupBy("code")
        .agg(F.max("tons_per_case").alias("tons_per_case"))
        .where(F.col("tons_per_case").isNotNull())
    )


def known_codes(product_codes: DataFrame) -> DataFrame:
    """Every trimmed old or new code."""
    return (
        product_codes.select(F.trim("old_code").alias("code"))
        .unionByName(product_codes.select(F.trim("new_code").alias("code")))
        .distinct()
    )

