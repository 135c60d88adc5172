"""Report ordering by a given ranking list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rank_of(column: str, ranking: Sequence[str]) -> Column:
    """Position of the value in ``ranking`` (1-based); unlisted values get null and sort last."""
    pairs = []
    for position, value in enumerate(ranking, start=1):
        pairs.extend([F.lit(value), F.lit(position)])
    return F.try_element_at(F.create_map(*pairs), F.col(column)) if pairs else F.lit(None).cast("int")


def order_by_ranking(df: DataFrame, column: str, ranking: Sequence[str], *then: str) -> DataFrame:
    """Rows ordered by the listed order of ``column`` (unlisted values last, by name), then by ``then``.

    Meant for report sinks; the sort is global, so apply it to the small final result only.
    """
    return df.orderBy(rank_of(column, ranking).asc_nulls_last(), F.col(column).asc_nulls_last(), *then)


def tree_order(levels: Sequence[Column], depth: Column | None = None, ranking: Sequence[str] = ()) -> Column:
    """Sort key that puts each row of a tree before its children, and siblings in the order of their names.

    ``levels`` name a row's ancestors from the top down to itself. ``depth`` counts those that apply to the row; the rest is
    below it and doesn't count. By default all apply. Names missing at a level that applies come last. Names of the first
    level that are in ``ranking`` go first, in its order.
    """
    keys = []
    for number, name in enumerate(levels):
        ranked = F.array_position(F.array(*map(F.lit, ranking)), name) if ranking and number == 0 else F.lit(0)
        place = F.when(name.isNull(), F.lit(len(ranking) + 2)).when(ranked > 0, ranked).otherwise(F.lit(len(ranking) + 1))
        key = F.struct(place.cast("int").alias("place"), F.coalesce(name, F.lit("")).alias("name"))
        below = F.struct(F.lit(0).alias("place"), F.lit("").alias("name"))
        keys.append(key if depth is None else F.when(depth > number, key).otherwise(below))
    return F.array(*keys)
