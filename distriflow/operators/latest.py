"""Newest-state selection: newest upload per unit, current version of a change record, newest snapshot.

All three are written as a grouped maximum joined back to the rows. The grouped maximum is computed
partially before the shuffle, so a hot key (one distributor holding a large share of the rows) costs
one small record per task instead of a single task sorting the whole group, as a window would.
The joins hash the maxima, which are few, and let the rows pass by; a merge join would sort all rows in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_upload_rows(
    df: DataFrame,
    unit: Sequence[str],
    load_ts: str = "load_ts",
    upload: str = "source_file",
) -> DataFrame:
    """Rows of the upload with the greatest ``load_ts`` in each unit, ties going to the greatest upload name.

    Repeated rows inside the kept upload stay. Unit columns must not be null.
    """
    # Distinct uploads per unit first: a hash aggregate combined map-side, leaving one row per upload,
    # so the pick of the newest (a sort-based aggregate over a struct) only sees that small table.
    # The upload count, used by the filter, keeps the optimizer from dropping the distinct step under
    # the maximum (a maximum alone ignores duplicates, so the distinct would look redundant).
    uploads = df.select(*unit, load_ts, upload).distinct()
    winners = (
        uploads.groupBy(*unit)
        .agg(F.max(F.struct(F.col(load_ts), F.col(upload))).alias("_newest"), F.count(F.lit(1)).alias("_uploads"))
        .where(F.col("_uploads") > 0)
        .select(*unit, F.col("_newest")[load_ts].alias(load_ts), F.col("_newest")[upload].alias(upload))
    )
    return df.join(winners.hint("shuffle_hash"), [*unit, load_ts, upload], "left_semi")


def rows_at_group_max(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """All rows whose ``order`` value is the greatest of their key group; ties all stay."""
    newest = df.groupBy(*keys).agg(F.max(order).alias(order))
    return df.join(newest.hint("shuffle_hash"), [*keys, order], "left_semi")


def current_records(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("load_ts", "seq_no"),
    count_as: str | None = None,
) -> DataFrame:
    """Current version of each change record: greatest ``order`` values per key, one row per key.

    The winning row is taken with a grouped ``max`` over a struct led by the order columns, so no
    sort of the whole group is needed. ``count_as`` adds the number of change rows of the key.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    record = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    aggregates = [F.max(record).alias("_current")]
    if count_as:
        aggregates.append(F.count(F.lit(1)).alias(count_as))
    picked = df.groupBy(*keys).agg(*aggregates)
    columns = [F.col(k) for k in keys] + [F.col("_current")[c].alias(c) for c in [*order, *rest]]
    if count_as:
        columns.append(F.col(count_as))
    return picked.select(*columns).select(*df.columns, *([count_as] if count_as else []))
