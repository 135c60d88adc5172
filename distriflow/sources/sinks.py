"""Table writers: archive, quarantine, partition replacement, idempotent append and CSV export.

Every writer is safe to repeat: archives and curated tables replace the partitions they cover
(dynamic partition overwrite), and appends skip uploads already present. A repeated Spark task or a
re-run of the whole job therefore never duplicates rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def spread_folders(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``df`` dealt over all cores by folder, for tables with very many small folders.

    There, making the files takes longer than writing their rows. Adaptive execution, which goes by the size of the rows,
    would leave thousands of files to one task. Each folder gets one file, so no folder may hold a large share of the rows.
    """
    spark = df.sparkSession
    tasks = max(3 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(tasks, *partition_by)


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet", small_folders: bool = False
) -> None:
    """Replace only the partitions present in ``df``; other partitions of the table stay.

    The ``rebalance`` hint lets adaptive execution split a hot partition value over several tasks
    and merge small ones, instead of sending each partition value to a single task. ``small_folders`` is for tables with
    very many partitions of few rows each (see :func:`spread_folders`).
    """
    dealt = spread_folders(df, partition_by) if small_folders else df.hint("rebalance", *partition_by)
    (
        dealt.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def replace_older_units(
    df: DataFrame, path: str, unit: Sequence[str], schema: str, prune_by: Sequence[str], folders: Sequence[str] = ()
) -> None:
    """Replace the units of ``df`` in the table at ``path``, but for those that hold a newer upload.

    ``df`` has one upload (``load_ts``, ``source_file``) per unit. So an upload that arrives late never takes the place of a
    newer one. Only the partitions with the same ``prune_by`` are looked up.

    The table has a folder for each unit, or for each value of ``folders``, some of the unit's columns, where units are
    small and many: a file costs more time than the rows of such a unit. The other units of a folder are written back as
    they are. If a run is cut off while its folders are put in place, load the uploads again from the archive.
    """
    folders = list(folders or unit)
    newest = F.max(F.struct("load_ts", "source_file"))
    table = read_if_exists(df.sparkSession, path, df.sparkSession.createDataFrame([], schema).schema)
    if table is None:
        return replace_partitions(df, path, folders)
    units = df.groupBy(*unit).agg(newest.alias("incoming"))
    held = table.where(in_partitions(units, prune_by)).groupBy(*unit).agg(newest.alias("held"))
    # Materialised so that the choice of units no longer reads the table whose partitions are replaced.
    units = units.join(held, list(unit), "left").where("held IS NULL OR incoming >= held").select(*unit).checkpoint(eager=True)
    rows = df.join(units, list(unit), "left_semi")
    if folders != list(unit):
        touched = table.where(in_partitions(units, prune_by)).join(units.select(*folders).distinct(), folders, "left_semi")
        rows = rows.unionByName(touched.join(units, list(unit), "left_anti")).checkpoint(eager=True)
    replace_partitions(rows, path, folders)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a whole table, as for masters."""
    df.write.mode("overwrite").format(fmt).save(path)


def archive_uploads(raw: DataFrame, path: str, upload: str = "source_file", load_ts: str = "load_ts") -> None:
    """Keep every upload as received, with its file name and load time, partitioned by load month.

    Uploads already in the archive are skipped, so archiving the same files again adds nothing.
    """
    archive(raw, path, upload, load_ts)


def quarantine(bad: DataFrame, path: str, upload: str = "source_file", load_ts: str = "load_ts") -> None:
    """Set aside rows that cannot be loaded, with their reason; a quarantined upload is kept once."""
    archive(bad, path, upload, load_ts)


def archive(df: DataFrame, path: str, upload: str, load_ts: str) -> None:
    """Append ``df`` per load month, skipping uploads the folder already holds.

    A file that is sent again under its old name has another load time, so it is another upload.
    """
    archive_month = F.date_format(F.col(load_ts), "yyyyMM").cast("int")
    append_new_uploads(df.withColumn("archive_month", archive_month), path, [upload, load_ts], ["archive_month"])


def append_new_uploads(
    df: DataFrame, path: str, upload_key: Sequence[str] = ("load_ts",), partition_by: Sequence[str] = ()
) -> None:
    """Append rows of uploads not yet in the table at ``path``; an upload loaded before is skipped.

    An upload is told by the columns ``upload_key``. Only the partitions that ``df`` has rows for are looked up.
    """
    existing = read_if_exists(df.sparkSession, path, df.schema)
    if existing is not None:
        loaded = existing.where(in_partitions(df, partition_by)).select(*upload_key).distinct()
        df = df.join(loaded, list(upload_key), "left_anti")
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def in_partitions(df: DataFrame, columns: Sequence[str]) -> Column:
    """A filter for the partitions that ``df`` has rows for, as plain values, so that a scan skips all others."""
    wanted = F.lit(True)
    if columns:
        wanted = F.lit(False)
        for row in df.select(*columns).distinct().toLocalIterator():
            wanted = wanted | F.expr(" AND ".join(f"{c} <=> {row[c]!r}" if row[c] is not None else f"{c} IS NULL" for c in columns))
    return wanted


def read_table(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """A written table read back with its declared schema, so partition values keep their types."""
    return spark.read.schema(schema).format(fmt).load(path)


def register_table(
    spark: SparkSession, name: str, path: str, schema: str, partition_by: Sequence[str] = (), fmt: str = "parquet",
) -> DataFrame:
    """Declare an external table over the files in ``path`` in the session catalog and find all its partitions."""
    partitions = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` ({schema}) USING {fmt} {partitions} LOCATION '{location}'")
    if partition_by:
        spark.catalog.recoverPartitions(f"`{name}`")
    return spark.table(f"`{name}`")


def create_table_as(df: DataFrame, name: str) -> None:
    """Replace a report table in the catalog with the rows of ``df``."""
    df.write.mode("overwrite").saveAsTable(name)


def export_csv(
    df: DataFrame, path: str, single_file: bool = False, partition_by: Sequence[str] = (), order_by: Sequence[str] = ()
) -> None:
    """CSV with a header. ``single_file`` sends the finished rows to one task, which is meant for small reports.

    ``order_by`` orders the rows of each file.
    """
    out = df.repartition(1) if single_file else df
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    writer = out.write.mode("overwrite").option("header", True)
    writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        existing = spark.read.schema(schema).parquet(path)
        existing.limit(1).collect()
    except AnalysisException:
        return None
    return existing
