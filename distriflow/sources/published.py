"""Report tables that readers can query at any moment, also while a new version is written.

Every version is an ORC table of its own. Readers know a view, which is switched to the new version in one step after the
write is complete. Nothing of an older version is changed or removed, so a query that began before the switch ends on the
rows it began with, and an update that fails leaves readers where they were. A log of finished versions is kept beside the
tables; from it a new session finds the newest version of each report again.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distriflow.sources.sinks import read_if_exists, register_table, spread_folders

LOG_SCHEMA = "report STRING, version STRING, columns STRING, partition_by STRING, published_at TIMESTAMP"


class PublishedReports:
    """The published reports of ``folder``. Their names are views in the session's current database."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _path(self, report: str, version: str) -> str:
        return os.path.join(self.folder, report, version)

    def publish(self, report: str, rows: DataFrame, partition_by: str = "distributor_code") -> None:
        """Write ``rows`` as the next version of ``report`` and let its name stand for it."""
        version = f"{report}_{uuid.uuid4().hex[:12]}"
        spread_folders(rows, [partition_by]).write.partitionBy(partition_by).orc(self._path(report, version))
        columns = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
        entry = self.spark.range(1).select(
            F.lit(report).alias("report"), F.lit(version).alias("version"), F.lit(columns).alias("columns"),
            F.lit(partition_by).alias("partition_by"), F.current_timestamp().alias("published_at"),
        )
        self._switch(report, version, columns, partition_by)
        entry.write.mode("append").parquet(os.path.join(self.folder, "published"))

    def _switch(self, report: str, version: str, columns: str, partition_by: str) -> None:
        register_table(self.spark, version, self._path(report, version), columns, [partition_by], "orc")
        # A table lists its partition columns last; the report keeps its own order.
        order = ", ".join(f"`{name}`" for name in self.spark.createDataFrame([], columns).columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW `{report}` AS SELECT {order} FROM `{version}`")

    def restore(self) -> list[str]:
        """Register the newest version of every report anew, as after a restart, and return the reports' names."""
        log = read_if_exists(self.spark, os.path.join(self.folder, "published"), self.spark.createDataFrame([], LOG_SCHEMA).schema)
        if log is None:
            return []
        newest = log.groupBy("report").agg(F.max(F.struct("published_at", "version", "columns", "partition_by")).alias("n"))
        found = newest.select("report", "n.version", "n.columns", "n.partition_by").orderBy("report").collect()
        for row in found:
            self._switch(*row)
        return [row.report for row in found]


def rows_by_partition(spark: SparkSession, reports: Sequence[str], partition_by: str = "distributor_code") -> DataFrame:
    """How many rows readers find in each partition of the ``reports``."""
    counts = [
        spark.table(report).groupBy(partition_by).agg(F.count("*").alias("row_count")).select(F.lit(report).alias("report"), partition_by, "row_count")
        for report in reports
    ]
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result
