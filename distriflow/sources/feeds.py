"""Readers of the raw feeds, one Parquet dataset per feed under a base folder."""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from distriflow.sources.schemas import FEED_SCHEMAS


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Feed ``name`` read from ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(os.path.join(base_dir, f"{name}.parquet"))


def read_feed_csv(spark: SparkSession, path: str, name: str, file_glob: str | None = None) -> DataFrame:
    """Uploaded CSV files of feed ``name`` with a header, bound to the declared schema (never inferred).

    ``file_glob`` keeps only matching file names (for example ``"*DAILY_SELLOUT*.csv"``); every matching
    file of the folder is read and stacked by column position of the declared schema.
    """
    reader = spark.read.schema(FEED_SCHEMAS[name]).option("header", True).option("mode", "PERMISSIVE")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.csv(path)


#: Parts of file names that tell the feed of an upload.
FEED_PATTERNS = (
    ("MONTHLY_SELLOUT", "actuals"),
    ("DAILY_SELLOUT", "daily"),
    ("TARGETS", "target"),
    ("STOCK", "stock"),
    ("FORECAST", "forecast"),
)


def upload_feed(source_file: Column) -> Column:
    """Feed of an uploaded file by its name: every pattern is tested and the last match wins; null if none matches."""
    feed = F.lit(None).cast("string")
    for pattern, name in FEED_PATTERNS:
        feed = F.when(source_file.contains(pattern), F.lit(name)).otherwise(feed)
    return feed


#: Masters are kept in their present state only, so they are read whole whatever day a run stands for.
MASTERS = ("product_codes", "material_master", "distributor_master")


class Feeds:
    """Lazy access to the raw feeds of one base folder. Nothing is read until an action runs.

    With ``loaded_until`` the feeds, but for the masters, are read as they were at the end of that day (UTC).
    """

    def __init__(self, spark: SparkSession, base_dir: str, loaded_until: date | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.loaded_until = loaded_until

    def __getitem__(self, name: str) -> DataFrame:
        rows = read_feed(self.spark, self.base_dir, name)
        if self.loaded_until is None or name in MASTERS:
            return rows
        return rows.where(F.col("load_ts") < F.lit(f"{self.loaded_until + timedelta(days=1)} 00:00:00+00:00").cast("timestamp"))
