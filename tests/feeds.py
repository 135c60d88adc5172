"""Build small raw feeds in a folder, with the declared schemas; unspecified columns are null."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from distriflow.sources.schemas import FEED_SCHEMAS


def write_feed(spark: SparkSession, folder: str, name: str, rows: list[dict]) -> None:
    schema = StructType.fromDDL(FEED_SCHEMAS[name]) if hasattr(StructType, "fromDDL") else None
    if schema is None:
        schema = spark.createDataFrame([], FEED_SCHEMAS[name]).schema
    full = [tuple(row.get(field.name) for field in schema.fields) for row in rows]
    spark.createDataFrame(full, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def write_empty(spark: SparkSession, folder: str, *names: str) -> None:
    for name in names:
        write_feed(spark, folder, name, [])
