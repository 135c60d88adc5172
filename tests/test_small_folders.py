"""Tables with very many small folders."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from distriflow.plans import review
from distriflow.settings import DEFAULT_SETTINGS
from distriflow.sources.sinks import read_table, replace_partitions


def test_small_folders_are_shared_out_over_tasks(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(400).select((F.col("id") % 100).alias("unit"), "id")
    replace_partitions(rows, path, ["unit"], small_folders=True)
    files = [file.name for file in (tmp_path / "table").rglob("part-*.parquet")]
    assert len(files) == 100
    assert len({name.split("-")[1] for name in files}) > spark.sparkContext.defaultParallelism
    assert read_table(spark, path, "id LONG, unit LONG").exceptAll(rows.select("id", "unit")).count() == 0


def test_folders_of_the_demand_review_are_shared_out_over_tasks(spark, small_dir, tmp_path):
    review.demand_review_job(spark, small_dir, replace(DEFAULT_SETTINGS, output_dir=str(tmp_path)))
    files = (tmp_path / "demand_review" / "demand_delta").rglob("part-*.parquet")
    assert len({file.name.split("-")[1] for file in files}) > spark.sparkContext.defaultParallelism
