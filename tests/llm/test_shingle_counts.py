"""Counts of shingles over many partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from distriflow.llm.near_duplicates import _shingle_counts


def test_shingles_are_counted_by_one_task_for_each_core(spark):
    texts = spark.range(0, 120, 1, 60).select(F.concat(F.lit("the same words and "), "id").alias("text"))
    sc = spark.sparkContext
    sc.setJobGroup("shingle counts", "shingle counts")
    try:
        counts = _shingle_counts(texts, 2)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert counts.sum() == 4 * 120
    tracker = sc.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("shingle counts") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages if s) < 60
