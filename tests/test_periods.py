"""Periods as feeds write them."""

from __future__ import annotations

from pyspark.sql import functions as F

from distriflow.functions.periods import parse_period, parse_period_label


def test_period_is_read_in_one_short_step(spark):
    texts = {"3": 3, "03": 3, " P12 ": 12, "p7": 7, "0": None, "13": None, "P": None, "": None, "P 3": None, "003": None, "3.0": None, None: None}
    rows = spark.createDataFrame([(text,) for text in texts], "period STRING")
    found = rows.select("period", parse_period(F.col("period")).alias("n"))
    assert {r.period: r.n for r in found.collect()} == texts
    # Spark repeats an expression wherever its column is used, so a period may read its text only once.
    plan = spark.range(1).select(parse_period(F.col("id").cast("string")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("cast(id") == 1


def test_target_month_of_a_forecast(spark):
    texts = {
        "P72026": 202607, " P072026 ": 202607, "P122027": 202712, "P02026": None, "P132026": None, "p72026": None, "P2026": None,
        "P7 2026": None, "P+72026": None, "P72026\n": None, "P0072026": None, "P10000": 1, "": None, None: None,
    }
    found = spark.createDataFrame([(text,) for text in texts], "t STRING").select("t", parse_period_label(F.col("t")).alias("n"))
    assert {r.t: r.n for r in found.collect()} == texts and found.schema["n"].dataType.typeName() == "integer"
    plan = spark.range(1).select(parse_period_label(F.col("id").cast("string")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("cast(id") <= 3
