"""Which values count as live by how many documents and owners hold them. All credentials are made up."""

from __future__ import annotations

from distriflow.llm import secrets

COPIED, OWN = "Zz9Zz9Zz9Zz9Zz9Zz9Zz9Zz9", "Qq1Ww2Ee3Rr4Tt5Yy6Uu7Ii8"


def find(spark, rows):
    return secrets.find_secrets(spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING"))


def test_value_copied_through_one_source_is_an_example(spark):
    rows = [(k, f"key {COPIED}", "one") for k in range(40)] + [(k, f"key {OWN}", "one") for k in range(40, 43)]
    found = {row.doc_id: (row.spans, row.n_live) for row in find(spark, rows).collect()}
    assert found == {k: ("", 0) if k < 40 else ("mixed:4:28", 1) for k in range(43)}


def test_rows_of_different_owners_are_kept_apart(spark):
    rows = [(1, f"key {OWN}", "one"), (1, f"key {OWN}", "two"), (1, f"key {OWN}", "two"), (1, f"key {OWN}", None), (None, None, None)]
    found = sorted((row.spans, row.n_live) for row in find(spark, rows).collect())
    assert found == [("", 0)] + [("mixed:4:28", 1)] * 4
    assert find(spark, rows).limit(0).count() == find(spark, rows[:0]).count() == 0
