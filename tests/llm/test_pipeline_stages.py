"""Every stage of the corpus pipeline over small tables with missing, empty and repeated rows. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from distriflow.llm import sharding

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, score STRING, kept STRING"
STAGES = dict(corpus_pipeline.STAGES)
rng = random.Random(11)
WORDS = ["".join(rng.choices("abcdefghijkl", k=rng.randint(3, 8))) for _ in range(500)]


def prose(words):
    return " ".join(rng.choices(WORDS, k=words))


ITEM = prose(30)


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    labels = [(k, k % 2, 0) for k in range(200)]
    spark.createDataFrame(labels, "doc_id LONG, quality INT, toxic INT").write.parquet(str(folder / "labels.parquet"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id LONG, text STRING").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def table(spark, texts):
    """Documents of ``(doc_id, text)`` with extra columns that have names the operators use themselves."""
    return spark.createDataFrame([(k, t, "en", "web", None if t is None else len(t), "s", None) for k, t in texts], SCHEMA)


def kept(rows):
    return sorted(((r.doc_id, r.text) for r in rows.collect()), key=repr)


def test_quality_drops_documents_of_bad_lines(spark, base_dir):
    texts = [(k, prose(50) if k % 2 else " ".join(w + "$$%" for w in prose(50).split())) for k in range(200)]
    left = kept(STAGES["quality"](spark, table(spark, texts), base_dir))
    assert left == sorted([row for row in texts if row[0] % 2], key=repr)


def test_one_document_of_each_group_stays(spark, base_dir):
    copied, single, other = prose(120), prose(80), prose(90)
    texts = [(7, copied), (3, copied + " end"), (9, copied), (4, single), (4, single), (5, None), (6, ""), (None, prose(60)), (8, copied), (8, other)]
    left = kept(STAGES["near duplicates"](spark, table(spark, texts), base_dir))
    # Two texts share the id 8: as one of them is no copy, both stay.
    assert left == sorted([(3, copied + " end"), (4, single), (5, None), (6, ""), *texts[7:]], key=repr)


def test_documents_with_benchmark_passages_go(spark, base_dir):
    texts = [(1, prose(40) + " " + ITEM), (2, prose(2000) + " " + " ".join(ITEM.split()[:14])), (3, None), (4, ""), (None, prose(30)), (5, ITEM), (5, ITEM)]
    left = kept(STAGES["decontamination"](spark, table(spark, texts), base_dir))
    assert left == sorted([row for row in texts if row[0] not in (1, 5)], key=repr)


def test_personal_data_is_masked_and_no_document_goes(spark, base_dir):
    texts = [(1, "write to ann.b@mail.example.com today"), (2, None), (3, ""), (None, "from 10.0.0.7"), (4, prose(30)), (4, prose(30))]
    rows = STAGES["personal data"](spark, table(spark, texts), base_dir).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts) and found[1].text == "write to <email> today" and found[None].text == "from <ip>"
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)


def test_packing_places_every_document(spark, base_dir):
    texts = [(1, prose(3000)), (2, None), (3, ""), (4, prose(30)), (4, prose(30)), (None, "x")]
    rows = STAGES["packing"](spark, table(spark, texts), base_dir).collect()
    assert sorted((r.doc_id for r in rows if not r.piece), key=repr) == sorted((k for k, _ in texts), key=repr)
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)


@pytest.mark.parametrize("name", STAGES)
def test_empty_tables_stay_empty(spark, base_dir, name):
    assert STAGES[name](spark, table(spark, []), base_dir).count() == 0


def test_all_columns_are_written_and_large_shards_have_several_files(spark, tmp_path):
    docs = table(spark, [(k, prose(200)) for k in range(300)] + [(None, None), (5, "")]).withColumnRenamed("kept", "slot")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "32kb")
    try:
        sharding.write_shards(docs, str(tmp_path / "shards"), ["a", "b"], 101)
    finally:
        spark.conf.set(size, before)
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert {*docs.columns, "shard"} == set(stored.columns)
    assert kept(stored) == kept(docs) and stored.groupBy("doc_id").agg({"shard": "count"}).count() == 301
    assert all(len(list((tmp_path / "shards" / f"shard={k}").glob("*.parquet"))) > 1 for k in (0, 1))
    sharding.write_shards(docs.limit(0), str(tmp_path / "empty"))
