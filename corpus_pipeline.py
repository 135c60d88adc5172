"""Prepares documents for training: drops poor, repeated and contaminated ones, masks personal data and packs the rest.

Each stage takes (spark, docs, base folder), where ``docs`` has the columns of ``documents``, and works on all that the
stage before it kept. Its result is written and read again before the next one begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distriflow.llm.common import read_table, stage
from distriflow.llm.decontamination import benchmark_overlap
from distriflow.llm.near_duplicates import near_duplicate_groups
from distriflow.llm.packing import pack_documents
from distriflow.llm.personal_data import mask_personal_data
from distriflow.llm.quality import score_quality, train_quality

#: Documents with a lower quality score are rejected.
LEAST_QUALITY = 0.5


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``rejected``; rows without one stay."""
    return docs.join(rejected.select(F.col("doc_id").alias("_rejected")), F.col("doc_id") == F.col("_rejected"), "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose lines are mostly bad. The model learns from the labelled documents among ``docs``.

    A null or empty text is scored as one empty line. Rows without ``doc_id`` stay.
    """
    scores = score_quality(docs, train_quality(docs, read_table(spark, base_dir, "labels")))
    return _without(docs, scores.where(F.col("score") < LEAST_QUALITY))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document, that of the smallest ``doc_id``, of each group of near duplicates; of repeated rows one stays.

    Null and empty texts are no duplicates. Different texts under one ``doc_id`` all stay if one of them is to be kept.
    """
    groups = stage(near_duplicate_groups(docs), "near-duplicates")
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    unique = _without(docs, groups.where("not kept").unionByName(repeated.select("doc_id"), allowMissingColumns=True))
    kept = repeated.join(groups.where("kept"), "doc_id", "left_semi").select(F.col("doc_id").alias("_kept"))
    once = docs.join(kept, F.col("doc_id") == F.col("_kept"), "left_semi").dropDuplicates(["doc_id", "text"])
    return unique.unionByName(once)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages in at least a twentieth of their words. Null and empty texts stay."""
    return _without(docs, benchmark_overlap(docs, read_table(spark, base_dir, "benchmark")).where("contaminated"))


def mask_personal_data_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data in all texts and count ``n_chars`` anew; no document goes and null texts stay null."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return mask_personal_data(docs).withColumn("n_chars", F.coalesce(length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place the token ids of all documents in training sequences; a null or empty text is its end id alone."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("personal data", mask_personal_data_stage),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents in ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, base_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
