"""Secrets in texts, told apart from widely copied examples by who owns the values. DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from distriflow.llm.common import read_table, stage

#: Patterns of the base kinds, in the order in which spans are listed. A match that fails its rule is dropped.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Further candidates: long words that mix capitals, small letters and digits.
MIXED = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{24,}"
KINDS = ["assign", "access", "hex", "mixed"]
#: A value that more owners than this hold is a copied example.
MAX_OWNERS = 2
#: A value in more documents than this is a copied example as well, even if one owner holds them all.
MAX_DOCUMENTS = 10

_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _matches(text: Column, kind: int, pattern: str, value_group: int = 0) -> Column:
    """Place, kind and value of each match. Its start follows from the lengths of the texts between matches."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else found
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def advance(state: Column, step: Column) -> Column:
        begin = state["at"] + F.length(step["gap"])
        end = begin + F.coalesce(F.length(step["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(steps, start, advance, lambda state: state["spans"])
    none = F.array().cast(_SPANS)
    return F.when(text.rlike(pattern), F.filter(spans, lambda span: span["value"].isNotNull())).otherwise(none)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(name) for name in KINDS])
    label = F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"]))
    return F.concat_ws(",", label)


def _count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def find_secrets(docs: DataFrame, owner: str = "source", max_owners: int = MAX_OWNERS, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Secrets of every document: counts, a digest of the base spans, all spans, and how many values look live.

    Candidate values are hashed and counted over the corpus by distinct repositories (documents) and owners (column
    ``owner``). Assignments, access keys and hexadecimal keys are always reported. Other long mixed words are reported
    if the value is live: at most ``max_owners`` owners and ``max_documents`` documents hold it, as a widely copied example is
    not a secret. ``n_live`` counts the reported values that are live, ``n_example`` the others.

    Spans are in characters, end exclusive. Null and empty texts have none. A null owner counts as no owner. Repeated
    rows return repeated rows. An empty table gives an empty result. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    assign = F.filter(_matches(text, 0, ASSIGN, 1), lambda s: F.length(s["value"]) >= 6)
    base = F.array_sort(F.concat(assign, _matches(text, 1, ACCESS), _matches(text, 2, HEX)))
    found = docs.select("doc_id", F.col(owner).alias("owner"), base.alias("base"), _matches(text, 3, MIXED).alias("mixed"))
    apart = F.filter("mixed", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    key = F.xxhash64(F.col("doc_id").cast("string"), F.col("owner").cast("string"), F.to_json("base"), F.to_json("mixed"))
    found = stage(found.withColumn("mixed", apart).withColumn("row", key), "secret-spans")

    spans = found.where("size(base) + size(mixed) > 0").select(
        "row", "doc_id", "owner", F.explode(F.concat("base", "mixed")).alias("span")
    ).withColumn("digest", F.sha2("span.value", 256)).distinct()
    per_owner = spans.groupBy("digest", "owner").agg(F.count_distinct("doc_id").alias("documents"))
    owners = per_owner.groupBy("digest").agg(F.count("owner").alias("owners"), F.sum("documents").alias("repositories"))
    judged = spans.join(owners, "digest").withColumn("live", (F.col("owners") <= max_owners) & (F.col("repositories") <= max_documents))
    per_row = judged.groupBy("row").agg(
        F.collect_list(F.when(F.col("live") & (F.col("span.kind") == 3), F.col("span"))).alias("added"),
        F.count_if("live").alias("n_live"),
        F.count_if((F.col("span.kind") < 3) & ~F.col("live")).alias("n_example"),
        F.max("repositories").alias("max_repositories"),
    )
    every = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(_SPANS))))
    return found.join(per_row, "row", "left").select(
        "doc_id",
        *[_count(F.col("base"), kind).alias(f"n_{KINDS[kind]}") for kind in range(3)],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(every).alias("spans"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("n_live", "n_example", "max_repositories")],
    )


def find_secrets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(read_table(spark, base_dir, "documents"))
