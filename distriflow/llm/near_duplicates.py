"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from distriflow.llm.common import mix, read_table, shingle_set, slices, stage, utf8
from distriflow.llm.graph import connected_components

#: 24 bands of 4 coordinates: a pair of similarity 0.8 shares no band with a probability of 3 in a million.
BANDS, ROWS = 24, 4
#: Buckets up to this size are compared in full, larger ones through one member after the other.
SMALL_BUCKET = 32
#: Steps of a turn, each with other large buckets divided by other bands.
TURN_BANDS = 4
#: Turns go on while they find a link for one in so many documents of large buckets; the exact search finds the rest.
WORTHWHILE = 100
#: Shingles are counted under this many hashed places to tell rare from frequent ones.
COUNT_PLACES = 1 << 20

_SHIFTS = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]
_BAND_NUMBERS = np.arange(1, BANDS + 1, dtype=np.uint64)


def circulant_signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash coordinates of a set of 64-bit shingle hashes, from two permutations only.

    The first permutation gives each shingle its place among 2**32; coordinate k applies the second permutation,
    shifted circularly by k places, and keeps the minimum.
    """
    places = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(places), 2048):
        x = places[None, start : start + 2048] + _SHIFTS
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(16)
        np.minimum(lowest, x.min(axis=1), out=lowest)
    return lowest


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature, different between bands."""
    pairs = signature.view(np.uint64).reshape(BANDS, ROWS // 2)
    return mix(mix(pairs[:, 0] + _BAND_NUMBERS) ^ pairs[:, 1]).view(np.int64)


_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest binary, bands array<long>"


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Set size, digest of the full shingle set and band keys of every document; empty sets have no bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sizes, digests, bands = [], [], []
            for text in utf8(part.column(1)):
                shingles = shingle_set(text, shingle_words)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                bands.append(band_keys(circulant_signature(shingles)) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, _SIGNATURE_SCHEMA)


def similar_pairs(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full shingle sets share at least ``percent`` percent of their union."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            first, seen = part.column(0).to_pylist(), {}
            keep = []
            for a, text_a, text_b in zip(first, utf8(part.column(2)), utf8(part.column(3))):
                if a not in seen:
                    seen = {a: shingle_set(text_a, shingle_words)}
                left, right = seen[a], shingle_set(text_b, shingle_words)
                shared = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(shared > 0 and 100 * shared >= percent * (len(left) + len(right) - shared))
            yield part.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    joined = (
        pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b")
    )
    return joined.mapInArrow(confirm, "a long, b long")


def _candidates(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs to verify from the buckets of ``members`` (``key``, ``band``, ``doc``), and the large buckets of each ``doc``.

    A document is in one bucket of each band, so its list has at most BANDS entries.
    """
    buckets = members.groupBy("key").agg(F.min("doc").alias("center"), F.count("*").alias("size")).where("size > 1")
    held = stage(members.join(buckets, "key"), "near-buckets")
    small = held.where(F.col("size") <= SMALL_BUCKET).select("key", "doc")
    within = small.join(small.withColumnRenamed("doc", "other"), "key").where("doc < other")
    large = held.where(F.col("size") > SMALL_BUCKET)
    pairs = within.select(F.col("doc").alias("a"), F.col("other").alias("b")).unionByName(
        large.where("doc <> center").select(F.col("center").alias("a"), F.col("doc").alias("b"))
    )
    return pairs.distinct(), large.groupBy("doc").agg(F.collect_list(F.struct("key", "band")).alias("buckets"))


def _part(step: int) -> Column:
    """The one part of a large bucket that a document is in at ``step``.

    Steps go round the bands: a document takes the next of its large buckets, which another band divides into parts.
    """
    held = F.array_min(F.transform("buckets", lambda b: F.struct(F.pmod(b["band"] - step, F.lit(BANDS)).alias("ahead"), b["band"].alias("band"), b["key"].alias("key"))))
    return F.xxhash64(held["key"], F.get("bands", (held["band"] + 1 + step % (BANDS - 1)) % BANDS))


def _further_pairs(large: DataFrame, labels: DataFrame, turn: int) -> DataFrame:
    """Pairs of one member with those in other groups, for parts of the large buckets.

    Another band divides the buckets, so that members of a part are more alike than the rest. A turn has TURN_BANDS steps,
    and a document is in one part in each of them, so however large its buckets are it is compared at most so often. The
    member is one of a random group, not of the largest, so that small groups get compared with the whole part as well.
    """
    placed = stage(large.join(labels, "doc"), "near-placed")
    pairs = []
    for step in range(turn * TURN_BANDS, min((turn + 1) * TURN_BANDS, BANDS)):
        parts = placed.select(_part(step).alias("part"), "doc", "component")
        centers = parts.groupBy("part").agg(
            F.min(F.struct(F.xxhash64("part", "component"), F.xxhash64("part", "doc"), "doc", "component")).alias("center"),
            F.min("component").alias("low"), F.max("component").alias("high"),
        )
        centers = centers.where("low < high").select(
            "part", F.col("center.doc").alias("center"), F.col("center.component").alias("joined")
        )
        apart = parts.join(centers, "part").where("component <> joined")
        pairs.append(apart.select(F.least("center", "doc").alias("a"), F.greatest("center", "doc").alias("b")))
    return reduce(DataFrame.unionByName, pairs).distinct()


def _joined_labels(labels: DataFrame, found: DataFrame) -> DataFrame:
    """``labels`` after each group took the smallest label that a link leads to. Equal labels mean connected members."""
    ends = found.join(labels.select(F.col("doc").alias("a"), F.col("component").alias("left")), "a").join(
        labels.select(F.col("doc").alias("b"), F.col("component").alias("right")), "b"
    )
    lower = ends.groupBy(F.greatest("left", "right").alias("component")).agg(F.min(F.least("left", "right")).alias("low"))
    return stage(labels.join(lower, "component", "left").select("doc", F.coalesce("low", "component").alias("component")), "near-labels")


def _shingle_counts(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """In how many of ``texts`` the shingles of each hashed place occur.

    Each task returns its own counts, most of them for the same places, so there is only one task for each core.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_PLACES, np.int64)
        for part in slices(batches):
            for text in utf8(part.column(0)):
                np.add.at(counts, _count_places(shingle_set(text, shingle_words)), 1)
        places = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(counts[places])], ["place", "n"])

    texts = texts.select("text").coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    found = texts.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNT_PLACES, np.int64)
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    return counts


def _count_places(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNT_PLACES)).astype(np.int64)


def _prefixes(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The rarest shingles of each text, as many as it takes for two similar texts to have one in common.

    Of n shingles, a similar text has at least ``percent`` percent, so it can't lack one more than the rest. This holds
    for any order that all texts follow; rare shingles first makes the fewest pairs.
    """
    counts = texts.sparkSession.sparkContext.broadcast(_shingle_counts(texts, shingle_words))

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            columns: list[list[np.ndarray]] = [[] for _ in range(5)]
            for doc, component, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), utf8(part.column(2))):
                shingles = shingle_set(text, shingle_words)
                size = len(shingles)
                length = min(size, size + percent * size // -100 + 1)
                rarest = shingles[np.lexsort((shingles, counts.value[_count_places(shingles)]))[:length]]
                values = (np.full(length, doc), np.full(length, component), np.full(length, size), np.arange(length), rarest.view(np.int64))
                for column, value in zip(columns, values):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(column)) for column in columns], ["doc", "component", "size", "place", "shingle"]
            )

    return texts.select("doc", "component", "text").mapInArrow(prefix, "doc long, component long, size long, place long, shingle long")


def _remaining_pairs(labels: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """All pairs of documents of different groups in ``labels`` that can be similar by their rarest shingles and sizes.

    The members of a shingle's largest group are not compared with each other, so a large group costs only its
    comparisons with the documents outside.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string").alias("text"))
    texts = stage(labels.join(texts, "doc").select("doc", "component", "text"), "near-texts")
    held = stage(_prefixes(texts, shingle_words, percent), "near-prefixes")
    groups = held.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle")
    mixed = groups.agg(F.max(F.struct("n", "component")).getField("component").alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    held = held.join(mixed.select("shingle", "largest"), "shingle")
    outside = held.where("component <> largest").select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("doc", "component", "size", "place")])
    most_shared = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    enough = (100 + percent) * most_shared >= percent * (F.col("size") + F.col("other_size"))
    pairs = held.join(outside, "shingle").where((F.col("component") != F.col("other_component")) & enough)
    return pairs.select(F.least("doc", "other_doc").alias("a"), F.greatest("doc", "other_doc").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent; ``component_id`` is the smallest ``doc_id`` reachable over links and ``kept`` marks that
    document. Documents with equal sets are collapsed first, so copies cost nothing further. In a bucket of more than
    SMALL_BUCKET texts all are compared with the smallest document. What stays in other groups is compared in turns:
    each turn divides the buckets by other bands and takes one member of each part, until a turn finds few links or all
    bands had theirs. Texts of large buckets that are in different groups even then are compared wherever their
    rarest shingles and sizes allow a link, which misses none.

    Null or blank texts have no shingles and stay alone. A text shorter than a shingle is one shingle. Repeated
    rows return repeated rows. Rows without ``doc_id`` stay alone, with a null component and ``kept`` true.
    An empty table gives an empty result. Other columns are ignored.
    """
    signed = stage(signatures(docs, shingle_words), "near-signatures")
    known = signed.where("doc_id is not null and n_shingles > 0")
    classes = stage(
        known.groupBy("digest").agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands")), "near-classes"
    )
    pairs, large = _candidates(classes.select(F.posexplode("bands").alias("band", "key"), "doc"))
    links = stage(similar_pairs(pairs, docs, shingle_words, percent), "near-links")
    groups = stage(connected_components(links), "near-groups")
    large = stage(large.join(classes, "doc"), "near-large")
    labels = large.select("doc").join(groups.withColumnRenamed("node", "doc"), "doc", "left")
    labels = stage(labels.select("doc", F.coalesce("component", "doc").alias("component")), "near-labels")
    divided = large.count()
    for turn in range(BANDS // TURN_BANDS if divided else 0):
        found = stage(similar_pairs(_further_pairs(large, labels, turn), docs, shingle_words, percent), "near-links")
        links, labels = links.unionByName(found), _joined_labels(labels, found)
        if found.count() * WORTHWHILE < divided:
            break
    if divided:
        groups = stage(connected_components(links), "near-groups")
        labels = large.select("doc").join(groups.withColumnRenamed("node", "doc"), "doc", "left")
        labels = labels.select("doc", F.coalesce("component", "doc").alias("component"))
        found = stage(similar_pairs(_remaining_pairs(labels, docs, shingle_words, percent), docs, shingle_words, percent), "near-links")
        grouped = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = stage(connected_components(grouped.unionByName(found)), "near-groups")
    component = F.coalesce("component", "doc", "doc_id")
    return (
        signed.join(classes.select("digest", "doc").join(groups.withColumnRenamed("node", "doc"), "doc", "left"), "digest", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"), shingle_words=2)
