"""Document fingerprints from prefix polynomial hashes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from distriflow.llm.common import read_table, slices, stage, strings

#: Two primes below 2**31 and a base for each: products fit into 64 bits.
PRIMES = (np.uint64(2_147_483_647), np.uint64(2_147_483_629))
BASES = (1_103_515_245, 69_069_069)
#: Characters of the spans that a fingerprint samples, and the number of spans that it keeps.
SPAN, KEPT = 16, 32


@lru_cache(maxsize=8)
def _powers(which: int, bits: int) -> np.ndarray:
    """The first 2**bits powers of a base."""
    prime, powers = PRIMES[which], np.ones(1, np.uint64)
    factor = np.uint64(BASES[which])
    for _ in range(bits):
        powers = np.concatenate([powers, powers * factor % prime])
        factor = factor * factor % prime
    return powers


class PrefixHashes:
    """Hashes of all prefixes of a text, from which the hash of any span takes constant time."""

    def __init__(self, text: str, moduli: int = 2) -> None:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.length = len(codes)
        self.bits = max(16, self.length.bit_length())
        self.prefixes = []
        for which in range(moduli):
            terms = codes * _powers(which, self.bits)[: self.length] % PRIMES[which]
            self.prefixes.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms) % PRIMES[which]]))

    def span(self, start: int, end: int, bits: int | None = None) -> tuple[int, ...]:
        """Equal for equal spans of any two texts that use the same ``bits``."""
        bits = bits or self.bits
        return tuple(
            int((p[end] + PRIMES[k] - p[start]) * _powers(k, bits)[(1 << bits) - 1 - start] % PRIMES[k])
            if start < end else 0
            for k, p in enumerate(self.prefixes)
        )

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all spans of ``size`` characters under the first modulus."""
        prefix, prime, count = self.prefixes[0], PRIMES[0], self.length - size + 1
        spans = (prefix[size:] + prime - prefix[:count]) % prime
        return spans * _inverse_powers(self.bits)[:count] % prime


@lru_cache(maxsize=8)
def _inverse_powers(bits: int) -> np.ndarray:
    """Inverses of the first 2**bits powers of the first base, which move a span's hash to the start of a text."""
    prime, powers = PRIMES[0], np.ones(1, np.uint64)
    factor = np.uint64(pow(BASES[0], -1, int(prime)))
    for _ in range(bits):
        powers = np.concatenate([powers, powers * factor % prime])
        factor = factor * factor % prime
    return powers


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """How many characters from place ``i`` of one text equal those from place ``j`` of the other, by binary search."""
    low, high, bits = 0, min(a.length - i, b.length - j), max(a.bits, b.bits)
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(i, i + middle, bits) == b.span(j, j + middle, bits):
            low = middle
        else:
            high = middle - 1
    return low


def fingerprint(hashes: PrefixHashes) -> str:
    """The KEPT smallest hashes of the text's spans of SPAN characters, in hexadecimal. A shorter text is one span."""
    if not hashes.length:
        return ""
    spans = hashes.windows(min(SPAN, hashes.length))
    if len(spans) > 8 * KEPT:
        spans = spans[spans <= np.partition(spans, 4 * KEPT)[4 * KEPT]]
        distinct = np.unique(spans)
        spans = distinct if len(distinct) >= KEPT else hashes.windows(SPAN)
    return np.unique(spans)[:KEPT].astype(">u4").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Share of text that two fingerprints have in common, from 0 to 1; equal fingerprints give 1."""
    if a == b:
        return 1.0
    left, right = ({x[k : k + 8] for k in range(0, len(x), 8)} for x in (a, b))
    smallest = sorted(left | right)
    if max(len(left), len(right)) == KEPT:  # beyond these, a fingerprint may lack hashes that its text has
        smallest = smallest[:KEPT]
    overlap = len(left & right & set(smallest)) / len(smallest)
    return 2 * overlap / (1 + overlap)


_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, "
    "near_next double, shared_start long, edge string, task int, place int"
)
_NAMES = [part.split()[0] for part in _SCHEMA.split(", ")]


def _mark(text: str) -> str:
    return fingerprint(PrefixHashes(text, 1))


def _compare(doc: int, text: str, mark: str, following: str, next_mark: str) -> tuple:
    """The result for a document, whose second half is replaced by the start of the next one."""
    half = len(text) // 2
    edited = text[: len(text) - half] + following[:half]
    own, changed = PrefixHashes(text), PrefixHashes(edited)
    edited_mark = fingerprint(changed)
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    shared = common_extension(own, 0, changed, 0)
    return doc, len(text), digest, mark, edited_mark, likeness(mark, edited_mark), likeness(mark, next_mark), shared, None, None, None


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64()}
    types = [kinds[part.split()[1]] for part in _SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], _NAMES)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and measure how an edit changes it.

    The edited text has the last half of its characters replaced by the first as many of the next document in
    descending ``doc_id`` order (after the last comes the first). Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the edited text and to the
    next document, 0 to 1) and ``shared_start`` (characters before the first difference to the edited text).

    Documents are sorted over all tasks; each task compares neighbours and hands on its first and last text, which are
    matched afterwards. A null text counts as empty; empty texts have an empty fingerprint. Rows without ``doc_id``
    come last, repeated ids follow each other in the order of their texts. A single document is its own next one; an
    empty table gives an empty result. Other columns are ignored.
    """

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, last, first = TaskContext.get().partitionId(), None, None
        for part in slices(batches, 64):
            rows = []
            for doc, text in zip(part.column(0).to_pylist(), strings(part.column(1))):
                mark = _mark(text)
                if last is None:
                    first = (doc, text)
                else:
                    rows.append(_compare(*last, text, mark))
                last = (doc, text, mark)
            if rows:
                yield _batch(rows)
        if last is not None:
            yield _batch([(doc, *[None] * 7, text, task, place) for place, (doc, text) in enumerate((first, last[:2]))])

    def join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 64):
            ids, texts, following = part.column(0).to_pylist(), strings(part.column(1)), strings(part.column(2))
            yield _batch([_compare(d, t, _mark(t), f, _mark(f)) for d, t, f in zip(ids, texts, following)])

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .repartitionByRange(F.desc("doc_id"))
        .sortWithinPartitions(F.desc("doc_id"), "text")
    )
    found = stage(ordered.mapInArrow(neighbours, _SCHEMA), "fingerprints")
    edges = found.where("place is not null")  # two rows for each task
    order = Window.orderBy("task")
    tasks = edges.select("task").distinct().withColumn("next", F.lead("task").over(order))
    tasks = tasks.withColumn("next", F.coalesce("next", F.min("task").over(Window.partitionBy())))
    firsts = edges.where("place = 0").select(F.col("task").alias("next"), F.col("edge").alias("following"))
    lasts = edges.where("place = 1").join(tasks, "task").join(firsts, "next").select("doc_id", "edge", "following")
    inner = found.where("place is null")
    return inner.unionByName(lasts.mapInArrow(join_edges, _SCHEMA)).drop("edge", "task", "place")


def fingerprint_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, before and after an edit."""
    return fingerprint_documents(read_table(spark, base_dir, "documents"))
