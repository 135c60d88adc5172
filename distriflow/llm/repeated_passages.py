"""Passages that repeat across documents: chunks cut by content find the candidates, runs of words confirm them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from distriflow.llm.common import mix, read_table, slices, stage, utf8, word_hashes

#: Passages of more words than this count as repeated.
MIN_WORDS = 50
#: The gear hash covers so many words, and a text is cut where it is lower than so many places before and after.
GEAR_WORDS, REACH = 4, 3

_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WINDOWS = "doc_id long, word int, start int, end int, digest long"


class Words:
    """The words of a text with the white space after them, their chunks, and hashes of any run of them.

    A rolling gear hash of the last words, doubled with each word that enters, cuts the text at its local minima. So a cut
    depends on the words around it only, and an insertion shifts no cut further on.
    """

    def __init__(self, text: bytes, words: np.ndarray):
        space = np.concatenate([[True], _SPACE[np.frombuffer(text, np.uint8)], [True]])
        self.starts, self.ends = np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])
        spaced = words[:-1].copy()
        for k in np.flatnonzero((self.starts[1:] - self.ends[:-1] > 1) | (np.frombuffer(text, np.uint8)[self.ends[:-1]] != 0x20)).tolist():
            spaced[k] ^= np.uint64(xxhash.xxh3_64_intdigest(text[self.ends[k] : self.starts[k + 1]]))
        self.words = words
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spaced * np.cumprod(np.full(len(spaced), _BASE, np.uint64)))])
        self._back = np.cumprod(np.full(len(spaced) + 1, _INVERSE, np.uint64))
        gear, width = spaced, 1
        while width < GEAR_WORDS:
            gear = gear[width:] + (gear[:-width] << np.uint64(width))
            width *= 2
        around = np.lib.stride_tricks.sliding_window_view(gear, 2 * REACH + 1) if len(gear) > 2 * REACH else np.zeros((0, 1), np.uint64)
        #: A chunk reaches from one cut to the next.
        self.cuts = np.flatnonzero(around.min(axis=1) == around[:, min(REACH, around.shape[1] - 1)]) + GEAR_WORDS + REACH

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words from ``start`` up to ``end``, with the white space after each."""
        return mix((self._sums[end] - self._sums[start]) * self._back[start])

    def chunks(self) -> np.ndarray:
        return self.hashes(self.cuts[:-1], self.cuts[1:]).view(np.int64)

    def windows(self, min_words: int) -> np.ndarray:
        """Digest of every run of ``min_words`` + 1 words and the white space between them."""
        start = np.arange(len(self.words) - min_words)
        return mix(self.hashes(start, start + min_words) ^ self.words[min_words:]).view(np.int64)

    def chunks_within(self, min_words: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last (exclusive) chunk of each of these runs whose cuts depend on nothing outside the run."""
        start = np.arange(len(self.words) - min_words)
        first = np.searchsorted(self.cuts, start + GEAR_WORDS + REACH)
        return first, np.maximum(first, np.searchsorted(self.cuts, start + min_words - REACH, "right") - 1)


def read_words(text: bytes, min_words: int) -> Words | None:
    """The words of ``text``, or None if there are not more than ``min_words``."""
    words = word_hashes(text.split())
    return Words(text, words) if len(words) > min_words else None


def _chunks(docs: DataFrame, min_words: int) -> DataFrame:
    """The distinct chunk digests of every document, and a null for one with a run too short on cuts to hold a chunk."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            ids, digests = [], []
            for doc, text in zip(part.column(0).to_pylist(), utf8(part.column(1))):
                if found := read_words(text, min_words):
                    first, last = found.chunks_within(min_words)
                    own = [pa.array(np.unique(found.chunks()))] + [pa.nulls(1, pa.int64())] * bool((first == last).any())
                    digests += own
                    ids.append(np.full(sum(map(len, own)), doc))
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.concat_arrays(digests)], ["doc_id", "chunk"])

    return docs.mapInArrow(cut, "doc_id long, chunk long")


def _windows(docs: DataFrame, min_words: int) -> DataFrame:
    """Place (word and characters) and digest of the runs of words in which every chunk is among the document's ``chunks``."""

    def window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for doc, text, shared in zip(part.column(0).to_pylist(), utf8(part.column(1)), part.column(2)):
                if not (found := read_words(text, min_words)):
                    continue
                alone = np.concatenate([[0], np.cumsum(~np.isin(found.chunks(), shared.values.to_numpy()))])
                first, last = found.chunks_within(min_words)
                at = np.flatnonzero(alone[np.minimum(last, len(alone) - 1)] == alone[np.minimum(first, len(alone) - 1)])
                characters = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
                places = characters[found.starts[at]], characters[found.ends[at + min_words]]
                rows.append((np.full(len(at), doc), at, *places, found.windows(min_words)[at]))
            if rows:
                kinds = (pa.int64(), *[pa.int32()] * 3, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c), kind) for c, kind in zip(zip(*rows), kinds)],
                    [name.split()[0] for name in _WINDOWS.split(", ")],
                )

    return docs.mapInArrow(window, _WINDOWS)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of more than ``min_words`` (at least 1) whole words that also stand in another document.

    Texts are cut into chunks by their content. Runs of words whose chunks all stand in other documents too are compared in
    full, and so are the rare runs without a chunk, so that none is missed.

    Returns ``doc_id``, ``start`` and ``end`` (characters, end exclusive), ``n_words``, ``first_doc_id`` and ``duplicate``
    (false where the passage is the first copy). Each run of ``min_words`` + 1 words belongs to the smallest ``doc_id``
    that holds all of it; a passage joins neighbouring runs of the same first document. So text shared only in part, such
    as a common sentence, doesn't count, and without the duplicates one copy of every run remains. Where parts of a text
    have different first documents, their passages overlap.

    Null and empty texts have no passages, nor have rows without ``doc_id``. Rows that repeat a ``doc_id`` count as
    one document. An empty table gives an empty result. Other columns are ignored.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    owners = F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id")
    chunks = stage(_chunks(texts, min_words), "passage-chunks")
    repeated = chunks.where("chunk IS NOT NULL").groupBy("chunk").agg(*owners).where("first_doc_id < last_doc_id")
    shared = chunks.join(repeated, "chunk", "left_semi").select("doc_id", "chunk").unionByName(chunks.where("chunk IS NULL"))
    marked = texts.join(shared.groupBy("doc_id").agg(F.collect_set("chunk").alias("chunks")), "doc_id")
    windows = stage(_windows(marked, min_words), "passage-windows")
    copied = windows.join(windows.groupBy("digest").agg(*owners).where("first_doc_id < last_doc_id"), "digest")
    order = Window.partitionBy("doc_id", "first_doc_id").orderBy("word")
    return (
        copied.select("doc_id", "first_doc_id", "word", "start", "end", (F.col("word") - F.dense_rank().over(order)).alias("run"))
        .groupBy("doc_id", "first_doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), (F.max("word") - F.min("word") + min_words + 1).cast("int").alias("n_words"))
        .select("doc_id", "start", "end", "n_words", "first_doc_id", (F.col("doc_id") != F.col("first_doc_id")).alias("duplicate"))
    )


def repeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of more than 50 words that repeat across documents."""
    return repeated_passages(read_table(spark, base_dir, "documents"))
