"""Benchmark passages in training documents, found in suffix arrays of the documents."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distriflow.llm.common import mix, read_table, slices, stage, utf8, word_hashes

#: Consecutive words that count as a copied passage.
WINDOW_WORDS = 13
#: A document is contaminated when at least one in this many of its words is copied.
SHARE = 20
#: Most words of benchmark items that are searched for at a time.
BLOCK_WORDS = 2_000_000
#: Documents whose words share one suffix array.
SHARD_DOCUMENTS = 2_048
#: Suffixes are told apart from the benchmark's by so many leading words before they are sorted.
LEAD_WORDS = 4

_FILTER_BITS = 22
_SIGNS = np.arange(256, dtype=np.uint8)
_SIGNS[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = 0x20
_SIGNS = bytes(_SIGNS)


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: A-Z as a-z; letters a-z, digits and all characters beyond ASCII belong to words."""
    return text.lower().translate(_SIGNS).split()


@dataclass
class Suffixes:
    """The suffixes of all benchmark items that start a window, with the words that each must match."""

    items: list[str]
    words: np.ndarray  # hashes of the words of all items, each item followed by ``longest`` zeros
    starts: np.ndarray
    item: np.ndarray
    window: np.ndarray
    longest: int
    lead: int
    leads: np.ndarray  # bit for each hash of leading words


def _lead_hashes(words: np.ndarray, lead: int) -> np.ndarray:
    """Hash of the ``lead`` words from each place on; the last places lack words and count as followed by zeros."""
    padded = np.concatenate([words, np.zeros(lead, np.uint64)])
    rolled = padded[: len(words)]
    for k in range(1, lead):
        rolled = mix(rolled) + padded[k : k + len(words)]
    return (mix(rolled) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


def benchmark_suffixes(items: list[tuple[str, bytes]], window_words: int) -> Suffixes:
    hashed = [(name, word_hashes(words_of(text))) for name, text in items]
    hashed = [(name, words) for name, words in hashed if len(words)]
    longest = max((len(words) for _, words in hashed), default=0)
    gap = np.zeros(window_words, np.uint64)
    starts, item, window, at = [], [], [], 0
    for k, (_, words) in enumerate(hashed):
        own = min(window_words, len(words))
        count = len(words) - own + 1
        starts.append(at + np.arange(count))
        item.append(np.full(count, k))
        window.append(np.full(count, own))
        at += len(words) + window_words
    flat = np.concatenate([part for _, words in hashed for part in (words, gap)] or [gap])
    starts, item, window = (np.concatenate(x or [np.zeros(0, np.int64)]) for x in (starts, item, window))
    lead = min(LEAD_WORDS, int(window.min(initial=LEAD_WORDS)))
    leads = np.zeros(1 << _FILTER_BITS, bool)
    leads[_lead_hashes(flat, lead)[starts]] = True
    return Suffixes([name for name, _ in hashed], flat, starts, item, window, longest, lead, leads)


def _rows(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """``width`` words from each start as one fixed-size string, whose byte order sorts suffixes."""
    table = words[starts[:, None] + np.arange(width)].astype(">u8")
    return np.ascontiguousarray(table).view(f"S{8 * width}").ravel()


def search_shard(texts: list[bytes], test: Suffixes, window_words: int, before: list[dict] | None = None) -> list[dict]:
    """Words, spans of copied words, benchmark items, longest match and its place for each text.

    ``before`` has what other parts of the benchmark gave for the same texts; the result covers both. Builds the suffix array of the texts' words, leaving out suffixes whose first words start no benchmark window, and
    finds every benchmark suffix in it by binary search.
    """
    hashed = [word_hashes(words_of(text)) for text in texts]
    gap = np.zeros(window_words, np.uint64)
    sizes = np.array([len(words) for words in hashed])
    begins = np.cumsum(sizes + window_words) - sizes - window_words
    corpus = np.concatenate([part for words in hashed for part in (words, gap)] or [gap])
    hit = np.zeros(len(corpus) + 1, np.int64)
    items: list[set[str]] = [set() for _ in texts]
    longest, place = np.zeros(len(texts), np.int64), np.full(len(texts), -1)
    for doc, known in enumerate(before or []):
        np.add.at(hit, begins[doc] + np.array(known["hit_starts"], np.int64), 1)
        np.add.at(hit, begins[doc] + np.array(known["hit_ends"], np.int64), -1)
        items[doc].update(known["items"])
        longest[doc], place[doc] = known["longest_match"], known["match_word"]
    if len(test.starts):
        candidates = np.flatnonzero(test.leads[_lead_hashes(corpus, test.lead)] & (corpus != 0))
        suffixes = _rows(corpus, np.minimum(candidates, len(corpus) - window_words), window_words)
        order = np.argsort(suffixes, kind="stable")
        suffixes, candidates = suffixes[order], candidates[order]
        wanted = test.words[test.starts[:, None] + np.arange(window_words)]
        short = np.arange(window_words) >= test.window[:, None]
        low = np.where(short, np.uint64(0), wanted).astype(">u8").view(f"S{8 * window_words}").ravel()
        high = np.where(short, np.uint64(2**64 - 1), wanted).astype(">u8").view(f"S{8 * window_words}").ravel()
        first, last = np.searchsorted(suffixes, low, "left"), np.searchsorted(suffixes, high, "right")
        for k in np.flatnonzero(first < last):
            found, own = candidates[first[k] : last[k]], int(test.window[k])
            np.add.at(hit, found, 1)
            np.add.at(hit, found + own, -1)
            matched = np.full(len(found), own)
            going = np.arange(len(found))
            while len(going):  # on from the window, as long as words agree
                a, b = corpus[np.minimum(found[going] + matched[going], len(corpus) - 1)], test.starts[k] + matched[going]
                b = test.words[np.minimum(b, len(test.words) - 1)]
                going = going[(a == b) & (a != 0)]
                matched[going] += 1
            docs = np.searchsorted(begins, found, "right") - 1
            name = test.items[test.item[k]]
            for doc in np.unique(docs).tolist():
                items[doc].add(name)
            np.maximum.at(longest, docs, matched)
            best = matched == longest[docs]
            place[docs[best]] = found[best] - begins[docs[best]]
    edges = np.diff(np.concatenate([[0], np.cumsum(hit[:-1]) > 0, [0]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)  # the gaps keep spans of two texts apart
    first, last = np.searchsorted(starts, begins), np.searchsorted(starts, begins + sizes)
    return [
        {
            "n_words": int(sizes[k]), "hit_starts": (starts[first[k] : last[k]] - begins[k]).tolist(),
            "hit_ends": (ends[first[k] : last[k]] - begins[k]).tolist(), "items": sorted(items[k]),
            "longest_match": int(longest[k]), "match_word": int(place[k]),
        }
        for k in range(len(texts))
    ]


def benchmark_blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str, bytes]]]:
    """Names and texts of the items, in blocks of at most ``block_words`` words unless one item has more."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text")).toLocalIterator():
        text = bytes(row.text or b"")
        words = len(words_of(text))
        if block and size + words > block_words:
            yield block
            block, size = [], 0
        block.append((row.item_id or "", text))
        size += words
    yield block


_FOUND = pa.schema([
    ("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("hit_starts", pa.list_(pa.int64())),
    ("hit_ends", pa.list_(pa.int64())), ("items", pa.list_(pa.string())), ("longest_match", pa.int64()), ("match_word", pa.int64()),
])
_FOUND_SCHEMA = (
    "doc_id long, text string, n_words long, hit_starts array<long>, hit_ends array<long>, items array<string>, "
    "longest_match long, match_word long"
)
_SCHEMA = (
    "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
    "longest_match long, match_word long"
)


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, share: int = SHARE, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """How much of each document stands in ``benchmark`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or a shorter item as a whole. A document word inside any
    occurrence of a window is hit. Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items`` (items with windows there),
    ``items_sha256`` (of their ids, sorted as strings and comma-joined), ``contaminated`` (at least one in ``share``
    words is hit), ``longest_match`` (words) and ``match_word`` (its first word's place in the document, or -1).

    Null and blank texts have no words and are clean; such items have no windows. An item without ``item_id`` is
    named by an empty string. Repeated rows return repeated rows, rows without ``doc_id`` are searched like others and
    an empty table on either side gives no hits. Other columns are ignored. The benchmark is sent to all tasks in blocks
    of ``block_words`` words. Each block is searched for in all documents, which carry what earlier blocks found, so
    that words hit by several blocks count once.
    """
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = benchmark_blocks(benchmark, block_words)
    block = next(blocks)
    for following in blocks:
        found = stage(_search(found, block, window_words), "benchmark-hits")
        block = following
    return _search(found, block, window_words, share)


def _search(docs: DataFrame, block: list[tuple[str, bytes]], window_words: int, share: int | None = None) -> DataFrame:
    """What ``block`` and the blocks before it have in common with ``docs``; with ``share``, the final counts."""
    shared = docs.sparkSession.sparkContext.broadcast(benchmark_suffixes(block, window_words))
    searched = "items" in docs.columns

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SHARD_DOCUMENTS):
            before = part.select(_FOUND.names[2:]).to_pylist() if searched else None
            found = search_shard(utf8(part.column(1)), shared.value, window_words, before)
            if share is None:
                columns = [pa.array([row[field.name] for row in found], field.type) for field in list(_FOUND)[2:]]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns], _FOUND.names)
                continue
            rows = []
            for row in found:
                n, hit, items = row["n_words"], sum(row["hit_ends"]) - sum(row["hit_starts"]), row["items"]
                digest = hashlib.sha256(",".join(items).encode()).hexdigest()
                rows.append((n, hit, len(items), digest, hit > 0 and share * hit >= n, row["longest_match"], row["match_word"]))
            kinds = (*[pa.int64()] * 3, pa.string(), pa.bool_(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *[pa.array(c, t) for c, t in zip(zip(*rows), kinds)]],
                [name.split()[0] for name in _SCHEMA.split(", ")],
            )

    return docs.mapInArrow(search, _FOUND_SCHEMA if share is None else _SCHEMA)


def benchmark_overlap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return benchmark_overlap(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
