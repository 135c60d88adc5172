"""Periodic runs of words in texts, found by comparing words a period apart with a grammar of the text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distriflow.llm.common import mix, slices, utf8

#: A run has at least so many words, and its period at least so many times.
MIN_WORDS, MIN_PERIODS = 6, 4
#: Candidate pairs that are extended at once.
BATCH_PAIRS = 200_000

RUNS_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class Grammar:
    """Run-length grammar of a sequence by recompression: equal stretches have equal names but for their ends.

    Each level names the phrases of the level below: first all blocks of one repeated symbol, then pairs of a left and a
    right symbol, in turn. Which symbols are left ones is drawn from a hash of their names. Levels are built only as
    high as queries reach.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = [symbols]
        #: By level: where the phrases of the next level begin (and the end of all), and the phrase of each symbol.
        self.first: list[np.ndarray] = []
        self.phrase: list[np.ndarray] = []

    def _grow(self) -> None:
        symbols, level = self.symbols[-1], len(self.first)
        if level % 2:
            left = mix(symbols.astype(np.uint64) + np.uint64(level << 40)) >> np.uint64(63) == 0
            begins = ~(left[:-1] & ~left[1:])
        else:
            begins = symbols[1:] != symbols[:-1]
        begins = np.concatenate([[True], begins, [True]])
        first = np.flatnonzero(begins)
        size, start = np.diff(first), first[:-1]
        rest = np.where(size > 1, symbols[np.minimum(start + 1, len(symbols) - 1)] + 1, 0) if level % 2 else size
        self.symbols.append(pd.factorize(symbols[start] * (rest.max() + 1) + rest)[0])
        self.first.append(first)
        self.phrase.append(np.cumsum(begins[:-1]) - 1)

    def _shared(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray | int:
        """How many symbols from equal ones at ``a`` and ``b`` on are equal for sure: in blocks, the rest of the shorter one."""
        if level % 2:
            return 1
        first, phrase = self.first[level], self.phrase[level]
        return np.minimum(first[phrase[a] + 1] - a, first[phrase[b] + 1] - b)

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common stretch from the places ``a`` and from the places ``b`` on, pair by pair.

        No pair may be equal, and the sequence must end with a symbol of its own. Pairs climb the levels while they are
        equal, skipping whole phrases, and come down to the first difference.
        """
        start, left, right = a, a.copy(), b.copy()
        stopped: list[np.ndarray] = []
        active, level = np.arange(len(a)), 0
        while True:
            differing = []
            for _ in range(3):  # two steps lead to the start of a phrase on both sides
                equal = self.symbols[level][left[active]] == self.symbols[level][right[active]]
                differing.append(active[~equal])
                active = active[equal]
                if not len(active):
                    break
                if level == len(self.first):
                    self._grow()
                first, phrase = self.first[level], self.phrase[level]
                x, y = left[active], right[active]
                inside = (first[phrase[x]] != x) | (first[phrase[y]] != y)
                step = np.where(inside, self._shared(level, x, y), 0)
                left[active] += step
                right[active] += step
                if not inside.any():
                    break
            stopped.append(np.concatenate(differing))
            if not len(active):
                break
            left[active], right[active] = self.phrase[level][left[active]], self.phrase[level][right[active]]
            level += 1
        active = stopped.pop()
        while level:
            level -= 1
            x, y = self.first[level][left[active]], self.first[level][right[active]]
            step = np.where(self.symbols[level][x] == self.symbols[level][y], self._shared(level, x, y), 0)
            left[active], right[active] = x + step, y + step
            active = np.concatenate([active, stopped.pop()])
        return left - start


def periodic_runs(words: np.ndarray, longest: int, min_words: int, min_periods: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs in ``words``, in this order.

    ``words`` holds sequences of at most ``longest`` words with a symbol of its own before, between and after them. A run
    of period p with p * ``min_periods`` words holds a pair of equal words p apart that begins on the grid of its
    (``min_periods`` - 1) * p places. So these pairs, n log n in all, are extended both ways.
    """
    forward, backward = Grammar(words), Grammar(words[::-1].copy())
    found, waiting, held = [], [], 0

    def extend() -> None:
        start, period = (np.concatenate(column) for column in zip(*waiting))
        ahead = forward.common_extension(start, start + period)
        behind = backward.common_extension(len(words) - start, len(words) - start - period)
        length = behind + period + ahead
        runs = np.stack([start - behind, length, period], 1)
        found.append(runs[length >= np.maximum(min_words, min_periods * period)])

    for period in range(1, longest // min_periods + 1):
        grid = (min_periods - 1) * period
        start = np.flatnonzero(words[: len(words) - period : grid] == words[period::grid]) * grid
        if len(start):
            waiting.append((start, np.full(len(start), period)))
            held += len(start)
        if held > BATCH_PAIRS:
            extend()
            waiting, held = [], 0
    if waiting:
        extend()
    if not found:
        return (np.zeros(0, np.int64),) * 3
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    once = np.ones(len(runs), bool)  # a run also has the multiples of its period
    once[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[once]
    return tuple(runs[np.lexsort((runs[:, 2], runs[:, 0]))].T)


def text_runs(texts: list[bytes], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> tuple[list, np.ndarray, tuple]:
    """Words of each text, where each text begins in one numbering of all words, and the runs in that numbering."""
    words = [text.split() for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    begins = np.cumsum(sizes + 1) - sizes
    symbols = np.full(sizes.sum() + len(texts) + 1, -1)
    separators = np.concatenate([[0], begins + sizes])
    inside = np.ones(len(symbols), bool)
    inside[separators] = False
    names = pa.array([word for own in words for word in own], pa.binary()).dictionary_encode()
    symbols[inside] = names.indices.to_numpy()
    symbols[separators] = len(names.dictionary) + np.arange(len(separators))
    return words, begins, periodic_runs(symbols, int(sizes.max(initial=0)), min_words, min_periods)


def find_word_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Periodic runs of every document and its text without the repetitions.

    Returns ``doc_id``, ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in words, by start, then period) and
    ``collapsed``. A run is a stretch of at least ``min_words`` words in which every word equals the one ``period`` words
    before it, at least ``min_periods`` (2 or more) periods long, with the smallest period possible, and which can't be
    extended. ``collapsed`` has all words but those that a run repeats, with single spaces. Words end at ASCII white space.

    Null and empty texts have no words, no runs and an empty ``collapsed``. Repeated rows return repeated rows, rows
    without ``doc_id`` are read like others and an empty table gives an empty result. Other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words, begins, (start, length, period) = text_runs(utf8(part.column(1)), min_words, min_periods)
            owner = np.searchsorted(begins, start, "right") - 1
            start = start - begins[owner]
            collapsed = [b" ".join(own) for own in words]
            for doc in np.unique(owner).tolist():
                kept = np.ones(len(words[doc]), bool)
                for k in np.flatnonzero(owner == doc).tolist():
                    kept[start[k] + period[k] : start[k] + length[k]] = False
                collapsed[doc] = b" ".join([words[doc][k] for k in np.flatnonzero(kept).tolist()])
            runs = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], ["start", "length", "period"])
            offsets = np.searchsorted(owner, np.arange(len(words) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(own) for own in words], pa.int64()), pa.ListArray.from_arrays(offsets, runs), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, RUNS_SCHEMA)


def summarize_word_runs(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest run (ties: smallest start, then period) and digests of all results."""
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length AS length, r.start AS start, r.period AS period)))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("r"), listed.alias("listed"), "collapsed")
    return rows.select(
        "doc_id",
        "n_runs",
        F.col("r.start").alias("start"),
        (-F.col("r.length")).alias("length"),
        F.col("r.period").alias("period"),
        F.expr("-r.length * 1000 div r.period").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
