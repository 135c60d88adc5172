"""Quality rules whose cutoffs are as strict as labelled documents prove harmless."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distriflow.llm.common import read_table, slices, stage, utf8

#: Documents with fewer words, or more words in repeated windows (in percent), fail whatever the labels say.
MIN_WORDS, REPEATED_PERCENT, WINDOW = 20, 30, 8
#: At most this share of a stratum's good documents may be rejected by all rules together, but for a chance of MISTAKE.
RISK, MISTAKE = 0.02, 0.05
#: Cutoffs of each rule from lenient to strict. A document fails the rule if its measure is greater.
CUTOFFS = {
    "symbols": tuple(k / 200 for k in range(40, 0, -1)),  # signs of [#*$%&|<>] for each character in words
    "capitals": tuple(k / 40 for k in range(38, 3, -1)),  # capitals among A-Z and a-z
    "repeated_lines": tuple(k / 40 for k in range(38, 0, -1)),  # lines equal to an earlier one, among those with a word
    "repeated_words": tuple(k / 100 for k in range(30, 0, -1)),  # words in windows of 8 that occur again
    "long_words": tuple(float(k) for k in range(30, 6, -1)),  # characters for each word
}

_SYMBOL, _CAPITAL, _SMALL, _BLANK, _WITHIN = 1, 2, 4, 8, 16
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b"#*$%&|<>")] |= _SYMBOL
_KINDS[65:91] |= _CAPITAL
_KINDS[97:123] |= _SMALL
_KINDS[list(b" \t\n\r\x0b\x0c")] |= _BLANK
_KINDS[128:192] |= _WITHIN  # a character's later bytes
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES_SCHEMA = "doc_id long, stratum string, " + ", ".join(f"{c} long" for c in _COUNTS) + ", " + ", ".join(f"{r} double" for r in CUTOFFS)


def _repeated_words(words: list[list[bytes]], sizes: np.ndarray) -> np.ndarray:
    """How many words of each text are in a window of WINDOW words that the text has twice or more."""
    ends = np.cumsum(sizes)
    names = pa.array([word for own in words for word in own], pa.binary()).dictionary_encode().indices.to_numpy()
    owner = np.repeat(np.arange(len(sizes)), sizes)
    if len(names) < WINDOW:
        return np.zeros(len(sizes), np.int64)
    names, width = names.astype(np.int64), 1
    while width < WINDOW:  # name pairs of neighbouring windows, each time twice as wide
        names = pd.factorize(names[:-width] * (names.max() + 1) + names[width:])[0]
        width *= 2
    start = np.flatnonzero(np.arange(len(names)) + WINDOW <= ends[owner[: len(names)]])
    twice = pd.Series(names[start] * len(sizes) + owner[start]).duplicated(keep=False).to_numpy()
    change = np.zeros(len(owner) + 1, np.int64)
    np.add.at(change, start[twice], 1)
    np.add.at(change, start[twice] + WINDOW, -1)
    return np.bincount(owner[np.cumsum(change[:-1]) > 0], minlength=len(sizes))


def text_measures(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The counts and the rules' measures of every text; shares of nothing are 0."""
    words = [text.split() for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]
    n_lines = np.fromiter(map(len, lines), np.int64, len(lines))
    distinct = np.fromiter((len(set(own)) for own in lines), np.int64, len(lines))
    kinds = _KINDS[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    length = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    starts = np.cumsum(length) - length

    def count(kind: int) -> np.ndarray:
        return np.add.reduceat((kinds & kind != 0).astype(np.int64), starts)

    chars, symbols, capitals = length - count(_BLANK | _WITHIN), count(_SYMBOL), count(_CAPITAL)
    repeated = _repeated_words(words, sizes)
    return {
        "n_words": sizes, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": n_lines - distinct, "n_repeat_words": repeated,
        "symbols": symbols / np.maximum(chars, 1),
        "capitals": capitals / np.maximum(capitals + count(_SMALL), 1),
        "repeated_lines": (n_lines - distinct) / np.maximum(n_lines, 1),
        "repeated_words": repeated / np.maximum(sizes, 1),
        "long_words": chars / np.maximum(sizes, 1),
    }


def measure_documents(docs: DataFrame, stratum: str | None = "lang") -> DataFrame:
    """``doc_id``, ``stratum``, the counts and the rules' measures of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = text_measures(utf8(part.column(2)))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *map(pa.array, found.values())], ["doc_id", "stratum", *found])

    group = F.col(stratum) if stratum else F.lit(None)
    columns = F.col("doc_id").cast("long").alias("doc_id"), group.cast("string").alias("stratum"), F.col("text").cast("string").alias("text")
    return docs.select(*columns).mapInArrow(measure, MEASURES_SCHEMA)


def chance_of_so_few(rejected: int, documents: int, risk: float) -> float:
    """Probability of at most ``rejected`` rejections among ``documents`` if each is rejected with probability ``risk``."""
    if rejected >= risk * documents:
        return 1.0
    ways = math.lgamma(documents + 1) - math.lgamma(rejected + 1) - math.lgamma(documents - rejected + 1)
    term = math.exp(ways + rejected * math.log(risk) + (documents - rejected) * math.log1p(-risk))
    total = 0.0
    while term > 1e-12 * total:
        total += term
        term *= rejected * (1 - risk) / ((documents - rejected + 1) * risk)
        rejected -= 1
    return total


def _first_rejecting(rule: str) -> F.Column:
    """Number of the first cutoff that a document fails; it fails all later ones as well."""
    measure = F.col(rule)
    return F.size(F.filter(F.array(*map(F.lit, CUTOFFS[rule])), lambda cutoff: measure <= cutoff))


def choose_cutoffs(measures: DataFrame, good: DataFrame, risk: float = RISK, mistake: float = MISTAKE) -> DataFrame:
    """``stratum`` and the cutoff of every rule; null where no cutoff is proven.

    ``good`` lists the ``doc_id`` of documents labelled as good; none of them shaped the rules. For each stratum and rule
    the cutoffs are tested in their fixed order, from lenient to strict: a cutoff passes while so few rejected good
    documents would be unlikely if it rejected more than its share of ``risk``. Testing ends at the first that fails, so
    the order needs no correction; ``mistake`` is divided by the number of strata and rules. With all of them, rules
    reject at most ``risk`` of the good documents of every stratum, with a probability of 1 - ``mistake``.
    """
    known = measures.where(~base_failed()).join(good.select("doc_id").distinct(), "doc_id", "left_semi")
    steps = [F.struct(F.lit(rule).alias("rule"), _first_rejecting(rule).alias("step")) for rule in CUTOFFS]
    counts = stage(known.select("stratum", F.inline(F.array(*steps))).groupBy("stratum", "rule", "step").count(), "rule-counts")
    strata = counts.select("stratum").distinct().count()
    least = mistake / max(1, strata * len(CUTOFFS))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        chosen: dict[str, object] = {"stratum": rows["stratum"].iloc[0]}
        for rule, cutoffs in CUTOFFS.items():
            own = rows[rows["rule"] == rule]
            rejected = np.bincount(own["step"], own["count"], len(cutoffs) + 1).astype(int)
            documents, chosen[rule] = int(rejected.sum()), None
            for cutoff, so_far in zip(cutoffs, np.cumsum(rejected).tolist()):
                if chance_of_so_few(so_far, documents, risk / len(CUTOFFS)) > least:
                    break
                chosen[rule] = cutoff
        return pd.DataFrame([chosen])

    return counts.groupBy("stratum").applyInPandas(choose, "stratum string, " + ", ".join(f"{rule} double" for rule in CUTOFFS))


def base_failed() -> F.Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str | None = "lang", risk: float = RISK, mistake: float = MISTAKE) -> DataFrame:
    """Counts and verdict of every document: ``base_failed``, ``failed_rules`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good documents). Every value of the column ``stratum`` gets cutoffs of
    its own, see :func:`choose_cutoffs`; a stratum with too few labelled documents for a proof has only the base rules.

    Null and empty texts have no words and fail. Null strata are one stratum. Repeated rows return repeated rows, rows
    without ``doc_id`` are judged like others and an empty table gives an empty result. Other columns are ignored.
    """
    measures = stage(measure_documents(docs, stratum), "rule-measures")
    cutoffs = stage(choose_cutoffs(measures, labels.where("quality = 1"), risk, mistake), "rule-cutoffs")
    limits = cutoffs.select(F.col("stratum").alias("_stratum"), *[F.col(rule).alias(f"_{rule}") for rule in CUTOFFS])
    judged = measures.join(limits, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
    failed = F.array_compact(F.array(*[F.when(F.col(rule) > F.col(f"_{rule}"), F.lit(rule)) for rule in CUTOFFS]))
    return judged.select("doc_id", *_COUNTS, base_failed().alias("base_failed"), failed.alias("failed_rules")).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def quality_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule verdicts on all documents, with cutoffs for each language."""
    return apply_quality_rules(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
