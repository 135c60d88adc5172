"""Document quality from a linear-chain model that labels every line good or bad."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distriflow.llm.common import read_table, slices, utf8
from distriflow.llm.crf import Chain, fit, forward_backward

#: Most labelled documents that the model is trained on, and most bytes of all their texts: the driver holds no more.
TRAINING_DOCUMENTS, TRAINING_BYTES = 4_000, 80_000_000
#: Documents with at least this score are predicted to be good.
GOOD_SCORE = 0.7

#: Every measure of a line is a share from 0 to 1 in so many steps.
STEPS = 12
_LETTER, _SMALL, _DIGIT, _SPACE, _POINT, _OTHER = range(6)
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[[*range(65, 91), *range(128, 256)]] = _LETTER
_KINDS[97:123] = _SMALL
_KINDS[48:58] = _DIGIT
_KINDS[list(b" \t\n\r\x0b\x0c")] = _SPACE
_KINDS[list(b".,;:'-")] = _POINT
#: Measures of a line; each also counts for the lines before and after it.
MEASURES = 7
FEATURES = 3 * MEASURES * (STEPS + 1)


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature indices and length of every line of ``texts``, and the number of lines of each text (at least one).

    A line is measured by its capitals, digits, other signs, spaces, distinct words, length, and words that it has in
    common with nothing but itself: a line that occurs again in the document scores zero there.
    """
    lines, sizes, distinct, single = [], [], [], []
    for text in texts:
        own = text.split(b"\n")
        sizes.append(len(own))
        lines += own
        seen: dict[bytes, int] = {}
        for line in own:
            seen[line] = seen.get(line, 0) + 1
        for line in own:
            words = line.split()
            distinct.append(len(set(words)) / len(words) if words else 1.0)
            single.append(1.0 / seen[line])
    data = _KINDS[np.frombuffer(b"\n".join(lines) + b"\n", np.uint8)]
    length = np.fromiter(map(len, lines), np.int64, len(lines))
    starts = np.cumsum(length + 1) - length - 1
    counts = np.stack([np.add.reduceat((data == kind).astype(np.int64), starts) for kind in range(6)], 1)
    counts[:, _SPACE] -= 1  # the line's end
    share = counts / np.maximum(length, 1)[:, None]
    letters = np.maximum(counts[:, _LETTER] + counts[:, _SMALL], 1)
    measures = np.stack(
        [counts[:, _LETTER] / letters, np.sqrt(share[:, _DIGIT]), np.sqrt(share[:, _OTHER]), np.minimum(1, 2 * share[:, _SPACE]),
         np.array(distinct), np.minimum(1, np.log1p(length) / 10), np.array(single)], 1
    )
    step = (measures * (STEPS - 1)).round().astype(np.int64)
    sizes_ = np.array(sizes, np.int64)
    first = np.cumsum(sizes_) - sizes_
    before, after = np.roll(step, 1, axis=0), np.roll(step, -1, axis=0)
    before[first] = STEPS  # no line there
    after[first + sizes_ - 1] = STEPS
    blocks = np.arange(3 * MEASURES) * (STEPS + 1)
    return np.concatenate([step, before, after], 1) + blocks, length, sizes_


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: its id's checksum leaves a remainder of 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Chain:
    """Fit the line model to ``labels`` (``doc_id``, ``quality``), each line taking its document's label.

    Uses the whole texts of at most ``documents`` labelled documents, in the order of a hash of their ids and up to
    TRAINING_BYTES in all, and never those held out.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out()).select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    rows, size = [], 0
    for row in texts.orderBy(F.xxhash64("doc_id"), "doc_id", "text").toLocalIterator():
        size += len(row.text or b"")
        if rows and size > TRAINING_BYTES:
            break
        rows.append(row)
    if not rows:
        return Chain(np.zeros((FEATURES, 2)), np.zeros((2, 2)), np.zeros(2))
    indices, _, sizes = line_features([bytes(row.text or b"") for row in rows])
    states = np.repeat(np.array([row.quality for row in rows]), sizes)
    return fit(indices, states, sizes, FEATURES, 2)


def score_quality(docs: DataFrame, model: Chain) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` of every document.

    The score is the mean probability that a line is good, weighted by the lines' lengths. A null or empty text is one
    empty line. Repeated rows return repeated rows, rows without ``doc_id`` are scored like others and an empty table
    gives an empty result. Only the text counts; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            indices, length, sizes = line_features(utf8(part.column(1)))
            good = forward_backward(model, model.scores(indices), sizes)[0][:, 1]
            first = np.cumsum(sizes) - sizes
            weight = length + 1.0
            total = np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(total.clip(0, 1))], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def score_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of all documents, learned from the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    return score_quality(docs, train_quality(docs, read_table(spark, base_dir, "labels")))
