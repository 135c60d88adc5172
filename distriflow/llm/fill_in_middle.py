"""Fill-in-the-middle examples: texts cut at two word or character boundaries, with the middle moved to the end."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distriflow.llm.common import read_table, slices, strings

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Shares of the texts that are rearranged at all, and of those that begin with the suffix, in percent.
MOVED_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20

#: Places that a container covers, and the most that it lists one by one.
CONTAINER, LISTED = 1 << 16, 4096
_LETTERS = np.zeros(128, bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True


class Boundaries:
    """A set of places in a text, kept in the smallest of three forms for every CONTAINER places.

    Few places are listed, many are bits, and stretches of neighbours are runs (first place and number before it).
    Running totals of the containers lead to the one that holds the n-th place.
    """

    def __init__(self, marks: np.ndarray):
        """``marks`` has a true value at every place in the set."""
        self.containers = [self._container(marks[k : k + CONTAINER]) for k in range(0, len(marks), CONTAINER)]
        self.before = np.cumsum([0, *[size for _, size, _ in self.containers]])

    @staticmethod
    def _container(marks: np.ndarray) -> tuple[str, int, tuple[np.ndarray, ...]]:
        places = np.flatnonzero(marks)
        firsts = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        if 4 * len(firsts) <= min(2 * len(places), CONTAINER // 8):
            return "runs", len(places), (places[firsts].astype(np.uint16), firsts.astype(np.uint16))
        if len(places) <= LISTED:
            return "list", len(places), (places.astype(np.uint16),)
        bits = np.packbits(marks)
        return "bits", len(places), (bits, np.cumsum(np.bitwise_count(bits), dtype=np.uint32))

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, n: int) -> int:
        """The n-th smallest place, from 0."""
        number = int(np.searchsorted(self.before, n, "right")) - 1
        n -= int(self.before[number])
        form, _, data = self.containers[number]
        if form == "list":
            place = int(data[0][n])
        elif form == "runs":
            run = int(np.searchsorted(data[1], n, "right")) - 1
            place = int(data[0][run]) + n - int(data[1][run])
        else:
            bits, upto = data
            byte = int(np.searchsorted(upto, n, "right"))
            rest = n - (int(upto[byte - 1]) if byte else 0)
            place = 8 * byte + int(np.flatnonzero(np.unpackbits(bits[byte : byte + 1]))[rest])
        return number * CONTAINER + place


def unit_boundaries(text: str) -> Boundaries:
    """Places between the units of ``text``, its start and end included: a unit is a run of A-Z and a-z, or another character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _LETTERS[np.minimum(codes, 127)]
    marks = np.ones(len(codes) + 1, bool)
    marks[1:-1] = ~(letters[1:] & letters[:-1])
    return Boundaries(marks)


def rearranged(text: str, key: str) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, lengths of prefix and middle, and the new text. ``key`` draws the cuts and the form."""
    draws = [int(part) for part in np.frombuffer(hashlib.sha256(key.encode()).digest()[:16], ">u4")]
    places = unit_boundaries(text)
    units = len(places) - 1
    if not text or draws[2] % 100 >= MOVED_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return units, "plain", None, None, text
    first, second = (places.select(n) for n in sorted(draw % (units + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < SUFFIX_FIRST_PERCENT:
        return units, "spm", first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return units, "psm", first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Every document as a training text for filling in the middle.

    Returns ``doc_id``, ``n`` (units of the text), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``. The text is
    cut at two boundaries between units, drawn from a hash of ``seed`` and ``doc_id``: forms ``psm`` and ``spm`` hold
    prefix, suffix and middle, or suffix, prefix and middle, each after its mark. A tenth of the texts stay ``plain``, and
    so do empty ones and those that contain a mark; they have no lengths. :func:`original_text` undoes it.

    Null texts count as empty. The same rows always give the same results, so repeated rows return repeated rows. Rows
    without ``doc_id`` are all drawn alike. An empty table gives an empty result. Other columns are ignored.
    """

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            ids = part.column(0).to_pylist()
            rows = [rearranged(text, f"{seed}:{'' if doc is None else doc}") for doc, text in zip(ids, strings(part.column(1)))]
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *[pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(move, schema)


def original_text(output: str = "output", form: str = "form") -> F.Column:
    """The text that a rearranged ``output`` was made from. Its parts hold no marks, so the marks separate them."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
        .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(F.col(output))
    )


def fill_in_middle_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form and lengths of all documents, with digests of the new text and of the text restored from it."""
    moved = fill_in_middle(read_table(spark, base_dir, "documents"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(), 256).alias("restored_sha256"),
    )
