"""Packing of documents into training sequences: best-fit decreasing, certified by lower bounds and repaired by exchange."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distriflow.llm.common import read_table, slices, stage, strings
from distriflow.llm.token_ids import token_ids, tokenizer_path

SEQUENCE_TOKENS = 2048
#: Pieces that one task packs at a time.
TASK_PIECES = 50_000
#: Most exchanges of the pieces left in sequences with room.
EXCHANGES = 6

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PACKED = _PIECES + ", sequence_id long, offset long, open boolean"


def token_pieces(docs: DataFrame, capacity: int, tokenizer: str) -> DataFrame:
    """The pieces of every document's ids: one, or for longer documents several of ``capacity`` ids, the first shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(tokenizer)
        for part in slices(batches):
            rows = []
            for doc, ids in zip(part.column(0).to_pylist(), encoder.encode(strings(part.column(1)))):
                total = len(ids) // 4
                first = total % capacity or capacity
                bounds = [0, *range(first, total + 1, capacity)]
                for k, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((doc, k, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
            columns = list(zip(*rows))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, _PIECES)


def lower_bound(counts: np.ndarray) -> int:
    """Fewest sequences that pieces can fill; ``counts[n]`` pieces have length n and the last index is the capacity.

    Takes the best of a family of dual feasible functions: for each threshold up to half the capacity, pieces that
    leave less room than the threshold count as whole sequences, and pieces below it as nothing.
    """
    capacity = len(counts) - 1
    number, tokens = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    threshold = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - threshold]
    middle = tokens[capacity - threshold] - np.where(threshold > 0, tokens[threshold - 1], 0)
    return int((whole + -(-middle // capacity)).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and the tokens in each sequence.

    Pieces go from long to short into the fullest sequence with enough room; a bit set of the rooms that occur finds it.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, filled = 0, []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(filled)
            filled.append(0)
        sequence[item], offset[item] = chosen, filled[chosen]
        filled[chosen] += length
        left = room - length
        with_room[left].append(chosen)
        rooms |= 1 << left
    return sequence, offset, np.array(filled, np.int64)


def _pack_tasks(pieces: DataFrame, capacity: int, turn: int) -> DataFrame:
    """Pack ``pieces`` task by task. Sequences that may improve by an exchange are marked open."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not sum(batch.num_rows for batch in held):
            return
        table = pa.Table.from_batches(held)
        lengths = table.column("length").to_numpy()
        sequence, offset, filled = best_fit_decreasing(lengths, capacity)
        certified = len(filled) == lower_bound(np.bincount(lengths, minlength=capacity + 1))
        has_room = filled < capacity
        if certified:  # only the emptiest sequence can still be shared with other tasks
            has_room &= np.arange(len(filled)) == filled.argmin()
        base = (turn << 56) + (TaskContext.get().partitionId() << 32)
        for name, values in (("sequence_id", base + sequence), ("offset", offset), ("open", has_room[sequence])):
            table = table.append_column(name, pa.array(values))
        yield from table.to_batches()

    count = pieces.count()
    spread = pieces.repartition(max(1, -(-count // TASK_PIECES)), F.xxhash64("doc_id", "piece", F.lit(turn)))
    return stage(spread.mapInArrow(pack, _PACKED), "packing")


def _sequences(packed: DataFrame) -> int:
    return packed.select("sequence_id").distinct().count()


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Pack the token ids of all documents into as few sequences of at most ``capacity`` ids as it can.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. Each task packs its share best-fit decreasing and compares the number of sequences with a lower bound.
    Where the bound is met, the share is settled but for its emptiest sequence; elsewhere all sequences with room are
    open. Pieces of open sequences change places between tasks and are packed again, as long as that saves sequences.

    A null or empty text is one piece that holds the end id only. Rows without ``doc_id`` and repeated rows are packed
    like any other. An empty table gives an empty result. Other columns are ignored.
    """
    pieces = stage(token_pieces(docs, capacity, tokenizer or tokenizer_path()), "packing-pieces")
    packed = _pack_tasks(pieces, capacity, 0)
    settled, left = packed.where("not open"), packed.where("open")
    before = _sequences(left)
    for turn in range(1, EXCHANGES + 1):
        if before < 2:
            break
        again = _pack_tasks(left.select(*pieces.columns), capacity, turn)
        after = _sequences(again)
        if after >= before:
            break
        settled, left = settled.unionByName(again.where("not open")), again.where("open")
        before = _sequences(left)
    return settled.unionByName(left).drop("open")


def pack_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids."""
    return pack_documents(read_table(spark, base_dir, "documents"))
