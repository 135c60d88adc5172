"""Token ids in files: canonical, length-limited Huffman codes with independent blocks."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from distriflow.llm.common import read_table, slices, stage, strings
from distriflow.llm.token_ids import token_ids, tokenizer_path
from distriflow.session import run_folder

#: Longest code in bits; the decoding table has two to this power entries.
MAX_BITS = 18
#: Ids in a block, which can be decoded on its own from its bit offset.
BLOCK_IDS = 128
#: A record of the file holds whole documents of about this many ids.
RECORD_IDS = 65_536

_ID_RECORDS = "shard int, first long, n_ids long, doc_ids array<long>, lengths array<int>, ids binary"
_FILE_RECORDS = "shard int, first long, n_ids long, doc_ids array<long>, lengths array<int>, offsets binary, bits binary"


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each symbol's code, at most ``max_bits``, with the least total for ``counts`` (package-merge); 0 if unused."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.int64)
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < len(weights))
        merged = merged[rank]
        even = len(merged) // 2 * 2
        packages = merged[0:even:2] + merged[1:even:2]
    take = 2 * (len(weights) - 1)
    for is_symbol in reversed(levels):  # the cheapest items of a level, then those inside its packages
        symbols = int(is_symbol[:take].sum())
        lengths[order[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol, as far as the lengths alone determine them."""
    codes = np.zeros(len(lengths), np.int64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        top = int(lengths[order[-1]])
        steps = np.int64(1) << (top - lengths[order])
        codes[order] = (np.cumsum(steps) - steps) >> (top - lengths[order])
    return codes


def encode_block_bits(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Bit offset of every block of BLOCK_IDS ids, and the codes of all ids one after the other."""
    bits = lengths[ids]
    ends = np.cumsum(bits)
    starts = ends - bits
    total = int(ends[-1]) if len(ids) else 0
    word, shift = starts >> 5, 64 - (starts & 31) - bits
    spread = codes[ids].astype(np.uint64) << shift.astype(np.uint64)  # over two words of 32 bits
    size = total // 32 + 2
    words = np.bincount(word, spread >> np.uint64(32), size) + np.bincount(word + 1, spread & np.uint64(0xFFFFFFFF), size)
    return starts[::BLOCK_IDS].astype("<u4"), words.astype(">u4").tobytes()


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbol and code length for every value of the next MAX_BITS bits."""
    codes = canonical_codes(lengths)
    order = np.lexsort((codes, lengths))
    order = order[lengths[order] > 0]
    repeats = np.int64(1) << (MAX_BITS - lengths[order])
    symbols, bits = np.repeat(order, repeats), np.repeat(lengths[order], repeats)
    pad = (1 << MAX_BITS) - len(symbols)
    return np.pad(symbols, (0, pad)).astype(np.uint32), np.pad(bits, (0, pad)).astype(np.int64)


def decode_records(records: list[tuple[int, bytes, bytes]], table: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """Ids of ``records`` (number of ids, block offsets, bits). All blocks advance together, an id at a time."""
    symbols, lengths = table
    payload = np.frombuffer(b"".join(bits for _, _, bits in records) + bytes(8), np.uint8).astype(np.int64)
    window = (payload[:-3] << 24) | (payload[1:-2] << 16) | (payload[2:-1] << 8) | payload[3:]
    at, sizes, base = [], [], 0
    for n_ids, offsets, bits in records:
        at.append(np.frombuffer(offsets, "<u4").astype(np.int64) + 8 * base)
        sizes.append(np.minimum(BLOCK_IDS, n_ids - BLOCK_IDS * np.arange(len(at[-1]))))
        base += len(bits)
    position, size = np.concatenate(at), np.concatenate(sizes)
    out = np.zeros((len(position), BLOCK_IDS), "<u4")
    last = 8 * base
    for k in range(BLOCK_IDS):
        found = (window[position >> 3] >> (32 - MAX_BITS - (position & 7))) & ((1 << MAX_BITS) - 1)
        out[:, k] = symbols[found]
        position = np.minimum(position + lengths[found], last)
    flat = out[np.arange(BLOCK_IDS) < size[:, None]]
    return np.split(flat, np.cumsum([n for n, _, _ in records])[:-1])


def id_records(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Ids of all documents in ascending ``doc_id`` order, in records of whole documents."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(tokenizer)
        kind = "<u2" if encoder.size <= 65_536 else "<u4"
        shard, first, size, held, ids = TaskContext.get().partitionId(), 0, 0, [], []

        def record() -> pa.RecordBatch:
            lengths = [len(x) // 4 for x in ids]  # with the end id
            packed = np.frombuffer(b"".join(ids), "<u4").astype(kind).tobytes()
            row = {"shard": shard, "first": first, "n_ids": size, "doc_ids": held, "lengths": lengths, "ids": packed}
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([
            ("shard", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int32())), ("ids", pa.binary()),
        ])
        for part in slices(batches):
            for doc, encoded in zip(part.column(0).to_pylist(), encoder.encode(strings(part.column(1)))):
                held.append(doc)
                ids.append(encoded)
                size += len(encoded) // 4
                if size >= RECORD_IDS:
                    yield record()
                    first, size, held, ids = first + size, 0, [], []
        if held:
            yield record()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
    return ordered.sortWithinPartitions("doc_id").mapInArrow(encode, _ID_RECORDS)


def _counts(records: DataFrame, size: int) -> np.ndarray:
    """How often each id occurs. The driver gets at most one row per id of the vocabulary."""
    kind = "<u2" if size <= 65_536 else "<u4"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                total += np.bincount(np.frombuffer(ids, kind), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    counts = np.zeros(size, np.int64)
    for row in records.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None) -> np.ndarray:
    """Write the ids of all documents to ``path`` and return the code lengths that decode them.

    The files are a Parquet dataset. A record holds the ids of consecutive documents in ascending ``doc_id`` order:
    ``bits`` has the codes, ``offsets`` the bit where each block of BLOCK_IDS ids begins, and ``shard`` and ``first``
    the record's place. The code comes from the counts of the whole corpus; its lengths alone define it and are
    stored beside the records, in ``<path>-code``.

    Null texts count as empty and hold the end id only. Repeated rows are written as often as they occur, rows
    without ``doc_id`` come first. An empty table gives an empty dataset. Other columns are ignored.
    """
    tokenizer = tokenizer or tokenizer_path()
    size = token_ids(tokenizer).size
    kind = "<u2" if size <= 65_536 else "<u4"
    records = stage(id_records(docs, tokenizer), "token-ids")
    lengths = code_lengths(_counts(records, size))
    codes = canonical_codes(lengths)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 8):
            coded = [encode_block_bits(np.frombuffer(ids, kind), lengths, codes) for ids in part.column(5).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:5], pa.array([o.tobytes() for o, _ in coded], pa.binary()), pa.array([b for _, b in coded], pa.binary())],
                [*part.schema.names[:5], "offsets", "bits"],
            )

    records.mapInArrow(compress, _FILE_RECORDS).write.option("compression", "none").parquet(path)
    docs.sparkSession.createDataFrame([(lengths.tolist(),)], "lengths array<int>").write.parquet(f"{path}-code")
    return lengths


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and, if ``with_ids``, ``ids``
    (little-endian unsigned 32-bit integers) of every document in the files at ``path``."""
    lengths = np.array(spark.read.parquet(f"{path}-code").first().lengths, np.int64)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for part in slices(batches, 8):
            rows = part.to_pylist()
            for row, ids in zip(rows, decode_records([(r["n_ids"], r["offsets"], r["bits"]) for r in rows], table)):
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                parts = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                columns = {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(starts + row["before"]),
                    "n_tokens": pa.array(row["lengths"], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(x) for x in parts], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.array(parts, pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    records = spark.read.schema(_FILE_RECORDS).parquet(path)
    totals = records.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # one row for each task that wrote ids
    before = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))
    placed = records.join(F.broadcast(before), "shard").select(
        "n_ids", "doc_ids", "lengths", "offsets", "bits", (F.col("shard_start") + F.col("first")).alias("before")
    )
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids)


def token_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the ids of all documents to files and reports each document as the files hold it."""
    path = run_folder(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), path)
    return read_token_files(spark, path, with_ids=False)
