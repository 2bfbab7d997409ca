"""Token sequences written in training order, as shards of fixed-size records."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecraft.llm.bytebpe import ByteBpe
from valuecraft.llm.common import staged

ROUNDS = 6

# Most tasks that write shards; each writes a range of them.
MAX_TASKS = 20_000


def _mixed(half: np.ndarray, key: np.uint64) -> np.ndarray:
    x = (half ^ key) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def permuted(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Keyed permutation of 0 .. ``size`` - 1, computed for each index on its own.

    A Feistel network permutes the next even power of two; an index that lands
    beyond ``size`` is sent through it again until it lands inside.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(seed).integers(0, 1 << 63, ROUNDS, dtype=np.uint64)
    out = index.astype(np.uint64)
    outside = np.arange(out.size)
    while outside.size:
        x = out[outside]
        left, right = x >> half, x & mask
        for key in keys:
            left, right = right, left ^ (_mixed(right, key) & mask)
        out[outside] = (left << half) | right
        outside = outside[out[outside] >= size]
    return out.astype(np.int64)


def _sequences(shared, length: int, end_id: int, dtype: np.dtype):
    """Per partition: its documents' ids end to end, cut every ``length`` ids; the last sequence is padded with ``end_id``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        parts, filled = [], 0
        for b in batches:
            for ids in shared.value.encode(b.column(1).to_pylist()):
                ids, start = np.append(ids, end_id).astype(dtype), 0
                while start < ids.size:
                    size = min(length - filled, ids.size - start)
                    parts.append(ids[start : start + size])
                    start, filled = start + size, filled + size
                    if filled == length:
                        yield np.concatenate(parts).tobytes()
                        parts, filled = [], 0
        if filled:
            yield np.concatenate([*parts, np.full(length - filled, end_id, dtype)]).tobytes()

    return run


def write_in_training_order(docs: DataFrame, vocabulary: ByteBpe, folder: str, length: int = 2048, per_shard: int = 8192, seed: int = 0, end_id: int = 1) -> DataFrame:
    """Tokenize all documents and write their sequences to the new ``folder`` in a shuffled, reproducible order.

    Each sequence gets a global slot by a keyed permutation. Shard ``i`` is the
    one file in ``shard=<i>`` with the slots from ``i * per_shard`` on. A record is
    ``length`` little-endian ids of 2 bytes (4 for large vocabularies) and one
    zero id that ends it, so a reader that stopped at slot s goes on at byte
    (s % per_shard) * record size. Spark writes the files, to any file system it
    knows, and they appear when all are complete.

    Returns one row per piece of a document: ``doc_id``, ``start``, ``length``,
    ``slot``, ``offset`` in the slot and ``shard``. Null and empty texts are
    their end id alone; without documents nothing is written. ``docs`` is read
    twice (first to count, which needs less disk than keeping the ids) and must
    give the same partitions both times, as stored tables do; a difference stops
    the job.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    dtype = np.dtype("<u2" if vocabulary.vocabulary_size <= 1 << 16 else "<u4")
    cut = _sequences(shared, length, end_id, dtype)
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for b in batches:
            tokens = np.array([x.size + 1 for x in shared.value.encode(b.column(1).to_pylist())], np.int64)
            ends = at + np.cumsum(tokens)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(tokens.size, part)), b.column(0), pa.array(ends - tokens), pa.array(ends)], ["part", "doc_id", "first", "last"])
            at = int(ends[-1]) if ends.size else at

    # Where each document lies in the ids of its partition, and from these one total per partition.
    spans = staged(docs.mapInArrow(count, "part long, doc_id long, first long, last long"), "token-spans")
    starts, total = {}, 0
    for part, n in sorted(map(tuple, spans.groupBy("part").agg(F.ceil(F.max("last") / length)).collect())):
        starts[part] = (total, n)
        total += n

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, expected = starts.get(TaskContext.get().partitionId(), (0, 0))
        end = at + expected
        sequences = cut(batches)
        while rows := list(islice(sequences, 1024)):
            if at + len(rows) > end:
                break
            slots = permuted(np.arange(at, at + len(rows)), total, seed)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(rows, pa.binary())], ["slot", "ids"])
            at += len(rows)
        if rows or at != end:
            raise ValueError("the documents changed between two reads; store them as a table first")

    def slots_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            slots = permuted(b.column("sequence").to_numpy(), total, seed)
            yield b.set_column(b.schema.get_field_index("sequence"), "slot", pa.array(slots))

    if total:
        # Whole shards, in slot order, to each task.
        shards = -(-total // per_shard)
        tasks = min(shards, MAX_TASKS)
        shard = F.expr(f"slot div {per_shard}")
        ranges = docs.mapInArrow(place, "slot long, ids binary").repartitionById(tasks, (shard * tasks / shards).cast("int"))
        records = ranges.withColumn("shard", shard).sortWithinPartitions("shard", "slot").select("shard", F.col("ids").cast("string"))
        records.write.partitionBy("shard").option("lineSep", "\0" * dtype.itemsize).text(folder)

    firsts = spark.createDataFrame([(part, first) for part, (first, _) in starts.items()], "part long, before long")
    sequence = F.explode(F.sequence(F.expr(f"first div {length}"), F.expr(f"(last - 1) div {length}")))
    pieces = spans.join(F.broadcast(firsts), "part").select("doc_id", "first", "last", "before", sequence.alias("nth"))
    begin, end = F.greatest("first", F.col("nth") * length), F.least("last", (F.col("nth") + 1) * length)
    pieces = pieces.select("doc_id", (begin - F.col("first")).alias("start"), (end - begin).alias("length"), (F.col("before") + F.col("nth")).alias("sequence"), (begin % length).alias("offset"))
    placed = pieces.mapInArrow(slots_of, "doc_id long, start long, length long, slot long, offset long")
    return placed.select("doc_id", "start", "length", "slot", "offset", F.expr(f"int(slot div {per_shard})").alias("shard"))
