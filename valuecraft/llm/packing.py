"""Packing documents into training sequences along a space-filling curve.

Documents whose hashed token vectors lie close together are neighbours on a
Hilbert curve, so a sequence holds related documents. The curve's order is
cut every ``length`` ids, which leaves no padding but in the last sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecraft.llm.bytebpe import ROWS_AT_ONCE, ByteBpe
from valuecraft.llm.common import staged
from valuecraft.llm.sharding import with_global_offsets

# Length of the hashed token vectors; number and resolution of the axes they are projected to.
HASHED = 512
AXES = 4
AXIS_BITS = 12


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Position of integer points (one per row, ``bits`` bits an axis) along a Hilbert curve."""
    axes = [points[:, k].astype(np.int64) for k in range(points.shape[1])]
    for bit in range(bits - 1, 0, -1):  # from the coarsest cell: undo the turns of the finer ones
        low = (1 << bit) - 1
        for k, axis in enumerate(axes):
            far = (axis >> bit) & 1 == 1
            swapped = np.where(far, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(far, axes[0] ^ low, axes[0] ^ swapped)
            if k:
                axes[k] = axis ^ swapped
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    index = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | (((axis ^ turn) >> bit) & 1)
    return index


def curve_position(documents: list[np.ndarray]) -> np.ndarray:
    """Position on the curve of each document, given by its ids."""
    plane = np.random.default_rng(0).standard_normal((HASHED, AXES))
    vectors = np.zeros((len(documents), HASHED))
    for row, ids in zip(vectors, documents):
        row += np.bincount((ids.astype(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(23), minlength=HASHED)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    spread = 1 / (1 + np.exp(-1.7 * (vectors @ plane)))  # nearly uniform over (0, 1)
    return hilbert_index((spread * (1 << AXIS_BITS)).astype(np.int64), AXIS_BITS)


def pack(docs: DataFrame, vocabulary: ByteBpe, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack the ids of all documents, each closed by ``end_id``, into sequences of ``length`` ids.

    Returns one row per piece of a document: ``doc_id``, ``start`` (ids of the
    document before the piece), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens`` (all ids of the document), ``sequence_id`` and
    ``offset`` (place in the sequence). A null or empty text is its end id
    alone. Rows that repeat an id are documents of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    stored = np.dtype("<u2" if vocabulary.vocabulary_size <= 1 << 16 else "<u4")  # halves what is stored and shuffled

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, ROWS_AT_ONCE):
                part = b.slice(at, ROWS_AT_ONCE)
                ids = [np.append(x, end_id) for x in shared.value.encode(part.column(1).to_pylist())]
                columns = [part.column(0), pa.array([x.size for x in ids], pa.int64()), pa.array(curve_position(ids)), pa.array([x.astype(stored).tobytes() for x in ids], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "doc_tokens", "curve", "ids"])

    encoded = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, doc_tokens long, curve long, ids binary")
    encoded = staged(encoded.withColumn("row", F.monotonically_increasing_id()), "encoded")
    placed, _, _ = with_global_offsets(encoded.select("row", "curve", "doc_id", "doc_tokens"), ["curve", "doc_id", "row"], "doc_tokens")
    # The light side is hashed, so that the ids need no sort.
    joined = encoded.select("row", "doc_id", "doc_tokens", "ids").join(placed.select("row", "offset").hint("shuffle_hash"), "row")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for b in batches:
            for at in range(0, b.num_rows, ROWS_AT_ONCE):
                rows = []
                for doc, tokens, ids, offset in zip(*(c.to_pylist() for c in b.slice(at, ROWS_AT_ONCE).columns)):
                    ids, start = np.frombuffer(ids, stored).astype("<u4"), 0
                    while start < tokens:
                        sequence, place = divmod(offset + start, length)
                        size = min(length - place, tokens - start)
                        rows.append((doc, start, size, ids[start : start + size].tobytes(), tokens, sequence, place))
                        start += size
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, zip(*rows))], names)

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return joined.select("doc_id", "doc_tokens", "ids", "offset").mapInArrow(cut, schema)
