"""Near-duplicate texts by SimHash fingerprints, with candidates pruned around a ring of segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecraft.llm.common import components, staged, with_group_values

BITS = 64
SEED = 42


def fingerprint(text: str | None, words: int) -> int:
    """64-bit SimHash of the word shingles of a text, ASCII letters lower-cased; 0 without words.

    A bit is set when more than half of the shingles' hashes have it. A text
    of fewer words is one shingle.
    """
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    shingles = (b" ".join(w[i : i + words]) for i in range(max(1, len(w) - words + 1)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed=SEED) for s in shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in np.split(hashes, range(1 << 16, hashes.size, 1 << 16)):  # bounds the memory for a very long text
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > hashes.size, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and the fingerprint of its text, as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.fromiter((fingerprint(t.as_py(), words) for t in b.column(1)), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def ring_links(prints: DataFrame, distance: int) -> DataFrame:
    """All pairs ``(a, b)`` of distinct fingerprints that differ in at most ``distance`` bits.

    The bits form a ring of ``distance + 1`` segments. If two fingerprints are
    that close, then from some segment on every chain of l segments differs in
    at most l * distance / (distance + 1) bits: none in the first segment, one
    in the first two, and so on. The join asks for the first two conditions
    (equal first segment; second segment equal or one bit off), which are 26
    equal bits for distance 4, and the filter for the others. Of two segments
    that are one bit off, one has an odd number of ones; only that one's
    neighbours are listed.
    """
    if distance == 0:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    n = distance + 1
    cuts = [BITS * i // n for i in range(n + 1)]

    def segment(value: Column, i: int) -> Column:
        width = cuts[i % n + 1] - cuts[i % n]
        return F.shiftrightunsigned(value, cuts[i % n]).bitwiseAND(F.lit((1 << width) - 1).cast("long"))

    fp = F.col("fingerprint")

    def keys(i: int, flips: Column) -> Column:
        """Keys of the segments ``i`` and ``i + 1``, the latter changed by each of ``flips``."""
        first, second = segment(fp, i), segment(fp, i + 1)
        return F.transform(flips, lambda flip: F.struct(F.lit(i).alias("at"), F.xxhash64(F.lit(i), first, second.bitwiseXOR(flip)).alias("key")))

    def flips(i: int) -> Column:
        """No change; and for an odd number of ones in segment ``i + 1``, each change of one bit."""
        width = cuts[(i + 1) % n + 1] - cuts[(i + 1) % n]
        every = F.array(*(F.lit(x).cast("long") for x in (0, *(1 << bit for bit in range(width)))))
        return F.slice(every, 1, F.when(F.bit_count(segment(fp, i + 1)) % 2 == 1, width + 1).otherwise(1))

    none = F.array(F.lit(0).cast("long"))
    exact, near = ([keys(i, f(i)) for i in range(n)] for f in (lambda i: none, flips))
    left = prints.select(fp.alias("a"), F.explode(F.flatten(F.array(*exact))).alias("x")).select("a", "x.at", "x.key")
    right = prints.select(fp.alias("b"), F.explode(F.flatten(F.array(*near))).alias("x")).select("b", "x.key")

    differing = F.col("a").bitwiseXOR(F.col("b"))
    per_segment = F.array(*(F.bit_count(segment(differing, i)) for i in range(n)))
    chain = F.lit(0)
    within = F.lit(True)
    for length in range(1, n + 1):
        chain = chain + F.element_at(per_segment, (F.col("at") + (length - 1)) % n + 1)
        within = within & (chain <= length * distance // n)
    # Each row of the right side is many times its source, so the table's size must not make it a broadcast.
    return left.join(right.hint("merge"), "key").where((F.col("a") != F.col("b")) & within).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest ``doc_id`` of the group. Texts with equal fingerprints enter the
    search once. Null and empty texts have fingerprint 0 and group like any
    other; rows without an id are left out.
    """
    prints = staged(with_fingerprints(docs.where("doc_id IS NOT NULL"), words), "fingerprints")
    classes = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("n")), "fingerprint-classes")
    links = ring_links(classes.select("fingerprint"), distance)
    ids = classes.select("fingerprint", "least_id")
    named = links.join(ids.toDF("a", "id_a"), "a").join(ids.toDF("b", "id_b"), "b").select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    groups = classes.join(components(named).withColumnRenamed("id", "least_id"), "least_id", "left")
    groups = groups.select("fingerprint", "n", F.coalesce("component", "least_id").alias("component_id"))
    return with_group_values(prints, staged(groups, "fingerprint-groups"), "fingerprint", "n").select("doc_id", "fingerprint", "component_id")
