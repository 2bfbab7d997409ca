"""Near-duplicate vectors, found by sorted projection passes.

In each pass the vectors are sorted by the bits of random hyperplane hashes,
read as one long number, and each vector is compared with its neighbours in
that order. Vectors at a small angle share most bits, so every pass gives a
close pair a good chance to meet; the passes' verified links are united.

How good that chance is depends on how crowded a label is. So made-up partners
at exactly the threshold's angle are sorted among the vectors, and passes are
added until nearly all of these probes have met their neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecraft.llm.common import components, staged, with_group_values
from valuecraft.llm.sharding import with_global_offsets

HASH_BITS = 60

# Vectors of one block; the neighbours of a vector are its own block and the one before.
WINDOW = 256

# Chance that a pair right at the threshold meets in none of the first passes, if the label's vectors are evenly spread.
MISS = 1e-4

# Vectors that get a probe, and the share of the probes that may stay without a neighbour.
PROBES = 4000
MISSED_PROBES = 0.001

# Windows compare vectors in whole steps of this fraction of 1, which fit two bytes.
STEPS = 32767

# Rows of one side of a comparison within a large group.
TILE = 512

# Angles are compared with this much room for rounding, in radians.
SLACK = 1e-6


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label``, ``dim`` and the vector scaled to length 1, for the vectors that can link.

    Vectors that are null, empty or zero, hold a null or non-finite component,
    or have no label are left out. Of rows that repeat an id, one counts.
    """

    def scale(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            scaled = [x / np.abs(x).max() for x in pdf["v"]]  # first by the largest component, whose square may overflow
            yield pdf.drop(columns="v").assign(dim=[x.size for x in scaled], unit=[x / np.linalg.norm(x) for x in scaled])

    label = vectors.schema["label"].dataType.simpleString()
    return (
        vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("v"))
        .where("vec_id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL")
        .where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))
        .mapInPandas(scale, f"vec_id long, label {label}, dim int, unit array<double>")
        .dropDuplicates(["vec_id"])
    )


def passes_needed(rows: int, threshold: float) -> int:
    """Passes after which a pair at the threshold has met with probability ``1 - MISS``, among ``rows`` evenly spread vectors of a label."""
    bits = max(0.0, math.log2(max(rows, 1) / WINDOW))
    meets = (1 - math.acos(threshold) / math.pi) ** bits
    return 2 if meets > 1 - MISS else max(2, math.ceil(math.log(MISS) / math.log(1 - meets)))


def _with_probes(units: DataFrame, threshold: float) -> DataFrame:
    """The vectors in two-byte steps (``code``), and for a sample of them a partner at the threshold's angle (``probe``)."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            codes = []
            for i, probe, x in zip(pdf["vec_id"], pdf["probe"], pdf["unit"]):
                if probe and x.size > 1:
                    aside = np.random.default_rng(int(i) % (1 << 63)).standard_normal(x.size)
                    aside -= (aside @ x) * x
                    x = threshold * x + math.sqrt(1 - threshold**2) * aside / np.linalg.norm(aside)
                codes.append(np.rint(x * STEPS).astype("<i2").tobytes())
            yield pdf.drop(columns="unit").assign(code=codes)

    sample = units.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PROBES)
    both = units.withColumn("probe", F.lit(False)).unionByName(sample.withColumn("probe", F.lit(True)))
    label = units.schema["label"].dataType.simpleString()
    return both.mapInPandas(encode, f"vec_id long, label {label}, dim int, probe boolean, code binary")


def _decoded(codes: pd.Series, dim: int) -> np.ndarray:
    return np.frombuffer(b"".join(codes), "<i2").reshape(-1, int(dim)).astype(np.float32) / STEPS


def _hashes(codes: DataFrame, passes: Sequence[int]) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(HASH_BITS - 1, -1, -1, dtype=np.int64)
        for pdf in batches:
            for dim, part in pdf.groupby("dim"):
                x = _decoded(part["code"], dim)
                for p in passes:
                    if (dim, p) not in planes:
                        planes[dim, p] = np.random.default_rng([p, int(dim)]).standard_normal((int(dim), HASH_BITS), np.float32)
                    order = (x @ planes[dim, p] > 0) @ weights
                    yield part[["label", "dim", "vec_id", "probe"]].assign(sweep=p, order=order, one=1)

    label = codes.schema["label"].dataType.simpleString()
    return codes.mapInPandas(run, f"label {label}, dim int, vec_id long, probe boolean, sweep int, order long, one int")


def _window_links(codes: DataFrame, passes: Sequence[int], threshold: float) -> DataFrame:
    """What the given passes find, as ``(kind, a, b)``.

    ``link``: a set of linked vectors, as links to its smallest id. ``open``: a
    pair so near the threshold that only the full vectors can tell, unless
    other links join it anyway. ``probe``: a probe that met a neighbour.
    """
    hashes = staged(_hashes(codes, passes), "vector-hashes")
    ordered, _, _ = with_global_offsets(hashes, ["sweep", "label", "dim", "order", "vec_id", "probe"], "one")
    block = F.floor(F.col("row_index") / WINDOW)
    placed = ordered.select("sweep", "vec_id", "probe", block.alias("own")).join(codes, ["vec_id", "probe"])
    blocks = placed.select("*", F.explode(F.array("own", F.col("own") + 1)).alias("block")).drop("own")

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"kind": [], "a": [], "b": []})]
        for (_, _, dim), part in pdf.groupby(["sweep", "label", "dim"]):
            part = part.sort_values("vec_id")
            x, probe, ids = _decoded(part["code"], dim), part["probe"].to_numpy(), part["vec_id"].to_numpy()
            room = 1.01 * (math.sqrt(dim) / STEPS + dim * 1e-7)  # the most that steps and rounding can change a cosine by
            cosine = x @ x[~probe].T
            met = ids[probe][(cosine[probe] >= threshold - room).any(1)]
            found.append(pd.DataFrame({"kind": "probe", "a": met, "b": met}))
            cosine, ids = cosine[~probe], ids[~probe]
            np.fill_diagonal(cosine, 2)
            maybe = cosine >= threshold - room
            maybe = maybe[linked := maybe.sum(1) > 1][:, linked]
            near, ids = cosine[linked][:, linked] >= threshold + room, ids[linked]
            root = np.arange(ids.size)
            while ids.size:
                least = np.where(near, root, ids.size).min(1)
                if (least == root).all():
                    break
                root = least
            found.append(pd.DataFrame({"kind": "link", "a": ids, "b": ids[root]})[root != np.arange(ids.size)])
            a, b = np.nonzero(np.triu(maybe & ~near & (root[:, None] != root)))
            found.append(pd.DataFrame({"kind": "open", "a": ids[a], "b": ids[b]}))
        return pd.concat(found)

    return blocks.groupBy("block").applyInPandas(compare, "kind string, a long, b long").distinct()


def find_links(units: DataFrame, threshold: float) -> DataFrame:
    """Links ``(a, b)`` that join all vectors of a linked group, but for the share of close pairs that ``MISSED_PROBES`` allows."""
    codes = staged(_with_probes(units, threshold), "vector-codes")
    largest = units.groupBy("label", "dim").count().agg(F.max("count")).first()[0] or 0
    probes = codes.where("probe").count()
    done, passes, rounds = 0, passes_needed(largest, threshold), []
    while True:
        rounds.append(staged(_window_links(codes, range(done, passes), threshold), "vector-links"))
        found = reduce(DataFrame.unionByName, rounds)
        missed = probes - found.where("kind = 'probe'").select("a").distinct().count()
        if missed <= probes * MISSED_PROBES:
            break
        # Every pass misses about the same share, so the share missed so far tells how many more are needed.
        share = min(missed / probes, 0.999)
        wanted = math.ceil(1.1 * passes * math.log(MISSED_PROBES) / math.log(share))
        done, passes = passes, min(max(wanted, passes + 2), 4 * passes)
    one, other = (units.select(F.col("vec_id").alias(i), F.col("unit").alias(f"unit_{i}")) for i in "ab")
    unsure = found.where("kind = 'open'").select("a", "b").distinct().join(one, "a").join(other, "b")
    return found.where("kind = 'link'").select("a", "b").unionByName(unsure.where(_dot("unit_a", "unit_b") >= threshold).select("a", "b"))


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """Exact number of links of every member ``(component, vec_id, unit)`` of the linked groups.

    Two vectors link for certain if their angles to the group's centre add up
    to no more than the threshold's angle, so a dense group of any size is
    counted without comparing its members. Only vectors far from the centre
    are compared, tile by tile, with those that this leaves open.
    """
    limit = math.acos(threshold)
    members = staged(members, "linked-vectors")
    means = members.select("component", F.posexplode("unit")).groupBy("component", "pos").agg(F.avg("col").alias("x"), F.count("*").alias("n"))
    centre = F.transform(F.array_sort(F.collect_list(F.struct("pos", "x"))), lambda p: p["x"])
    centres = staged(means.groupBy("component").agg(centre.alias("centre"), F.max("n").alias("n")), "group-centres")
    cosine = _dot("unit", "centre") / F.sqrt(_dot("centre", "centre"))
    angle = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))
    placed = with_group_values(members, centres, "component", "n").select("component", "vec_id", F.coalesce(F.nanvl(angle, F.lit(math.pi)), F.lit(math.pi)).alias("angle"))
    placed = staged(placed, "link-angles")
    widest = staged(placed.groupBy("component").agg(F.max("angle").alias("widest"), F.count("*").alias("n")), "group-widths")
    inner = F.col("angle") <= limit - F.col("widest") - SLACK
    kind = F.when(inner, "inner").when(F.col("angle") <= limit / 2 - SLACK, "middle").otherwise("outer")
    placed = staged(with_group_values(placed, widest, "component", "n").select("component", "vec_id", kind.alias("kind")), "link-kinds")
    sizes = placed.groupBy("component").agg(*(F.count_if(F.col("kind") == k).alias(k) for k in ("inner", "middle", "outer")), F.count("*").alias("n"))
    placed = with_group_values(placed, staged(sizes, "group-sizes"), "component", "n")
    sure = F.when(F.col("kind") == "inner", F.expr("inner + middle + outer - 1")).when(F.col("kind") == "middle", F.expr("inner + middle - 1")).otherwise(F.col("inner"))

    open_ = placed.where("kind != 'inner' AND outer > 0").join(members.select("vec_id", "unit"), "vec_id")
    open_ = open_.withColumns({"tiles_a": F.ceil(F.col("outer") / TILE), "tiles_b": F.ceil((F.col("middle") + F.col("outer")) / TILE)})
    own = lambda tiles: F.pmod(F.xxhash64("vec_id"), F.col(tiles))
    every = lambda tiles: F.explode(F.sequence(F.lit(0).cast("long"), F.col(tiles) - 1))
    columns = ["component", "vec_id", "unit", "kind"]
    one = open_.where("kind = 'outer'").select(*columns, F.lit(True).alias("first"), own("tiles_a").alias("tile_a"), every("tiles_b").alias("tile_b"))
    other = open_.select(*columns, F.lit(False).alias("first"), own("tiles_b").alias("tile_b"), every("tiles_a").alias("tile_a"))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        a, b = pdf[pdf["first"]], pdf[~pdf["first"]]
        if a.empty or b.empty:
            return pd.DataFrame({"vec_id": [], "n": []}).astype("int64")
        ids_a, ids_b = a["vec_id"].to_numpy(), b["vec_id"].to_numpy()
        near = (np.stack(a["unit"]) @ np.stack(b["unit"]).T >= threshold) & (ids_a[:, None] != ids_b)
        middle = (b["kind"] == "middle").to_numpy()  # outer vectors are counted from the other side
        return pd.DataFrame({"vec_id": np.concatenate([ids_a, ids_b[middle]]), "n": np.concatenate([near.sum(1), near.sum(0)[middle]])})

    compared = one.unionByName(other).groupBy("component", "tile_a", "tile_b").applyInPandas(compare, "vec_id long, n long")
    counted = placed.select("vec_id", sure.alias("n")).unionByName(compared)
    return counted.groupBy("vec_id").agg(F.sum("n").alias("n_links"))


def near_duplicates(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold`` and group them.

    Returns one row per ``vec_id``: ``n_links`` (vectors linked directly),
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether
    that is the row itself). Vectors that cannot link stand alone; rows without
    an id are left out.
    """
    units = staged(unit_vectors(vectors), "unit-vectors")
    groups = staged(components(find_links(units, threshold)).withColumnRenamed("id", "vec_id"), "vector-groups")
    counts = count_links(groups.join(units.select("vec_id", "unit"), "vec_id"), threshold)
    ids = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long")).distinct()
    found = ids.join(groups, "vec_id", "left").join(counts, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
