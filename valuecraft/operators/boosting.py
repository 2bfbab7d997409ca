"""Gradient-boosted trees with one softmax objective over all classes.

Features are binned once, and rows that fall into the same bins are summed up
into one cell with a count per class, which loses nothing: such rows take the
same way through every tree. Each level of a round's trees then costs one
aggregation over the cells, for all classes together. Leaves hold the Newton step
of the log-loss (Friedman, Hastie and Tibshirani, "Additive logistic
regression", 2000).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecraft.sources.sinks import checkpointed

MAX_BINS = 256

# Error of the quantiles that bins are cut at, as a share of the rows.
QUANTILE_ERROR = 0.001

# Steps are limited to this size, as the paper advises for leaves whose p is close to 0 or 1.
LARGEST_STEP = 4.0
LEAST_WEIGHT = 1e-9

# Cells that one task sums up, and tasks whose sums the driver adds; those of more tasks are added in a shuffle first.
CELLS_PER_TASK = 250_000
FEW_TASKS = 2

# Cells that are kept together as one row, so that a pass over them costs no conversion of rows.
CELLS_PER_BLOCK = 50_000
BLOCKS = "cells binary, counts binary, scores binary"

# After so many rounds the running scores are written to the checkpoint folder.
ROUNDS_PER_CHECKPOINT = 25

# A cut that sends all rows to the left, for a node that no split improves.
NO_CUT = sys.float_info.max


def leaf_numbers(columns: np.ndarray, features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Leaf of each row in one complete tree, for feature values given column by column.

    Node ``i`` sends rows up to its cut to node ``2 i + 1``, others to ``2 i + 2``. Whole
    columns are compared with every cut, which is faster than following each row.
    """
    if not len(features):
        return np.zeros(columns.shape[1], np.intp)
    small = np.uint8 if len(features) < 256 else np.int64
    level = [(columns[f] > c).astype(small) for f, c in zip(features, cuts)]
    below, leaves = level[len(features) // 2 :], 2
    while len(below) > 1:
        above = level[len(below) // 2 - 1 : len(below) - 1]
        # The right part where the node sends a row there, else the left one.
        below = [left ^ ((left ^ (right + small(leaves))) * side) for side, left, right in zip(above, below[::2], below[1::2])]
        leaves *= 2
    return below[0].astype(np.intp)


def leaf_scores(x: np.ndarray, features: np.ndarray, cuts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum over complete trees of the leaf value of each row of ``x``, per class.

    ``features`` and ``cuts`` are (trees, classes, inner nodes), ``values`` (trees, classes, leaves).
    """
    total = np.zeros((features.shape[1] if features.ndim == 3 else 0, len(x)))
    columns = np.ascontiguousarray(x.T)
    for tree in range(len(features)):
        for c in range(len(total)):
            total[c] += values[tree, c][leaf_numbers(columns, features[tree, c], cuts[tree, c])]
    return total.T


def _as_bins(cuts: np.ndarray) -> np.ndarray:
    """Cuts between bins as bytes, like the bins; no bin lies above the largest."""
    return np.minimum(cuts, MAX_BINS - 1).astype(np.uint8)


class SoftmaxTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees; adds ``score_<class>`` and ``prediction``, the class with the largest score (the smallest such class on ties).

    A missing feature counts as no larger than any cut.
    """

    inputCols = Param(Params._dummy(), "inputCols", "feature columns", TypeConverters.toListString)
    shape = Param(Params._dummy(), "shape", "rounds, classes and depth", TypeConverters.toListInt)
    features = Param(Params._dummy(), "features", "feature of every inner node", TypeConverters.toListInt)
    cuts = Param(Params._dummy(), "cuts", "cut of every inner node", TypeConverters.toListFloat)
    values = Param(Params._dummy(), "values", "value of every leaf", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, shape=None, features=None, cuts=None, values=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rounds, classes, depth = self.getOrDefault(self.shape)
        inner = (rounds, classes, 2**depth - 1)
        features, cuts = np.array(self.getOrDefault(self.features), int).reshape(inner), np.array(self.getOrDefault(self.cuts)).reshape(inner)
        values = np.array(self.getOrDefault(self.values)).reshape(rounds, classes, 2**depth)

        @F.pandas_udf("array<double>")
        def scores(*columns: pd.Series) -> pd.Series:
            x = np.column_stack([c.to_numpy(float, na_value=np.nan) for c in columns])
            return pd.Series(list(leaf_scores(x, features, cuts, values)))

        names = [f"score_{c}" for c in range(classes)]
        scored = dataset.withColumn("score_0", scores(*(F.col(c).cast("double") for c in self.getOrDefault(self.inputCols))))
        scored = scored.withColumns({n: F.get("score_0", F.lit(c)) for c, n in reversed([*enumerate(names)])})
        return scored.withColumn("prediction", (F.array_position(F.array(*names), F.greatest(*names)) - 1).cast("double"))


def bin_cuts(rows: DataFrame, columns: Sequence[str], bins: int = MAX_BINS) -> list[np.ndarray]:
    """Increasing cuts of every column into at most ``bins`` parts with about equally many rows."""
    shares = [i / bins for i in range(1, bins)]
    found = rows.approxQuantile(list(columns), [0.0, *shares, 1.0], QUANTILE_ERROR)
    return [np.unique(q)[:-1] for q in found]


def binned_cells(rows: DataFrame, columns: Sequence[str], cuts: list[np.ndarray], classes: int) -> DataFrame:
    """``cell``, the bin of each feature as one byte, with ``n_<class>`` rows of each class."""

    @F.pandas_udf("binary")
    def cell(*values: pd.Series) -> pd.Series:
        bins = np.column_stack([np.searchsorted(c, v.to_numpy(float)) for c, v in zip(cuts, values)]).astype(np.uint8)
        return pd.Series([b.tobytes() for b in bins])

    binned = rows.select(cell(*(F.col(c).cast("double") for c in columns)).alias("cell"), "label")
    return binned.groupBy("cell").agg(*(F.count_if(F.col("label") == c).cast("double").alias(f"n_{c}") for c in range(classes)))


def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells with their counts as a few rows of arrays, with running scores of zero."""
    some: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if some and (batch is None or sum(b.num_rows for b in some) + batch.num_rows > CELLS_PER_BLOCK):
            cells = b"".join(c for b in some for c in b.column(0).to_pylist())
            counts = np.concatenate([np.column_stack(b.columns[1:]) for b in some])
            yield _block(cells, counts, np.zeros(counts.shape))
            some = []
        if batch is not None and batch.num_rows:
            some.append(batch)


def _block(cells: bytes, counts: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"cells": [cells], "counts": [counts.tobytes()], "scores": [scores.tobytes()]}, pa.schema([(n, pa.binary()) for n in ("cells", "counts", "scores")]))


def _blocks(batches: Iterator[pa.RecordBatch], features: int, classes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bins, counts and scores of each block."""
    for batch in batches:
        for cells, counts, scores in zip(*(c.to_pylist() for c in batch.columns)):
            yield np.frombuffer(cells, np.uint8).reshape(-1, features), *(np.frombuffer(a).reshape(-1, classes) for a in (counts, scores))


class SoftmaxTrees(Estimator):
    """Boosted trees for the classes 0 to ``classes - 1`` in column ``label``."""

    def __init__(self, input_cols: Sequence[str], classes: int = 3, max_depth: int = 3, step: float = 0.1, rounds: int = 100):
        super().__init__()
        self.input_cols, self.classes = list(input_cols), classes
        self.max_depth, self.step, self.rounds = max_depth, step, rounds

    def _sums(self, cells: DataFrame, tasks: int, trees: tuple, level: int, n_bins: int) -> np.ndarray:
        """Sums of gradient and weight per class, node of ``level``, feature and bin, after the whole ``trees`` and the last, unfinished one."""
        classes, d, nodes = self.classes, len(self.input_cols), 2**level
        (features, cuts, values), (grown_features, grown_cuts) = trees
        cuts, grown_cuts = _as_bins(cuts), _as_bins(grown_cuts)
        shape = (2, classes, nodes, d, n_bins)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((2, classes, d, nodes * n_bins))
            for x, n, scores in _blocks(batches, d, classes):
                scores = scores + leaf_scores(x, features, cuts, values)
                p = np.exp(scores - scores.max(1, keepdims=True))
                p /= p.sum(1, keepdims=True)
                rows = n.sum(1, keepdims=True)
                gradient, weight = n - rows * p, rows * p * (1 - p)
                columns = np.ascontiguousarray(x.T)
                for c in range(classes):
                    first = leaf_numbers(columns, grown_features[c, : nodes - 1], grown_cuts[c, : nodes - 1]) * n_bins
                    amounts = [np.ascontiguousarray(a[:, c]) for a in (gradient, weight)]
                    for f in range(d):
                        slots = first + columns[f]
                        for k, amount in enumerate(amounts):
                            total[k, c, f] += np.bincount(slots, amount, nodes * n_bins)
            total = total.reshape(2, classes, d, nodes, n_bins).swapaxes(2, 3).ravel()
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "value"])

        parts = cells.mapInArrow(run, "slot long, value double")
        if tasks > FEW_TASKS:
            parts = parts.groupBy("slot").agg(F.sum("value").alias("value"))
        parts = parts.toArrow()
        return np.bincount(parts["slot"].to_numpy(), parts["value"].to_numpy(), int(np.prod(shape))).reshape(shape)

    def _grow(self, cells: DataFrame, tasks: int, whole: tuple, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The next tree of every class, with cuts as bin numbers."""
        n_bins, inner = int(widths.max()) + 1, 2**self.max_depth - 1
        features, cuts = np.zeros((self.classes, inner), int), np.full((self.classes, inner), NO_CUT)
        for level in range(self.max_depth):
            left = self._sums(cells, tasks, (whole, (features, cuts)), level, n_bins).cumsum(-1)
            every = left[..., -1:]
            quality = lambda s: s[0] ** 2 / (s[1] + LEAST_WEIGHT)
            gain = quality(left) + quality(every - left) - quality(every)
            gain[..., np.arange(n_bins) >= widths[:, None]] = 0.0  # beyond the last cut
            gain = gain.reshape(self.classes, 2**level, -1)
            best = gain.argmax(-1)
            feature, cut = np.divmod(best, n_bins)
            split = np.take_along_axis(gain, best[..., None], -1)[..., 0] > 1e-9
            at = slice(2**level - 1, 2 ** (level + 1) - 1)
            features[:, at], cuts[:, at] = np.where(split, feature, 0), np.where(split, cut, NO_CUT)
        c, node = np.ogrid[: self.classes, : 2 ** (self.max_depth - 1)]
        lower = np.where(split, left[:, c, node, feature, cut], every[:, :, :, 0, 0])
        sums = np.stack([lower, every[:, :, :, 0, 0] - lower], -1).reshape(2, self.classes, -1)
        steps = np.clip(sums[0] / (sums[1] + LEAST_WEIGHT), -LARGEST_STEP, LARGEST_STEP)
        return features, cuts, steps * self.step * (self.classes - 1) / self.classes

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        rows = dataset.select(*self.input_cols, "label")
        cuts = bin_cuts(rows, self.input_cols)
        widths = np.array([len(c) for c in cuts])
        names = [f"n_{c}" for c in range(self.classes)]
        cells = checkpointed(binned_cells(rows, self.input_cols, cuts, self.classes).select("cell", *names))
        tasks = -(-cells.count() // CELLS_PER_TASK)
        cells = cells.coalesce(max(tasks, 1)).mapInArrow(in_blocks, BLOCKS).persist(StorageLevel.MEMORY_AND_DISK)

        trees: list[tuple[np.ndarray, ...]] = []
        none = (np.zeros((0, self.classes, 1), int), np.zeros((0, self.classes, 1)), np.zeros((0, self.classes, 2)))
        for done in range(self.rounds):
            recent = trees[done - done % ROUNDS_PER_CHECKPOINT :]
            if done and not recent:
                cells = self._advance(cells, trees[-ROUNDS_PER_CHECKPOINT:])
            whole = tuple(map(np.stack, zip(*recent))) if recent else none
            trees.append(self._grow(cells, tasks, whole, widths))
        cells.unpersist()

        features, bins, values = map(np.stack, zip(*trees))
        lines = np.full((len(cuts), max(int(widths.max()), 1)), NO_CUT)
        for i, c in enumerate(cuts):
            lines[i, : len(c)] = c
        real = np.where(bins == NO_CUT, NO_CUT, lines[features, np.minimum(bins, lines.shape[1] - 1).astype(int)])
        model = SoftmaxTreesModel(
            inputCols=self.input_cols, shape=[self.rounds, self.classes, self.max_depth], features=features.ravel().tolist(), cuts=real.ravel().tolist(), values=values.ravel().tolist()
        )
        return PipelineModel([model])

    def _advance(self, cells: DataFrame, trees: list[tuple[np.ndarray, ...]]) -> DataFrame:
        """The cells with the trees' values added to their scores, written to the checkpoint folder."""
        features, cuts, values = map(np.stack, zip(*trees))
        cuts, d, classes = _as_bins(cuts), len(self.input_cols), self.classes

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for x, counts, scores in _blocks(batches, d, classes):
                yield _block(x.tobytes(), counts, scores + leaf_scores(x, features, cuts, values))

        written = checkpointed(cells.mapInArrow(add, BLOCKS)).persist(StorageLevel.MEMORY_AND_DISK)
        cells.unpersist()
        return written
