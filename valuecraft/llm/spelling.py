"""Spelling variants: each word's most frequent neighbour one edit away.

One inserted, deleted or replaced letter changes the counts of a word's letters
by one up, one down, or both. So the words of each length are put in a k-d tree
over their letter counts, and a search only enters boxes that such a change can
reach. The top of the trees deals the words out to tasks; each task grows a tree
of its own below and compares letter by letter what the boxes leave open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecraft.llm.common import staged

# Letters as matched in texts: the basic ones and Latin-1's accented range.
WORD = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Letters are counted by code point modulo this; letters that share a count only make boxes less selective.
DIMS = 32

# Words for which a task is responsible, about, and words of a box within a task.
CELL_WORDS = 8192
BOX_WORDS = 8

# The top of the trees is cut by so many words at most, spread evenly by hash. Every word is then placed.
SAMPLE_WORDS = 1 << 18

# Searches and comparisons done at once within a task; bounds its memory.
SEARCHES_AT_ONCE = 2048
LETTERS_AT_ONCE = 1 << 22


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and ``n``: the lower-cased runs of letters with at least so many letters and occurrences. Null texts have none."""
    runs = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(WORD), F.lit(0))).alias("word"))
    long_enough = runs.where(F.char_length("word") >= least_letters)
    return long_enough.groupBy(F.translate("word", CAPITALS, CAPITALS.lower()).alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def letters(words: pd.Series, length: int) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row, up to 127 times."""
    slots = (codes % DIMS + np.arange(len(codes), dtype=np.int64)[:, None] * DIMS).ravel()
    return np.minimum(np.bincount(slots, minlength=len(codes) * DIMS), 127).reshape(-1, DIMS).astype(np.int8)


def odd_letters(counts: np.ndarray) -> np.ndarray:
    """A bit per letter that occurs an odd number of times; one edit changes two bits at most."""
    return np.packbits(counts & 1, axis=1).view(np.uint32)[:, 0]


class LetterTree:
    """A k-d tree over letter counts. Node ``i`` sends counts up to ``cut[i]`` of letter ``dim[i]`` to ``low[i]``, others to ``high[i]``; leaves have ``dim`` -1."""

    def __init__(self, counts: np.ndarray, box: int) -> None:
        self.dim, self.cut, self.low, self.high = [-1], [0], [0], [0]
        self.rows: dict[int, np.ndarray] = {}
        todo = [(0, np.arange(len(counts)))]
        while todo:
            node, rows = todo.pop()
            part = counts[rows]
            spread = part.var(0) if len(rows) > box else np.zeros(DIMS)
            dim = int(spread.argmax())
            if not spread[dim]:  # few enough, or all alike
                self.rows[node] = rows
                continue
            values = part[:, dim]
            cut = min(int(np.median(values)), int(values.max()) - 1)
            self.dim[node], self.cut[node], self.low[node], self.high[node] = dim, cut, len(self.dim), len(self.dim) + 1
            for side in (rows[values <= cut], rows[values > cut]):
                todo.append((len(self.dim), side))
                for column, value in ((self.dim, -1), (self.cut, 0), (self.low, 0), (self.high, 0)):
                    column.append(value)
        self.dim, self.cut, self.low, self.high = (np.array(c, np.int32) for c in (self.dim, self.cut, self.low, self.high))

    def place(self, counts: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        node = np.zeros(len(counts), np.int32)
        while True:
            inner = np.flatnonzero(self.dim[node] >= 0)
            if not inner.size:
                return node
            at = node[inner]
            node[inner] = np.where(counts[inner, self.dim[at]] <= self.cut[at], self.low[at], self.high[at])

    def reach(self, counts: np.ndarray, fewer: bool) -> tuple[np.ndarray, np.ndarray]:
        """Rows and leaves that hold what one more letter can turn each row into or, if ``fewer``, one more of a letter and one less of an earlier one.

        The second is half of all replacements; the others are found from the other word.
        """
        row, node = np.arange(len(counts)), np.zeros(len(counts), np.int32)
        up = np.full(len(counts), -1, np.int32)  # the letter that a box needs more of; -1 while there is none
        down = up.copy() if fewer else up - 1
        rows, leaves = [], []
        while row.size:
            dim, cut = self.dim[node], self.cut[node]
            at_leaf = dim < 0
            rows.append(row[at_leaf])
            leaves.append(node[at_leaf])
            row, node, up, down, dim, cut = (a[~at_leaf] for a in (row, node, up, down, dim, cut))
            value = counts[row, dim].astype(np.int32)
            below = value <= cut
            climb = below & (value == cut) & (((up == -1) & (dim > down)) | (up == dim))
            drop = ~below & (value == cut + 1) & (((down == -1) & ((up == -1) | (dim < up))) | (down == dim))
            low, high = self.low[node], self.high[node]
            row = np.concatenate([row, row[climb], row[drop]])
            node = np.concatenate([np.where(below, low, high), high[climb], low[drop]])
            up, down = np.concatenate([up, dim[climb], up[drop]]), np.concatenate([down, down[climb], dim[drop]])
        return np.concatenate(rows), np.concatenate(leaves)


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``b`` is that of ``a`` with one letter replaced or, if it is longer, inserted."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    head = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    tail = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return head + tail >= a.shape[1]


def _top_trees(words: DataFrame) -> dict[int, LetterTree]:
    """The upper part of the tree of every length with words for several tasks."""
    total = words.count()
    keep = words if total <= SAMPLE_WORDS else words.where(F.pmod(F.xxhash64("word"), F.lit(total)) < SAMPLE_WORDS)
    sample = keep.select("word", F.char_length("word").alias("length")).toArrow().to_pandas()
    per_cell = max(8, CELL_WORDS * len(sample) // max(total, 1))
    return {int(length): LetterTree(letter_counts(letters(part["word"], int(length))), per_cell) for length, part in sample.groupby("length") if len(part) > per_cell}


def _dealt(words: DataFrame, trees: dict[int, LetterTree]) -> DataFrame:
    """Each word in its own cell, and as a visitor in the cells that may hold its neighbours of equal or next length."""
    shared = words.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby(batch["word"].str.len()):
                counts = letter_counts(letters(part["word"], int(length)))
                tree, longer = shared.value.get(length), shared.value.get(length + 1)
                every, first = np.arange(len(part)), np.zeros(len(part), np.int32)
                own = tree.place(counts) if tree else first
                yield part.assign(length=int(length), cell=own, visitor=False)
                for target, (rows, cells) in (
                    (length, tree.reach(counts, fewer=True) if tree else (every, first)),
                    (length + 1, longer.reach(counts, fewer=False) if longer else (every, first)),
                ):
                    yield part.iloc[rows].assign(length=int(target), cell=cells, visitor=True)

    return words.mapInPandas(run, "word string, n long, length int, cell int, visitor boolean")


def _compare(cell: pd.DataFrame) -> pd.DataFrame:
    """All pairs of a cell's words with visitors one edit away: ``word``, its neighbour ``near`` and that one's count."""
    found = [pd.DataFrame({"word": [], "near": [], "near_n": []}).astype({"word": object, "near": object, "near_n": "int64"})]
    own = cell[~cell["visitor"]]
    if own.empty:
        return found[0]
    length = int(own["length"].iloc[0])
    codes = letters(own["word"], length)
    counts = letter_counts(codes)
    odd = odd_letters(counts)
    tree = LetterTree(counts, BOX_WORDS)
    order = np.concatenate(list(tree.rows.values()))
    size, start = np.zeros(len(tree.dim), np.int64), np.zeros(len(tree.dim), np.int64)
    size[list(tree.rows)] = [len(r) for r in tree.rows.values()]
    start[list(tree.rows)] = np.cumsum(size[list(tree.rows)]) - size[list(tree.rows)]
    own_words, own_n = own["word"].to_numpy(), own["n"].to_numpy()
    visitors = cell[cell["visitor"]]
    for own_length, group in visitors.groupby(visitors["word"].str.len()):
        shorter = int(own_length) < length
        for at in range(0, len(group), SEARCHES_AT_ONCE):
            asked = group.iloc[at : at + SEARCHES_AT_ONCE]
            asked_codes = letters(asked["word"], int(own_length))
            asked_counts = letter_counts(asked_codes)
            asked_odd, asked_words, asked_n = odd_letters(asked_counts), asked["word"].to_numpy(), asked["n"].to_numpy()
            rows, leaves = tree.reach(asked_counts, fewer=not shorter)
            ends = np.cumsum(size[leaves])
            step = max(1, LETTERS_AT_ONCE // (length + DIMS))
            for low in range(0, int(ends[-1]) if ends.size else 0, step):
                pair = np.arange(low, min(low + step, int(ends[-1])))
                box = np.searchsorted(ends, pair, side="right")
                a, b = rows[box], order[start[leaves[box]] + pair - ends[box] + size[leaves[box]]]
                close = np.bitwise_count(asked_odd[a] ^ odd[b]) <= (1 if shorter else 2)
                a, b = a[close], b[close]
                same = one_edit_apart(asked_codes[a], codes[b])
                a, b = a[same], b[same]
                if not shorter:  # both words may have found the other
                    change = counts[b] - asked_counts[a]
                    more, less = change.argmax(1), change.argmin(1)
                    once = (more > less) | ((more == less) & (asked_words[a] < own_words[b]))
                    a, b = a[once], b[once]
                one, other = (asked_words[a], asked_n[a]), (own_words[b], own_n[b])
                found += [pd.DataFrame({"word": x[0], "near": y[0], "near_n": y[1]}) for x, y in ((one, other), (other, one))]
    return pd.concat(found)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``(word, near, near_n)`` of distinct words one edit apart, in both directions. ``words`` has a row ``(word, n)`` per word."""
    return _dealt(words, _top_trees(words)).groupBy("length", "cell").applyInPandas(_compare, "word string, near string, near_n long")


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for rows ``(word, form)`` without circles. Each step doubles the distance covered."""
    chain = staged(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = chain.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = staged(chain.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        chain = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return chain


def variants(docs: DataFrame, text_col: str = "text", least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Group the words of all texts by the spelling they most likely stand for.

    Returns one row per word with at least ``least_letters`` letters and
    ``least_count`` occurrences ``n``: ``n_near`` words are one edit away;
    ``form`` is the most frequent of them (the first in code-point order on
    ties) with its count ``form_n``, if it is ``ratio`` (above 1) times as frequent
    as the word, else null; ``root`` is where following forms ends, the word itself if
    it has none. Null and empty texts have no words, repeated rows count
    each time, and other columns are not read. An empty table gives no rows.
    """
    words = staged(count_words(docs, text_col, least_letters, least_count), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("least"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    frequent = -F.col("best.least") >= F.col("n") * ratio
    found = staged(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.least")).alias("form_n")
        ),
        "spelling-forms",
    )
    roots = follow(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
