"""Scoring of texts by a byte model with prediction by partial matching, next to a word-frequency baseline.

The model is a trie of byte contexts. A byte is predicted from its longest
known context; where it was never seen there, the model escapes to the next
shorter context and leaves out the bytes that the longer one would have
predicted. The trie is counted over all training texts and stays a stored
table: the most frequent strings go out to all tasks, and the others are
looked up where the part of the trie with their contexts is.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecraft.llm.common import staged
from valuecraft.llm.hashindex import HashIndex

# Longest context in bytes.
ORDER = 5

# Taken off every count and given to the escape, so a context escapes the more, the more kinds of bytes followed it.
DISCOUNT = 0.5

# Most frequent strings whose probabilities go out to all tasks, at most; the others are looked up in the stored trie.
MAX_NODES = 1 << 21

# Strings of so many bytes are few enough to be known everywhere. Longer ones are dealt by so many bytes before their last.
SHORT = 3

# Strings of one part of the stored trie, about.
PART_STRINGS = 1 << 20

# Words whose counts go out to all tasks at most, by the same rule; counts of rarer words are joined.
MAX_WORDS = 1 << 18

# Closes every text and stands before it; no UTF-8 text holds this byte.
END = 0xFF

BYTES_AT_ONCE = 1 << 21
WORDS_AT_ONCE = 1 << 20


def words_of(text: str | None) -> list[bytes]:
    """Words of a text, ASCII letters lower-cased, split at white space."""
    return (text or "").encode().lower().split()


def strings(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts laid end to end: at each place the last ``ORDER`` + 1 bytes as one number.

    Also says which places are predicted (every byte of a text and its end)
    and where each text starts.
    """
    gap = bytes([END]) * ORDER
    joined = np.frombuffer(gap + b"".join(t + gap for t in texts), np.uint8)
    codes = np.zeros(joined.size - ORDER, np.uint64)
    for k in range(ORDER + 1):
        codes = (codes << np.uint64(8)) | joined[k : k + codes.size]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes + ORDER) - sizes - ORDER
    predicted = np.ones(codes.size, bool)
    for k in range(1, ORDER):
        ends = starts + sizes + k
        predicted[ends[ends < codes.size]] = False
    return codes, predicted, starts


def _groups(texts: Iterator[bytes]) -> Iterator[list[bytes]]:
    group, size = [], 0
    for t in texts:
        if group and size + len(t) > BYTES_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(t)
        size += len(t)
    if group:
        yield group


def count_strings(texts: DataFrame) -> DataFrame:
    """``code`` and ``n`` of all strings of ``ORDER`` + 1 bytes in the column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        new: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            every = np.concatenate([codes, *(c for c, _ in new)])
            order = np.argsort(every, kind="stable")
            every, n = every[order], np.concatenate([counts, *(n for _, n in new)])[order]
            first = np.flatnonzero(np.append(True, every[1:] != every[:-1])) if every.size else np.zeros(0, np.int64)
            return every[first], np.add.reduceat(n, first) if every.size else n

        for group in _groups(b" ".join(words_of(t)) for b in batches for t in b.column(0).to_pylist()):
            found, predicted, _ = strings(group)
            found = np.sort(found[predicted])
            first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
            new.append((found[first], np.diff(np.append(first, found.size))))
            if len(new) == 8:
                codes, counts = merged()
                new = []
                if codes.size > 1 << 22:
                    yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts)], ["code", "n"])
                    codes, counts = codes[:0], counts[:0]
        codes, counts = merged()
        for at in range(0, codes.size, 1 << 18):
            yield pa.RecordBatch.from_arrays([pa.array(codes[at : at + (1 << 18)].view(np.int64)), pa.array(counts[at : at + (1 << 18)])], ["code", "n"])

    return texts.select("text").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


class ByteModel:
    """Log probabilities of the trie, looked up for whole batches."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, short: tuple[np.ndarray, np.ndarray] | None = None) -> None:
        """``codes`` and ``counts`` of the longest strings; if they are one part of the trie, ``short`` has all strings of ``SHORT`` bytes."""
        logs, ways = [], []
        self._nodes, self._contexts = HashIndex(), HashIndex()
        for level in range(ORDER + 1):
            code, n = short if short and level < SHORT else (codes, counts)
            code, n = _summed(code & _mask(level + 1), n)
            context, at = np.unique(code >> np.uint64(8), return_inverse=True)
            share = (n - DISCOUNT) / np.bincount(at, n, context.size)[at]
            escape = 1 - np.bincount(at, share, context.size)
            if level:  # what the next shorter context gives to bytes that this one has predicted
                less = self._nodes.find(_key(level - 1, code & _mask(level)))
                excluded = np.bincount(at, 10.0 ** np.concatenate(logs)[less], context.size)
            else:
                excluded = np.zeros(context.size)
                self._unseen = -np.log10(256 - code.size)
            self._nodes.add(_key(level, code))
            self._contexts.add(_key(level, context))
            logs.append(np.log10(share))
            ways.append(np.log10(escape) - np.log10(np.maximum(1 - excluded, 1e-12)))
        self._logs = np.concatenate(logs).astype(np.float32)
        self._ways = np.concatenate(ways).astype(np.float32)

    def logs(self, codes: np.ndarray, predicted: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of every string, 0 where none is predicted."""
        logs = np.zeros(codes.size)
        open_ = np.flatnonzero(predicted)
        for level in range(ORDER, -1, -1):
            code = codes[open_] & _mask(level + 1)
            rows = self._nodes.find(_key(level, code))
            logs[open_[rows >= 0]] += self._logs[rows[rows >= 0]]
            open_, code = open_[rows < 0], code[rows < 0]
            ways = self._contexts.find(_key(level, code >> np.uint64(8)))
            logs[open_[ways >= 0]] += self._ways[ways[ways >= 0]]
        logs[open_] += self._unseen
        return logs


def _mask(length: int) -> np.uint64:
    return np.uint64((1 << 8 * length) - 1)


def _key(level: int, code: np.ndarray) -> np.ndarray:
    return code | np.uint64((level + 1) << 56)


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, with the sums of their counts."""
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if codes.size else np.zeros(0, np.int64)
    return codes[first], np.add.reduceat(counts, first) if codes.size else counts


def _arrays(df: DataFrame) -> list[np.ndarray]:
    return [c.to_numpy() for c in df.toArrow().columns]


class FrequentStrings:
    """log10 probability of the last byte of the most frequent strings; each task's worker builds its own index."""

    def __init__(self, strings: DataFrame) -> None:
        """``strings``: the stored table of ``count_strings``."""
        size = F.floor(F.log2("n") * 8)
        sizes = sorted(strings.groupBy(size.alias("size")).count().collect(), reverse=True)
        fits = np.cumsum([r["count"] for r in sizes]) <= MAX_NODES
        least = min((r["size"] for r, fit in zip(sizes, fits) if fit), default=math.inf)
        kept = size >= F.lit(float(least))
        code, n = _arrays(strings.where(kept))
        totals = strings.groupBy(F.shiftright("code", 8).alias("context")).agg(F.sum("n").alias("total"), F.max(kept).alias("kept"))
        context, total = _arrays(totals.where("kept").drop("kept").orderBy("context"))
        self._codes = code.astype(np.uint64)
        self._logs = np.log10((n - DISCOUNT) / total[np.searchsorted(context, code >> 8)]).astype(np.float32)
        self._index: HashIndex | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_index": None}

    def score(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """log10 probability of each text as far as its strings are frequent; the other strings, and how many each text has."""
        if self._index is None:
            self._index = HashIndex()
            self._index.add(self._codes)
        codes, predicted, starts = strings(texts)
        rows = self._index.find(codes)
        logs = np.zeros(codes.size)
        known = predicted & (rows >= 0)
        logs[known] = self._logs[rows[known]]
        other = predicted & (rows < 0)
        return np.add.reduceat(logs, starts), codes[other], np.add.reduceat(other, starts, dtype=np.int64)


def look_up(asked: DataFrame, trained: DataFrame) -> DataFrame:
    """Sum of the log10 probabilities of all strings ``(row, code)`` per ``row``, by the whole trie of the strings ``trained``.

    A string and all strings that share the ``SHORT`` bytes before its last
    one are dealt to one task, which builds that part of the trie.
    """
    spark = asked.sparkSession
    ending = F.col("code").bitwiseAND(F.lit(int(_mask(SHORT))))
    code, n = _arrays(trained.groupBy(ending.alias("code")).agg(F.sum("n").alias("n")))
    short = spark.sparkContext.broadcast((code.astype(np.uint64), n))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(trained.count() / PART_STRINGS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts, model = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], None
        for b in batches:
            at = b.column(0).null_count  # the trained strings come first
            code = b.column(1).to_numpy().astype(np.uint64)
            if at:
                codes.append(code[:at])
                counts.append(b.column(2).slice(0, at).to_numpy())
            if at < b.num_rows:
                model = model or ByteModel(np.concatenate(codes), np.concatenate(counts), short.value)
                row, first = np.unique(b.column(0).slice(at).to_numpy(), return_index=True)
                logs = model.logs(code[at:], np.ones(b.num_rows - at, bool))
                yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(np.add.reduceat(logs, first))], ["row", "score"])

    both = trained.select(F.lit(None).cast("long").alias("row"), "code", "n").unionByName(asked.select("row", "code", F.lit(0).cast("long").alias("n")))
    dealt = both.repartition(parts, F.shiftright("code", 8).bitwiseAND(F.lit(int(_mask(SHORT))))).sortWithinPartitions(F.asc_nulls_first("row"))
    return dealt.mapInArrow(run, "row long, score double").groupBy("row").agg(F.sum("score").alias("rare_score"))


def count_words(training: DataFrame) -> DataFrame:
    """``word`` and ``n`` over the column ``text``; the end of a text is the empty word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flushed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for b in batches:
            for text in b.column(0).to_pylist():
                counts.update(words_of(text))
                counts[b""] += 1
                if len(counts) > WORDS_AT_ONCE:
                    yield flushed()
                    counts.clear()
        yield flushed()

    return training.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score all ``docs`` with a model of the ``training`` texts.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those met
    in training), ``train_tokens``, ``base_score`` (log10 probability by word
    frequencies, each count raised by one) and ``score`` (log10 probability by
    the byte model, of the words with single blanks between them and the end).
    A null or empty text is its end alone. Without training texts every byte
    is equally likely.
    """
    spark = docs.sparkSession
    trained = staged(count_strings(training), "byte-strings")
    counts = staged(count_words(training), "word-counts")
    total, kinds = counts.agg(F.sum("n"), F.count("*")).first()
    total = total or 0
    common = counts.where(F.col("n") > total / MAX_WORDS).toPandas()
    shared = spark.sparkContext.broadcast((FrequentStrings(trained), dict(zip(map(bytes, common["word"]), np.log10(common["n"] + 1)))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, logs = shared.value
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                n, known, base, rare, scores, others, sizes = [], [], [], [], [], [], [np.zeros(1, np.int64)]
                texts = part.column(1).to_pylist()
                for group in _groups(b" ".join(words_of(t)) for t in texts):
                    for found, to in zip(model.score(group), (scores, others, sizes)):
                        to.append(found)
                    for t in group:
                        words = [*t.split(), b""]
                        found = [x for x in map(logs.get, words) if x is not None]
                        n.append(len(words))
                        known.append(len(found))
                        base.append(sum(found))
                        rare.append([w for w in words if w not in logs] if len(found) < len(words) else [])
                strings_left = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(others).view(np.int64)))
                columns = [part.column(0), pa.array(n), pa.array(known), pa.array(base, pa.float64()), pa.array(np.concatenate(scores)), pa.array(rare, pa.list_(pa.binary())), strings_left]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base", "score", "rare", "strings"])

    schema = "doc_id long, n_tokens long, n_known long, base double, score double, rare array<binary>, strings array<long>"
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
    scored = staged(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.hint("merge"), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_base"))
    others = look_up(scored.select("row", F.explode("strings").alias("code")), trained)
    every = scored.drop("rare", "strings").join(rare, "row", "left").join(others, "row", "left")
    smoothed = F.lit(float(np.log10(total + kinds + 1)))
    return every.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * smoothed).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )
