"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecraft.llm.pieces import LETTER, character_classes

BUCKETS = 1 << 16
GRAMS = (1, 2, 3)

# Labelled texts a model is fitted on, about; chosen by a hash of their ids.
FIT_ROWS = 20_000

# Characters worked on at once.
CHARS_AT_ONCE = 1 << 21

UNKNOWN = "und"


def gram_buckets(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts: a bucket per n-gram, and the start of each text among the buckets.

    Everything but letters counts as a blank. Every text gives the same number
    of n-grams of each length, so one start serves all lengths: buckets come
    as one row per length.
    """
    group: list[str] = []
    size = 0
    for text in (*texts, None):
        parts = [text] if text is None else [text[i : i + CHARS_AT_ONCE] for i in range(0, max(1, len(text)), CHARS_AT_ONCE)]
        if group and (text is None or size + len(text) > CHARS_AT_ONCE or len(parts) > 1):
            yield _buckets(group)
            group, size = [], 0
        if text is not None and len(parts) == 1:
            group.append(text)
            size += len(text)
        elif text is not None:
            yield _long(parts)


def _buckets(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    lowered = (t.lower() for t in texts)
    joined = " ".join(low if len(low) == len(t) else t for low, t in zip(lowered, texts)) + " "
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    codes = np.where(character_classes()[codes] == LETTER, codes, 32).astype(np.uint32)
    padded = np.concatenate([codes, np.full(max(GRAMS), 32, np.uint32)])
    rows = np.empty((len(GRAMS), codes.size), np.uint16)
    mixed = np.zeros(codes.size, np.uint32)
    for k in range(max(GRAMS)):
        mixed = (mixed ^ padded[k : k + codes.size]) * np.uint32(0x9E3779B1)
        if k + 1 in GRAMS:
            rows[GRAMS.index(k + 1)] = (mixed ^ np.uint32(k)) >> np.uint32(16)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return rows, np.concatenate([[0], ends[:-1]])


def _long(parts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([_buckets([p])[0] for p in parts], axis=1), np.zeros(1, np.int64)


class LanguageModel:
    """Log probability of every bucket in every language, and the languages' shares."""

    def __init__(self, languages: list[str], counts: np.ndarray, texts: np.ndarray) -> None:
        self.languages = languages
        self.weights = np.log((counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * BUCKETS)).astype(np.float32)
        self.prior = np.log(texts / texts.sum()) if languages else np.zeros(0)

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text; ``und`` with 0 for a text without letters."""
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if self.languages else []
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        done = 0
        for buckets, starts in gram_buckets([texts[i] for i in known]):
            logs = np.empty((starts.size, len(self.languages)))
            for k, weights in enumerate(self.weights):
                logs[:, k] = np.add.reduceat(weights[buckets].sum(0, dtype=np.float64), starts) + self.prior[k]
            best = logs.argmax(1)
            share = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
            for i, b, s in zip(known[done : done + starts.size], best, share):
                names[i], scores[i] = self.languages[b], s
            done += starts.size
        return names, scores


def fit(labelled: DataFrame, rows: int = FIT_ROWS) -> LanguageModel:
    """Fit a model on about ``rows`` of the labelled texts (columns ``doc_id``, ``text``, ``lang``).

    All rows are used where there are no more than that. Counts are summed per
    task and then by Spark; the driver gets the buckets in use per language.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", F.col("lang").cast("string"))
    total = labelled.count()
    if total > rows:
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * rows / total))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for b in batches:
            column = np.array(b.column(1).to_pylist(), object)
            names = np.array(b.column(2).to_pylist(), object)
            for lang in set(names):
                own = column[names == lang]
                texts[lang] = texts.get(lang, 0) + own.size
                total = sums.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for buckets, _ in gram_buckets(own):
                    total += np.bincount(buckets.ravel(), minlength=BUCKETS)
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            bucket, n = np.append(used, -1), np.append(total[used], texts[lang])  # bucket -1 has the number of texts
            yield pa.RecordBatch.from_arrays([pa.array([lang] * bucket.size), pa.array(bucket, pa.int32()), pa.array(n)], ["lang", "bucket", "n"])

    sums = labelled.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    row = sums["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
    bucket, n = sums["bucket"].to_numpy(np.int64), sums["n"].to_numpy(np.int64)
    counts, texts = np.zeros((len(languages), BUCKETS), np.int64), np.zeros(len(languages))
    counts[row[bucket >= 0], bucket[bucket >= 0]] = n[bucket >= 0]
    texts[row[bucket < 0]] = n[bucket < 0]
    return LanguageModel(languages, counts, texts)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) for every whole text.

    A null text and a text without letters get ``und`` and 0. Only the text is
    looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            names, scores = shared.value.predict(b.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
