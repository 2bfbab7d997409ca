"""From raw documents to packed training sequences, in four stages.

Each stage is a function of ``(spark, docs, base_dir)`` that returns a
DataFrame; ``run`` writes the result of each as Parquet to the shared scratch
folder, and the next one reads it. All but the last return the documents they
keep, with all their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecraft.config import scratch_dir, table_path
from valuecraft.llm import bytebpe, exact, language, packing, simhash
from valuecraft.llm.common import staged


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not in ``dropped``; documents without an id stay."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents whose language can be told; null texts and texts without letters go.

    Without any labelled text no language can be learnt, and all texts with letters stay.
    """
    model = language.fit(docs)
    if not model.languages:
        return _without(docs, docs.where(~F.coalesce("text", F.lit("")).rlike(r"\p{L}")))
    predicted = staged(language.predict(docs, model), "languages")
    return _without(docs, predicted.where((F.col("lang_pred") == language.UNKNOWN) & (F.col("score") == 0)))


def distinct_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group with equal texts."""
    index = exact.open_index(spark, scratch_dir(spark, "digest-index", create=False))
    return _without(docs, exact.deduplicate(docs, index).where("NOT kept"))


def distinct_contents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, simhash.near_duplicates(docs, words=4, distance=4).where("doc_id != component_id"))


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 ids, related documents together."""
    vocabulary = bytebpe.ByteBpe.from_json(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack(docs, vocabulary, length=2048)


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``base_dir``."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
