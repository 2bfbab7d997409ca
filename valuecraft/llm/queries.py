"""Ready-made corpus jobs over a folder of tables; each returns one DataFrame.

The jobs read ``documents`` (``doc_id``, ``text``, ``lang``), ``embeddings``
(``vec_id``, ``embedding``, ``label``) or ``pages`` (``page_id``, ``url``,
``html``) and run one operator over the whole table. Those that tokenize take the folder with the vocabulary files, by
default the one that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecraft.config import scratch_dir, table_path
from valuecraft.llm import articles, bytebpe, embeddings, exact, language, lines, ordering, packing, ppm, sharding, simhash, whitening
from valuecraft.llm.common import staged


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "documents"))


def _vocabulary(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _id_remainder(divisor: int) -> Column:
    """Remainder of a checksum of the id, which splits documents into lasting parts."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings of equal label with a cosine of 0.93 or more."""
    return embeddings.near_duplicates(spark.read.parquet(table_path(base_dir, "embeddings")), threshold=0.93)


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 ids, with a checksum of its ids."""
    vocabulary = bytebpe.ByteBpe.from_json(_vocabulary(tokenizer_dir, "byte_bpe_50k.json"))
    pieces = packing.pack(_documents(spark, base_dir), vocabulary, length=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_and_decoded(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the bytes they decode to."""
    vocabulary = bytebpe.ByteBpe.from_ranks(_vocabulary(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    decoded = bytebpe.decode(bytebpe.encode(_documents(spark, base_dir), vocabulary), vocabulary)
    tokens = (F.octet_length("ids") / 4).cast("long")
    return decoded.select("doc_id", tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def text_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a byte model and under word frequencies, both learnt without the held-out seventh."""
    docs = _documents(spark, base_dir)
    held_out = _id_remainder(7) == 2
    scored = ppm.score(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def balanced_shards(spark: SparkSession, base_dir: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, in shards of nearly equal bytes; equal texts are neighbours."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 16
    sized = _documents(spark, base_dir).select(F.col("doc_id").cast("long"), size.alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("order"))
    placed = sharding.shard_by_size(staged(sized, "sizes"), shards, ["order", "doc_id"], "size")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: shingles of 4 words, up to 4 bits apart."""
    found = simhash.near_duplicates(_documents(spark, base_dir), words=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, by a model fitted without the held-out third."""
    docs = _documents(spark, base_dir)
    held_out = _id_remainder(3) == 1
    predicted = language.predict(docs, language.fit(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def training_order(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None, folder: str | None = None) -> DataFrame:
    """Write all documents as shards of token sequences in training order; tells where every piece went."""
    # Every text is tokenized twice and nothing else is kept in memory, so more pieces are worth remembering.
    vocabulary = bytebpe.ByteBpe.from_json(_vocabulary(tokenizer_dir, "byte_bpe_50k.json"), max_letters=1 << 24)
    return ordering.write_in_training_order(_documents(spark, base_dir), vocabulary, folder or scratch_dir(spark, "token-shards", create=False))


def exact_duplicates(spark: SparkSession, base_dir: str, index_path: str | None = None) -> DataFrame:
    """Which document stays of equal texts. Pass ``index_path`` to go on with the index of earlier loads."""
    index = exact.open_index(spark, index_path or scratch_dir(spark, "digest-index", create=False))
    found = exact.deduplicate(_documents(spark, base_dir), index)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages of lines that an earlier document has."""
    return lines.remove_repeats(_documents(spark, base_dir))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 16 strongest whitened coordinates of every embedding, on a grid of 64 steps per unit."""
    found = whitening.whiten(spark.read.parquet(table_path(base_dir, "embeddings")), components=16, steps=64, origin=1_000_000)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    found = articles.extract(spark.read.parquet(table_path(base_dir, "pages")))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
