"""Removal of repeated passages of lines by winnowing, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuecraft.llm.common import staged, with_group_values

# Repeats of fewer words are never looked at; repeats of at least so many are always found.
NOISE_WORDS = 25
SURE_WORDS = 50


def _key(*cols: Column | str) -> Column:
    """A 96-bit key, so that no two different lines or passages of a very large corpus match by chance."""
    return F.struct(F.xxhash64(*cols).alias("long"), F.hash(*cols).alias("short"))


def _paths(side: str) -> Column:
    """For each line on one side of a fingerprint, a hash of all lines from the fingerprint to it."""
    hashes = F.col(side)["hash"]
    return F.transform(side, lambda x, i: F.struct(x["pos"].alias("line"), _key("print", F.lit(side), F.slice(hashes, F.lit(1), i + 1)).alias("path")))


def fingerprints(lines: DataFrame, noise_words: int, sure_words: int) -> DataFrame:
    """Winnowed fingerprints of the documents' lines, with the lines around them.

    ``lines`` has ``row``, ``pos`` and ``hash`` of all lines that hold words, and
    the words ``before`` each of them in its document. A fingerprint is the hash
    of the lines that fill ``noise_words`` words from one line on. Of the ones
    that lie within ``sure_words`` words from a line on, the smallest is kept,
    so two documents that share that many words in whole lines keep the same.
    """
    doc = Window.partitionBy("row").orderBy("before")
    filled = doc.rangeBetween(0, noise_words - 1)
    line = F.struct("hash", "pos")
    hashed = lines.select(
        "*",
        F.when(F.sum("words").over(filled) >= noise_words, F.xxhash64(F.collect_list("hash").over(filled))).alias("print"),
        F.reverse(F.collect_list(line).over(doc.rangeBetween(-sure_words, -1))).alias("up"),
        F.collect_list(line).over(doc.rangeBetween(0, sure_words)).alias("down"),
    )
    near = doc.rangeBetween(0, sure_words - noise_words)
    chosen = F.min(F.when(F.col("print").isNotNull(), F.struct("print", "pos"))).over(near)
    chosen = hashed.select("*", chosen.alias("x")).where("x IS NOT NULL").select("row", "x.*").distinct()
    # The last fingerprint that is sure to be shared may start a line further up, so ``down`` reaches on from the line's end.
    further = F.coalesce(F.lead("down").over(doc), F.slice("down", 1, 0))
    hashed = hashed.withColumn("down", F.concat(F.slice("down", 1, 1), further))
    return hashed.select("row", "pos", "print", "up", "down").join(chosen, ["row", "pos", "print"], "left_semi")


def remove_repeats(docs: DataFrame, noise_words: int = NOISE_WORDS, sure_words: int = SURE_WORDS) -> DataFrame:
    """Delete lines that repeat a passage of an earlier document, or of an earlier place in the same one.

    Documents are in the order of ``doc_id``. A line near a fingerprint
    is deleted if an earlier place has the same fingerprint and the same lines
    from there to this one, so each line may repeat another document. Two lines are equal when their words are,
    whatever the white space. A passage of ``sure_words`` words in whole lines
    is found for certain, one of fewer than ``noise_words`` never.

    Returns ``doc_id``, ``text`` (the lines left; null stays null) and
    ``removed_lines`` (their numbers from 0). Blank lines stay. Rows that repeat an id are documents
    of their own, and so are rows without an id, which come first.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").withColumn("row", F.struct("doc_id", F.monotonically_increasing_id().alias("n")))
    texts = staged(texts, "line-texts")
    split = texts.where("text IS NOT NULL").select("row", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    words = split.select("row", "pos", F.trim(F.regexp_replace("line", r"[\x20\x09-\x0D]+", " ")).alias("line")).where("line != ''")
    lines = words.select("row", "pos", _key("line").alias("hash"), F.size(F.split("line", " ")).cast("long").alias("words"))
    before = F.sum("words").over(Window.partitionBy("row").orderBy("pos")) - F.col("words")
    prints = staged(fingerprints(lines.withColumn("before", before), noise_words, sure_words), "line-fingerprints")

    shared = prints.groupBy("print").agg(F.count("*").alias("n")).where("n > 1")
    shared = with_group_values(prints, staged(shared, "shared-fingerprints"), "print", "n")
    paths = shared.select("row", "pos", F.explode(F.concat(_paths("up"), _paths("down"))).alias("x")).select("row", "pos", "x.*")
    paths = staged(paths, "line-paths")
    first = paths.groupBy("path").agg(F.min(F.struct("row", "pos")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = with_group_values(paths, staged(first, "first-places"), "path", "n").where("struct(row, pos) > first")
    removed = later.groupBy("row").agg(F.sort_array(F.collect_set("line")).alias("removed_lines"))

    found = texts.join(removed.hint("shuffle_hash"), "row", "left")
    gone = F.coalesce("removed_lines", F.array().cast("array<int>"))
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(gone, i))
    return found.select("doc_id", F.when(F.size(gone) > 0, F.array_join(left, "\n")).otherwise(F.col("text")).alias("text"), gone.alias("removed_lines"))
