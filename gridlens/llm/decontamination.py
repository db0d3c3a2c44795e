"""Benchmark passages inside documents, found by a prefix-filtered join of word runs.

An item is searched for by its windows: every ten consecutive words of it, or all of them where it
has fewer. A window is a sequence of three-word runs (shingles), and a document holds it only if it
holds them all, so a single one is a sufficient filter prefix. Shingles are ordered by how often all
documents have them, and each window is looked up by its rarest one. The place of that shingle in
the window gives the only place where the window can start in the document; it must fit between the
document's ends, and all its other shingles are then compared at their exact places.

Texts are read by built-in functions only. Nothing is kept of a document's words but those shingles
that some item has too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window as W, functions as F

from gridlens.llm.broadcasts import sent_if_small
from gridlens.session import cut_lineage

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

#: Characters between words: ASCII other than digits and letters.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """The words of a text in lower case (A to Z only), one space between them; a null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.trim(F.regexp_replace(lowered, GAP, " "))


def word_count(text: Column) -> Column:
    """How many words a text has; a null text has none."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")).cast("long")


def shingles(words: Column, size: int) -> Column:
    """Every run of ``size`` neighbouring words, in order, from text as ``plain_words`` returns it."""
    run = " ".join(["[^ ]++"] * size)
    return F.regexp_extract_all(words, F.lit(f"(?<![^ ])(?=({run}))[^ ]++"), F.lit(1))


def item_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The windows of items (item_id, text): item_id, size in words, and their shingles.

    A window of fewer than three words is one shingle. Items without words have no window.
    """
    words = items.select("item_id", plain_words(F.col("text")).alias("_words"))
    count = F.when(F.col("_words") == "", 0).otherwise(F.size(F.split("_words", " ")))
    words = words.withColumn("_count", count).where("_count > 0")
    runs = F.when(F.col("_count") == 1, shingles(F.col("_words"), 1)).when(F.col("_count") == 2, shingles(F.col("_words"), 2))
    sized = words.withColumn("size", F.least("_count", F.lit(window))).withColumn("_runs", runs.otherwise(shingles(F.col("_words"), SHINGLE_WORDS)))
    starts = F.explode(F.sequence(F.lit(1), F.col("_count") - F.col("size") + 1)).alias("_start")
    length = F.greatest(F.col("size") - SHINGLE_WORDS + 1, F.lit(1))
    return sized.select("item_id", "size", "_runs", starts).select("item_id", "size", F.slice("_runs", F.col("_start"), length).alias("shingles")).distinct()


def find_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Where documents (_doc, text) hold the windows (size, shingles): _doc, start (from 0), size, shingles.

    Documents with equal ``_doc`` must have equal texts; their occurrences may be returned once for each.
    """
    wanted = cut_lineage(windows.select("size", "shingles").distinct())
    tokens = cut_lineage(wanted.select(F.least("size", F.lit(SHINGLE_WORDS)).alias("_length"), F.explode("shingles").alias("shingle")).distinct())
    lengths = [row[0] for row in tokens.select("_length").distinct().collect()]

    # Every place in a document that has a shingle of some item.
    words = docs.select("_doc", plain_words(F.col("text")).alias("_words"))
    found = []
    for length in lengths or [SHINGLE_WORDS]:
        runs = words.select("_doc", shingles(F.col("_words"), length).alias("_runs"))
        runs = runs.select("_doc", (F.size("_runs") + length - 1).alias("_count"), F.posexplode("_runs").alias("_place", "shingle"))
        known = tokens.where(F.col("_length") == length)
        found.append(runs.join(sent_if_small(known, F.col("shingle")), "shingle"))
    places = cut_lineage(reduce(DataFrame.unionByName, found))

    # The rarest shingle of each window; where one never occurs, the window does not either.
    counts = places.groupBy("_length", "shingle").agg(F.count("*").alias("_often"))
    ordered = wanted.select("size", "shingles", F.posexplode("shingles").alias("_offset", "shingle"))
    ordered = ordered.withColumn("_length", F.least("size", F.lit(SHINGLE_WORDS))).join(counts, ["_length", "shingle"], "left")
    rarest = F.min(F.struct(F.coalesce("_often", F.lit(0)).alias("often"), "shingle", "_offset")).alias("_rarest")
    prefixes = ordered.groupBy("size", "shingles").agg(rarest).where("_rarest.often > 0")
    prefixes = cut_lineage(prefixes.select("size", "shingles", F.least("size", F.lit(SHINGLE_WORDS)).alias("_length"), "_rarest.shingle", "_rarest._offset"))

    # What stands around each place, as far as a window reaches.
    reach = (wanted.agg(F.max("size")).first()[0] or 1) - 1
    around = W.partitionBy("_doc", "_length").orderBy("_place").rangeBetween(-reach, reach)
    beside = F.sort_array(F.collect_set(F.struct("_place", "shingle")).over(around))
    starts = places.withColumn("_beside", beside).join(sent_if_small(prefixes, F.array_join("shingles", " ")), ["_length", "shingle"])
    starts = starts.withColumn("start", F.col("_place") - F.col("_offset")).where("start >= 0 AND start + size <= _count")
    same = F.expr(
        "transform(filter(_beside, b -> b._place >= start AND b._place < start + size(shingles)), b -> b.shingle) = shingles"
    )
    return starts.where(same).select("_doc", "start", "size", "shingles")


def benchmark_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """What each document (doc_id, text) holds of the items (item_id, text).

    Returns, for every row of ``docs``: doc_id, n_words, n_hit (words inside any occurrence of a
    window), items (ids of the items with occurring windows, as sorted text) and contaminated.
    Null and empty texts have no words. Rows may repeat or lack a doc_id; each gets its own answer.
    An item without an item_id marks words but is not listed. Items that share an id are one item.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    windows = cut_lineage(item_windows(items))
    found = cut_lineage(find_windows(docs.select(key.alias("_doc"), "text"), windows))

    # Words under several occurrences count once: each adds only what reaches beyond those before it.
    before = W.partitionBy("_doc").orderBy("start", "size").rowsBetween(W.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    fresh = F.greatest(end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))), F.lit(0))
    hits = found.select("_doc", fresh.alias("_fresh")).groupBy("_doc").agg(F.sum("_fresh").alias("n_hit"))
    named = found.join(sent_if_small(windows, F.array_join("shingles", " ")), ["size", "shingles"])
    named = named.groupBy("_doc").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    marked = hits.join(named, "_doc").select(F.col("_doc.doc_id").alias("_id"), F.col("_doc.text").alias("_text"), "n_hit", "items")

    counted = docs.select("doc_id", word_count(F.col("text")).alias("n_words"), F.xxhash64("text").alias("_hash"))
    joined = counted.join(marked, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_text")), "left")
    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return joined.select("doc_id", "n_words", hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"), (hit > 0).alias("contaminated"))


def document_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark's items, and in which."""
    found = benchmark_overlap(*(spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark")))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")
