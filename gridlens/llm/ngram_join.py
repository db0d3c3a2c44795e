"""Documents whose sets of word n-grams overlap: an exact Jaccard self-join.

Two sets of at least 75 % likeness share three quarters of either one, so they share some
of the smallest hashes of both. The join uses this twice. First, a pass over all texts posts
the smallest three eighths of each set's hashes and drops sets that share too few of them with
any other set; a second pass does so with all hashes of the rest. Texts without a near copy end
here. Then the remaining sets are searched by lists of sets with one rare hash in common: a few
leaders of every list are compared with the others in it, sets found alike count as one from
then on, and leaders leave the list, until no list holds sets of two components. Lists of
thousands of near copies thus close early, and no link between components is missed.

With the hashes of all sets in one order, the first one that two sets alike share has a low
rank in both: what comes before it in either set is missing in the other. Only pairs with such
ranks are compared, and only sets with a rank low enough for a partner of their size lead. So
thousands of copies that each differ too much from the others need few comparisons.

A comparison is a T-occurrence query: find the sets that contain at least T of the leader's
hashes (DivideSkip). Short inverted lists are merged by a heap and counted, the few longest
are only probed by binary search for the sets still in reach.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import groupby
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window as W, functions as F

from gridlens.llm.broadcasts import sent_if_small
from gridlens.llm.components import connected_components
from gridlens.llm.shuffles import drop_old_shuffles
from gridlens.llm.texts import LOWER, add_columns, free_memory, mix, runs, slices, windows, word_hashes
from gridlens.session import cut_lineage

WORDS = 5
#: Postings gathered in a task before they are grouped by part and sent on.
FLUSH = 2_000_000
SHINGLES_PER_PART = 10_000_000


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of five words, or of all its words if fewer."""
    data = LOWER[data]
    starts, ends, words = runs(data, bounds)
    hashes = word_hashes(data, starts, ends)
    whole = windows(hashes, WORDS)
    for a, b in zip(words[:-1], words[1:], strict=True):
        yield np.unique(whole[a : b - WORDS + 1] if b - a >= WORDS else windows(hashes[a:b], b - a)[: b - a])


def set_key(shingles: np.ndarray) -> int | None:
    """A 64-bit key that equal sets share; null for an empty set."""
    if not len(shingles):
        return None
    return int(mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def least_overlap(size: int) -> int:
    """How much of a set of this size any set at 75 % likeness must share."""
    return -(-3 * size // 4)


def _slack(size: int) -> int:
    return max(1, size // 8)


def _low_hashes(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Of each text its set's key and the smallest hashes that a set alike must share some of."""
    for _, data, bounds in slices(batch, "text"):
        for found in shingle_sets(data, bounds):
            if len(found):
                yield set_key(found), found[: len(found) - least_overlap(len(found)) + _slack(len(found))]


def _all_hashes(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """The set of each row with its key."""
    for key, shingles in zip(batch.column("key").to_pylist(), batch.column("shingles"), strict=True):
        yield key, _set(shingles)


def _set(shingles: pa.ListScalar) -> np.ndarray:
    return shingles.values.to_numpy().view(np.uint64)


def _shared_postings(rows: DataFrame, postings: Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]], parts: int) -> DataFrame:
    """For each set, how many of the hashes it posts others post too (or more): key, shared."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, keys, size = [], [], 0

        def flush():
            by_hash, owner = np.concatenate(hashes), np.concatenate(keys)
            order = np.lexsort((owner, by_hash))
            by_hash, owner = by_hash[order], owner[order]
            new = np.append(True, (by_hash[1:] != by_hash[:-1]) | (owner[1:] != owner[:-1]))
            by_hash, owner = by_hash[new], owner[new]
            first = np.flatnonzero(np.append(True, by_hash[1:] != by_hash[:-1]))
            times = np.diff(np.append(first, len(by_hash)))
            # A hash that several sets have here counts at once; one posting without owner tells the others.
            sure, counts = np.unique(owner[np.repeat(times > 1, times)], return_counts=True)
            by_hash, owner = by_hash[first], np.where(times > 1, 0, owner[first])
            part = (by_hash % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            by_hash, owner, part = by_hash[order], owner[order], part[order]
            cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            ends = np.append(cuts[1:], len(part))
            take = int(by_hash[0] % np.uint64(len(cuts)))
            # Half a hash and its part tell hashes apart well enough: a mix-up only keeps a set for longer.
            short = (by_hash >> np.uint64(32)).astype(np.uint32)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(part[cuts]),
                    pa.array([short[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)]),
                    pa.array([owner[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)]),
                    pa.array([sure.tobytes() if k == take else b"" for k in range(len(cuts))]),
                    pa.array([counts.tobytes() if k == take else b"" for k in range(len(cuts))]),
                ],
                ["part", "hashes", "keys", "sure", "counts"],
            )

        for batch in batches:
            for key, posted in postings(batch):
                hashes.append(posted)
                keys.append(np.full(len(posted), key))
                size += len(posted)
                if size >= FLUSH:
                    yield flush()
                    hashes, keys, size = [], [], 0
        if size:
            yield flush()
        del hashes, keys
        free_memory()

    def count(part: pa.Table) -> pa.Table:
        gather = lambda name, kind: np.frombuffer(b"".join(part.column(name).to_pylist()), kind)
        by_hash, owner = gather("hashes", np.uint32), gather("keys", np.int64)
        order = np.lexsort((owner, by_hash))
        by_hash, owner = by_hash[order], owner[order]
        new = np.append(True, (by_hash[1:] != by_hash[:-1]) | (owner[1:] != owner[:-1]))
        by_hash, owner = by_hash[new], owner[new]
        times = np.diff(np.append(np.flatnonzero(np.append(True, by_hash[1:] != by_hash[:-1])), len(by_hash)))
        found, counts = np.unique(owner[np.repeat(times > 1, times) & (owner != 0)], return_counts=True)
        found, counts = np.concatenate([found, gather("sure", np.int64)]), np.concatenate([counts, gather("counts", np.int64)])
        part = found.view(np.uint64) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(1, parts))
        packed = lambda x: [y.tobytes() for y in np.split(x[order], cuts)]
        return pa.table({"part": np.arange(parts), "keys": packed(found), "counts": packed(counts)})

    def add(part: pa.Table) -> pa.Table:
        keys, counts = (np.frombuffer(b"".join(part.column(c).to_pylist()), np.int64) for c in ("keys", "counts"))
        found, place = np.unique(keys, return_inverse=True)
        return pa.table({"key": found, "shared": np.bincount(place, counts, len(found)).astype(np.int64)})

    posted = rows.mapInArrow(post, "part long, hashes binary, keys binary, sure binary, counts binary")
    counted = posted.groupBy("part").applyInArrow(count, "part long, keys binary, counts binary")
    return counted.groupBy("part").applyInArrow(add, "key long, shared long")


def posting_parts(described: DataFrame) -> int:
    """Into how many parts the postings of sets with ``n_shingles`` go, as a task loads a part whole."""
    return max(12, -(-(described.agg(F.sum("n_shingles")).first()[0] or 0) // SHINGLES_PER_PART))


def t_occurrence(query: np.ndarray, sets: list[np.ndarray], least: list[int]) -> list[int]:
    """Positions of the sets that contain at least ``least`` of the query's elements (DivideSkip).

    ``query`` and the sets are sorted and free of repetitions; each set has its own threshold.
    """
    owner = np.repeat(np.arange(len(sets)), [*map(len, sets)])
    elements = np.concatenate(sets)
    at = np.minimum(np.searchsorted(query, elements), len(query) - 1)
    hit = query[at] == elements
    at, owner = at[hit], owner[hit]
    order = np.argsort(at, kind="stable")
    owner, ends = owner[order].tolist(), np.cumsum(np.bincount(at, minlength=len(query))).tolist()
    lists = sorted((owner[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True) if b > a), key=len, reverse=True)
    if not lists:
        return []
    # Long lists merge dearly and are probed cheaply; at most T - 1 of them may be set aside.
    floor = min(least)
    aside = min(int(floor / (0.01 * log2(len(lists[0])) + 1)), floor - 1, len(lists))
    long, short = lists[:aside], lists[aside:]
    found = []
    for one, run in groupby(heapq.merge(*short)):
        count = sum(1 for _ in run)
        left = len(long)
        for probed in long:
            if count >= least[one] or count + left < least[one]:
                break
            place = bisect_left(probed, one)
            count += place < len(probed) and probed[place] == one
            left -= 1
        if count >= least[one]:
            found.append(one)
    return found


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (leader, key) whose sets are at least 75 % alike."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaders, keys = (batch.column(c).to_numpy() for c in ("leader", "key"))
            mine, theirs = batch.column("leader_shingles"), batch.column("shingles")
            order = np.argsort(leaders, kind="stable")
            linked = []
            for group in np.split(order, np.flatnonzero(np.diff(leaders[order])) + 1):
                if len(group):
                    query = _set(mine[int(group[0])])
                    others = [_set(theirs[int(k)]) for k in group]
                    least = [-(-3 * (len(query) + len(x)) // 7) for x in others]
                    linked += group[t_occurrence(query, others, least)].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(leaders[linked]), pa.array(keys[linked])], ["leader", "key"])

    leaders = sets.select(F.col("key").alias("leader"), F.col("shingles").alias("leader_shingles"))
    rows = pairs.join(sets.select("key", "shingles"), "key").join(leaders, "leader")
    return rows.mapInArrow(search, "leader long, key long")


def _stored(rows: DataFrame) -> DataFrame:
    """Store a step's result and drop the shuffles that led to it."""
    rows = cut_lineage(rows)
    drop_old_shuffles(rows.sparkSession)
    return rows


def _rare_lists(sets: DataFrame) -> DataFrame:
    """Each set's rarest hashes, one more than it may lack of a set alike: hash, key, size, rank.

    Two sets alike share at least one of them. Passages that many documents have come last.
    """
    posted = sets.select("key", "size", F.explode("shingles").alias("hash"))
    often = posted.groupBy("hash").agg(F.count("*").alias("_often")).where("_often > 1")
    rank = F.row_number().over(W.partitionBy("key").orderBy("_often", "hash"))
    # Hashes of one set only come first of all, and are in no list.
    alone = F.col("size") - F.count("*").over(W.partitionBy("key"))
    rare = posted.join(often, "hash").withColumn("rank", rank + alone)
    return rare.where(F.col("rank") <= F.col("size") - F.ceil(F.col("size") * 3 / 4) + 1).select("hash", "key", "size", "rank")


def _search(sets: DataFrame) -> DataFrame:
    """Components of the sets (key, size, shingles) under links: vertex, component."""
    spark = sets.sparkSession
    lists = _stored(_rare_lists(sets))
    # The smaller set of a pair shares at least six sevenths of its hashes.
    leads = F.expr("size - rank + 1 >= (6 * size + 6) div 7")
    components = spark.createDataFrame([], "vertex long, component long")
    leaders_per_list = 4
    while True:
        named = lists.join(components.withColumnRenamed("vertex", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
        # Lists whose sets all belong to one component are done, and so are those that no set can lead.
        open_lists = (
            named.groupBy("hash")
            .agg(F.min("component").alias("_low"), F.max("component").alias("_high"), F.bool_or(leads).alias("_led"))
            .where("_low < _high AND _led")
            .select("hash")
        )
        named = _stored(named.join(open_lists, "hash"))
        if named.isEmpty():
            return components
        leaders = (
            named.where(leads)
            .groupBy("hash", F.pmod("key", F.lit(leaders_per_list)).alias("_n"))
            .agg(F.min(F.struct("key", "size", "rank", "component")).alias("l"))
            .selectExpr("hash", "l.key leader", "l.size _size", "l.rank _rank", "l.component _component")
        )
        pairs = (
            named.join(leaders, "hash")
            .where("component != _component")
            # From its first shared hash on, each of the two must have room for all that they must share.
            .where("least(size - rank, _size - _rank) + 1 >= (3 * (size + _size) + 6) div 7")
            .select("leader", "key")
            .distinct()
        )
        found = _stored(_linked(pairs, sets))
        if not found.isEmpty():
            components = connected_components(found.union(components))
        lists = named.select("hash", "key", "size", "rank").join(leaders.select("hash", F.col("leader").alias("key")), ["hash", "key"], "left_anti")
        leaders_per_list *= 16


def join_by_ngrams(docs: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) by links between them: doc_id, n_shingles, component_id.

    Two documents link when their sets of lower-cased five-word runs have a Jaccard likeness of
    at least 0.75; a text of fewer words is one run. ``component_id`` is the smallest doc_id
    reachable by links. Null and blank texts have no runs, link with nothing and keep their own
    doc_id. Texts without a doc_id link others all the same. Repeated rows are repeated in the result. Hashes have 64 bits and count as the words.
    """

    def describe(data, bounds):
        found = [*shingle_sets(data, bounds)]
        return [[*map(len, found)], [*map(set_key, found)]]

    def expand(data, bounds):
        found = [*shingle_sets(data, bounds)]
        return [[*map(set_key, found)], [*map(len, found)], [x.view(np.int64) for x in found]]

    # A row stands for all whose sets are equal. It is found again by its hash, as it may have no doc_id.
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    described = cut_lineage(add_columns(docs, "text", "n_shingles long, key long", describe))
    parts = posting_parts(described)
    first = described.where("key IS NOT NULL").groupBy("key").agg(F.min("row").alias("row"), F.max("n_shingles").alias("size"))
    need = F.greatest(F.lit(1), F.floor(F.ceil(F.col("size") * 3 / 4) / 8))
    near = _stored(first.join(_shared_postings(docs.select("text"), _low_hashes, parts), "key").where(F.col("shared") >= need).select("row"))
    texts = docs.join(sent_if_small(near, F.lit("")), "row", "left_semi").select("text")
    sets = _stored(add_columns(texts, "text", "key long, size long, shingles array<bigint>", expand))
    shared = _shared_postings(sets.select("key", "shingles"), _all_hashes, parts)
    sets = _stored(sets.join(shared, "key").where("4 * shared >= 3 * size").drop("shared").dropDuplicates(["key"]))

    components = _search(sets).withColumnRenamed("vertex", "key")
    named = described.join(components, "key", "left").withColumn("component", F.coalesce("component", "key"))
    lowest = named.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("lowest"))
    return named.join(lowest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id")
    )


def document_groups(spark, sf_dir: str) -> DataFrame:
    """Group all documents whose word n-grams overlap by three quarters or more."""
    return join_by_ngrams(spark.read.parquet(f"{sf_dir}/documents.parquet"))
