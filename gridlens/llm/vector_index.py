"""Nearest neighbours from an inverted multi-index.

Each half of a vector is quantised by itself, so that two short lists of centroids name the
square of their number of cells. A query visits cells in the order of the summed distances of
its halves to the pair of centroids, taken from a heap, until they hold enough vectors; these
are ranked by their exact distance. Vectors lie in groups by the cell's first centroid, large
groups in blocks, and each block answers all queries that reach it at once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window as W, functions as F

from gridlens.session import cut_lineage

SAMPLE = 20_000
ROWS_PER_BLOCK = 10_000


@dataclass
class Codebook:
    halves: tuple[np.ndarray, np.ndarray]  # centroids of the first and second half

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of each vector's halves to the centroids."""
        cut = self.halves[0].shape[1]
        return tuple(_squared(part, c) for part, c in zip((vectors[:, :cut], vectors[:, cut:]), self.halves, strict=True))


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)


def _centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means from evenly spaced points; a centroid that loses all its points stays where it is."""
    centres = points[np.linspace(0, len(points) - 1, count).astype(int)].copy()
    for _ in range(rounds):
        near = _squared(points, centres).argmin(1)
        sizes = np.bincount(near, minlength=count)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def usable_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Rows (key, vector) with a key whose vector is not null or zero, has only finite numbers and
    the most frequent length."""
    finite = "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    rows = table.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    rows = rows.where(f"key IS NOT NULL AND vector IS NOT NULL AND {finite} AND exists(vector, x -> x != 0)")
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (lengths.n if lengths else 0))


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def cells_in_order(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: int) -> list[tuple[int, int]]:
    """Pairs of centroids by rising summed distance until their cells hold ``enough`` vectors."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, found, held = [(first[rows[0]] + second[columns[0]], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        a, b = int(rows[i]), int(columns[j])
        if sizes[a, b]:
            found.append((a, b))
            held += int(sizes[a, b])
        # Each pair is reached from one side only: down the first column, along every row.
        if j + 1 < len(columns):
            heapq.heappush(heap, (first[a] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (first[rows[i + 1]] + second[b], i + 1, 0))
    return found


def nearest(table: DataFrame, queries: str, count: int = 10, share: float = 0.4, least: int = 6_000) -> DataFrame:
    """The nearest vectors of every query: query_id, rank, vec_id, score (Euclidean distance).

    ``table`` has vec_id and embedding; ``queries`` is a condition on ``key`` (the vec_id) that
    picks the query rows. A query does not find its own key. Ties go to the smaller vec_id, repeated
    rows count once, and a key with several vectors is as near as its nearest. Centroids are fitted on at most 20,000 vectors; all are indexed, and
    each query ranks ``share`` of them, at least ``least`` (all, if there are fewer). Vectors without
    any clusters need the default share for a recall above 0.95; clustered ones far less.
    """
    rows = cut_lineage(usable_vectors(table).distinct())
    sample = rows.orderBy(F.xxhash64("key"), "key").limit(SAMPLE).select("vector").toArrow()["vector"]
    total = rows.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return table.sparkSession.createDataFrame([], schema)
    points = _matrix(sample)
    enough = max(least, int(share * total))
    each = int(min(max(sqrt(total / 3), 4), 128, len(points)))
    half = (points.shape[1] + 1) // 2
    book = Codebook((_centroids(points[:, :half], each), _centroids(points[:, half:], each)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = book.distances(_matrix(batch.column("vector")))
            cells = [pa.array(x.argmin(1).astype(np.int32)) for x in (first, second)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *cells], ["key", "vector", "first", "second"])

    kind = rows.schema["vector"].dataType.simpleString()
    indexed = cut_lineage(rows.mapInArrow(assign, f"key long, vector {kind}, first int, second int"))
    sizes = np.zeros((each, each), np.int64)
    for row in indexed.groupBy("first", "second").count().collect():
        sizes[row["first"], row["second"]] = row["count"]
    blocks = np.maximum(-(-sizes.sum(1) // ROWS_PER_BLOCK), 1)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, out = _matrix(batch.column("vector")), []
            for k, (first, second) in enumerate(zip(*book.distances(vectors), strict=True)):
                reached: dict[int, list[int]] = {}
                for a, b in cells_in_order(first, second, sizes, enough + 1):
                    reached.setdefault(a, []).append(b)
                out += [(k, a, block, b) for a, b in reached.items() for block in range(blocks[a])]
            at, first, block, second = zip(*out, strict=True) if out else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(first, pa.int32()), pa.array(block, pa.int32()), pa.array(second, pa.list_(pa.int32())),
                 *(batch.column(c).take(pa.array(at, pa.int64())) for c in ("key", "vector"))],
                ["first", "block", "cells", "query_id", "query"],
            )

    def rank(entries: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(entries) and len(asked):
            entries = entries.sort_by("key")
            keys, vectors, cells = entries["key"].to_numpy(), _matrix(entries["vector"]), entries["second"].to_numpy()
            for query, mine, reached in zip(asked["query_id"].to_pylist(), _matrix(asked["query"]), asked["cells"].to_pylist(), strict=True):
                open_cells = np.zeros(each, bool)
                open_cells[reached] = True
                at = np.flatnonzero(open_cells[cells] & (keys != query))
                if not len(at):
                    continue
                score = np.sqrt(((vectors[at] - mine) ** 2).sum(1))
                # One entry for each key, before any is left out.
                first = np.flatnonzero(np.append(True, np.diff(keys[at]) != 0))
                near, score = keys[at[first]], np.minimum.reduceat(score, first)
                if len(near) > count:
                    close = score <= np.partition(score, count - 1)[count - 1]
                    near, score = near[close], score[close]
                order = np.lexsort((near, score))[:count]
                found += zip([query] * len(order), near[order].tolist(), score[order].tolist(), strict=True)
        query, key, score = zip(*found, strict=True) if found else ([], [], [])
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(key, pa.int64()), "score": pa.array(score, pa.float64())})

    block_of = F.pmod(F.xxhash64("key"), F.element_at(F.array(*map(F.lit, blocks.tolist())), F.col("first") + 1)).cast("int")
    probes = indexed.where(queries).select("key", "vector").mapInArrow(
        probe, f"first int, block int, cells array<int>, query_id long, query {kind}"
    )
    found = (
        indexed.withColumn("block", block_of).groupBy("first", "block")
        .cogroup(probes.groupBy("first", "block"))
        .applyInArrow(rank, "query_id long, vec_id long, score double")
    )
    by_score = W.partitionBy("query_id").orderBy("score", "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "key % 100 = 0")
