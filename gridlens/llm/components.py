"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridlens.session import cut_lineage


#: Small graphs stay in few partitions, so that their rounds need few shuffles or none.
EDGES_PER_PARTITION = 100_000


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with the smallest end among a and all its neighbours as ``low``."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low")), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest member of each vertex's component: vertex, component.

    ``edges`` has two columns of one orderable type. Vertices without an edge have no row.
    Every round hangs the larger, then the smaller neighbours of each vertex onto its smallest
    one, until each component is a star; rounds grow with the logarithm of a chain's length.
    """
    a, b = edges.columns
    now = cut_lineage(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct())
    count, state = now.count(), None
    while True:
        now = now.coalesce(max(1, count // EDGES_PER_PARTITION))
        both = now.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
        large = _lowest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        # Each vertex itself and its smaller neighbours now point to the smallest of them.
        small = _lowest_neighbour(large)
        now = cut_lineage(
            small.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        )
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        count = state[0]
        if state == before:
            return now.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(
                now.select(F.col("b"), F.col("b")).distinct()
            )
