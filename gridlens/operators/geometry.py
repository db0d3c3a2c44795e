"""Cells selected by geometries: under points, inside polygons, under vertices.

All selections are equi-joins on lattice keys, so they scale with the number
of cells a geometry touches, not with cells x geometries:

* a point is located by its lattice ``(row, col)`` and joined to the cells;
* a polygon part's bounding box is exploded into 1-degree tiles, joined to the
  cells of those tiles (candidates), and each candidate meets only the ring
  edges that cross its lattice row (a second equi-join on ``(geom, part,
  row)``). A centre is inside a ring when an odd number of edges cross the
  ray running east from it; inside a part when inside the first ring and no
  later ring (holes). Ring direction does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions import wkt
from gridlens.functions.bins import label_of_bin
from gridlens.functions.rollups import rollup
from gridlens.operators.filters import unique
from gridlens.operators.zonal import plan_zones
from gridlens.functions.grid import DEFAULT_GRID, GridSpec
from gridlens.session import cut_lineage

TILE = 12  # lattice cells per tile side (one degree on the default grid)


def lattice_cells(cells: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """``cell_id, x, y, row, col`` of every cell (row and column from its centre)."""
    return cells.select("cell_id", "x", "y", grid.row(F.col("y")).alias("row"), grid.col(F.col("x")).alias("col"))


def locate_points(points: DataFrame, cells: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """``(geom_id, cell_id, n_points)`` for rows ``(geom_id, x, y)`` of point coordinates.

    Points repeated inside one cell are counted map-side before the join.
    """
    located = points.select("geom_id", grid.row(F.col("y")).alias("row"), grid.col(F.col("x")).alias("col"))
    counted = located.groupBy("geom_id", "row", "col").agg(F.count(F.lit(1)).cast("int").alias("n_points"))
    return counted.join(lattice_cells(cells, grid).select("row", "col", "cell_id"), ["row", "col"]) \
        .select("geom_id", "cell_id", "n_points")


def point_rows(parsed: DataFrame) -> DataFrame:
    """One row per point of every valid point or multipoint."""
    pts = parsed.where(F.col("valid") & F.col("geom_type").isin(*wkt.POINT_TYPES))
    return pts.select("geom_id", F.explode("points").alias("p")).select("geom_id", "p.x", "p.y")


def polygon_parts(parsed: DataFrame) -> DataFrame:
    """``(geom_id, part, rings)`` for every part of every valid polygon or multipolygon."""
    polys = parsed.where(F.col("valid") & F.col("geom_type").isin(*wkt.POLYGON_TYPES))
    return polys.select("geom_id", F.posexplode("parts").alias("part", "rings"))


def outer_vertices(parts: DataFrame) -> DataFrame:
    """Vertices of each part's first ring as ``(geom_id, x, y)``."""
    return parts.select("geom_id", F.explode(F.col("rings")[0]).alias("p")).select("geom_id", "p.x", "p.y")


def _edge_rows(parts: DataFrame, grid: GridSpec) -> DataFrame:
    """Ring edges exploded to the lattice rows whose cells they can cross."""
    rings = parts.select("geom_id", "part", F.posexplode("rings").alias("ring", "pts"))
    edges = rings.select("geom_id", "part", "ring", F.explode(F.transform(
        F.sequence(F.lit(0), F.size("pts") - 2),
        lambda i: F.struct(F.col("pts")[i]["x"].alias("x1"), F.col("pts")[i]["y"].alias("y1"),
                           F.col("pts")[i + 1]["x"].alias("x2"), F.col("pts")[i + 1]["y"].alias("y2")))).alias("e"))
    edges = edges.select("geom_id", "part", "ring", "e.*").where(F.col("y1") != F.col("y2"))
    lo, hi = F.least("y1", "y2"), F.greatest("y1", "y2")
    first = grid.clamp_row(grid.row(hi))
    last = grid.clamp_row(grid.row(lo))
    return edges.select("*", F.explode(F.sequence(first, last)).alias("row"))


def _candidates(parts: DataFrame, cells: DataFrame, grid: GridSpec) -> DataFrame:
    """Cells whose centre lies in the bounding box of a part's outer ring."""
    outer = F.col("rings")[0]
    box = parts.select(
        "geom_id", "part",
        F.array_min(F.transform(outer, lambda q: q["x"])).alias("bx0"),
        F.array_max(F.transform(outer, lambda q: q["x"])).alias("bx1"),
        F.array_min(F.transform(outer, lambda q: q["y"])).alias("by0"),
        F.array_max(F.transform(outer, lambda q: q["y"])).alias("by1"))
    box = box.where((F.col("bx1") >= grid.west) & (F.col("bx0") <= grid.west + grid.ncols * grid.cellsize)
                    & (F.col("by0") <= grid.north) & (F.col("by1") >= grid.north - grid.nrows * grid.cellsize))
    tr0 = F.floor(grid.clamp_row(grid.row(F.col("by1"))) / TILE).cast("int")
    tr1 = F.floor(grid.clamp_row(grid.row(F.col("by0"))) / TILE).cast("int")
    tc0 = F.floor(grid.clamp_col(grid.col(F.col("bx0"))) / TILE).cast("int")
    tc1 = F.floor(grid.clamp_col(grid.col(F.col("bx1"))) / TILE).cast("int")
    tiles = box.select("*", F.explode(F.sequence(tr0, tr1)).alias("trow")) \
        .select("*", F.explode(F.sequence(tc0, tc1)).alias("tcol"))
    lat = lattice_cells(cells, grid).select(
        "cell_id", "x", "y", "row",
        F.floor(F.col("row") / TILE).cast("int").alias("trow"), F.floor(F.col("col") / TILE).cast("int").alias("tcol"))
    cand = tiles.join(lat, ["trow", "tcol"])
    return cand.where(F.col("x").between(F.col("bx0"), F.col("bx1")) & F.col("y").between(F.col("by0"), F.col("by1"))) \
        .select("geom_id", "part", "cell_id", "x", "y", "row")


def cells_inside_parts(parts: DataFrame, cells: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """``(geom_id, part, cell_id)`` for centres inside a part and outside its holes."""
    cand = _candidates(parts, cells, grid)
    edges = _edge_rows(parts, grid)
    pairs = cand.join(edges, ["geom_id", "part", "row"])
    x, y = F.col("x"), F.col("y")
    crosses = ((F.col("y1") > y) != (F.col("y2") > y)) & (
        x < F.col("x1") + (y - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1")))
    per_ring = pairs.where(crosses).groupBy("geom_id", "part", "cell_id", "ring").agg(F.count(F.lit(1)).alias("n"))
    odd = (F.col("n") % 2) == 1
    per_part = per_ring.groupBy("geom_id", "part", "cell_id").agg(
        F.max(F.when((F.col("ring") == 0) & odd, 1).otherwise(0)).alias("in_outer"),
        F.max(F.when((F.col("ring") > 0) & odd, 1).otherwise(0)).alias("in_hole"))
    return per_part.where((F.col("in_outer") == 1) & (F.col("in_hole") == 0)).select("geom_id", "part", "cell_id")


def cells_inside(parsed: DataFrame, cells: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """``(geom_id, cell_id, n_parts_hit)`` over valid polygons and multipolygons."""
    inside = cells_inside_parts(polygon_parts(parsed), cells, grid)
    return inside.groupBy("geom_id", "cell_id").agg(F.count(F.lit(1)).cast("int").alias("n_parts_hit"))


def geometry_cells(parsed: DataFrame, cells: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """The cell selection of every valid geometry, each cell once, with the rule that chose it.

    Points select the cells under them; polygons the cells whose centre is
    inside, or -- when none is -- the cells under their outer-ring vertices.
    """
    by_point = locate_points(point_rows(parsed), cells, grid).select("geom_id", "cell_id", F.lit("point").alias("rule"))
    parts = polygon_parts(parsed)
    # Stored, as it also tells which polygons hold no centre.
    inside = cut_lineage(cells_inside_parts(parts, cells, grid).select("geom_id", "cell_id").distinct())
    by_inside = inside.withColumn("rule", F.lit("inside"))
    uncovered = parts.join(inside.select("geom_id").distinct(), "geom_id", "left_anti")
    by_vertex = locate_points(outer_vertices(uncovered), cells, grid).select(
        "geom_id", "cell_id", F.lit("vertex").alias("rule"))
    return by_point.unionByName(by_inside).unionByName(by_vertex)


def small_polygon_cells(parsed: DataFrame, cells: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Cells under the outer-ring vertices of polygons that contain no cell centre."""
    parts = polygon_parts(parsed)
    inside = cells_inside_parts(parts, cells, grid).select("geom_id").distinct()
    uncovered = parts.join(inside, "geom_id", "left_anti")
    return locate_points(outer_vertices(uncovered), cells, grid).select("geom_id", "cell_id")


def summarise_selection(cells: DataFrame, catalog, selection: DataFrame, indicators, by=(), bin_labels: bool = False) -> DataFrame:
    """Roll indicators up over each geometry's cells, by country and any zones of a zonal summary.

    Class lists in ``by`` filter the cells; intervals become ``<code>_bin``, with ``<code>_label`` if
    asked for. An empty selection gives no rows; it never means every cell.
    """
    plan = plan_zones(cells, catalog, by)
    for condition in plan.filters:
        cells = cells.where(condition)
    keys = unique(["geom_id", "iso3"] + plan.class_keys)
    codes = [c for c in unique(indicators) if c not in keys]
    keyed = selection.select("geom_id", "cell_id").join(cells, "cell_id")
    out = keyed.groupBy(*keys, *[expr.alias(name) for name, expr, _ in plan.bin_keys]).agg(
        F.count(F.lit(1)).alias("n_cells"), *[rollup(catalog.get(c)) for c in codes])
    binned = []
    for name, _, edges in plan.bin_keys:
        binned += [F.col(name)] + ([label_of_bin(F.col(name), edges).alias(f"{name[:-4]}_label")] if bin_labels else [])
    return out.select(*keys, *binned, "n_cells", *codes)
