"""Geometry selections against a brute-force check over every cell and shape."""

import math
import re

import pyarrow.parquet as pq
import pytest

from gridlens.plans import geometry_jobs

NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"


def parse_wkt(text):
    """A small recursive reader: returns (type, nested lists) or None when invalid."""
    t = re.sub(r"\s+", " ", text.upper()).strip()
    m = re.match(r"^([A-Z]+) ?(.*)$", t)
    kind, body = m.group(1), m.group(2)
    if kind not in ("POINT", "MULTIPOINT", "POLYGON", "MULTIPOLYGON"):
        return None
    pos = 0

    def skip():
        nonlocal pos
        while pos < len(body) and body[pos] == " ":
            pos += 1

    def node():
        nonlocal pos
        skip()
        if pos < len(body) and body[pos] == "(":
            pos += 1
            items = [node()]
            skip()
            while pos < len(body) and body[pos] == ",":
                pos += 1
                items.append(node())
                skip()
            if pos >= len(body) or body[pos] != ")":
                raise ValueError
            pos += 1
            return items
        m2 = re.compile(rf"({NUM}) ({NUM})").match(body, pos)
        if not m2:
            raise ValueError
        pos = m2.end()
        return (float(m2.group(1)), float(m2.group(2)))

    try:
        tree = node()
        skip()
        if pos != len(body):
            return None
    except ValueError:
        return None
    depth = {"POINT": 1, "MULTIPOINT": 1, "POLYGON": 2, "MULTIPOLYGON": 3}[kind]

    def is_pt(v):
        return isinstance(v, tuple)

    if kind == "POINT":
        return (kind, tree) if len(tree) == 1 and is_pt(tree[0]) else None
    if kind == "MULTIPOINT":
        pts = [p if is_pt(p) else (p[0] if len(p) == 1 and is_pt(p[0]) else None) for p in tree]
        return None if any(p is None for p in pts) else (kind, pts)
    polys = [tree] if depth == 2 else tree
    for poly in polys:
        if not isinstance(poly, list):
            return None
        for ring in poly:
            if not isinstance(ring, list) or not all(is_pt(p) for p in ring):
                return None
            if len(ring) < 4 or ring[0] != ring[-1]:
                return None
    return (kind, polys)


def inside_ring(x, y, ring):
    c = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            c = not c
    return c


def inside_part(x, y, part):
    return inside_ring(x, y, part[0]) and not any(inside_ring(x, y, h) for h in part[1:])


def lattice(x, y):
    return math.floor((90 - y) * 12), math.floor((x + 180) * 12)


@pytest.fixture(scope="module")
def tables(sf001):
    cells = pq.read_table(f"{sf001}/grid_cells.parquet", columns=["cell_id", "x", "y"]).to_pylist()
    shapes = pq.read_table(f"{sf001}/query_shapes.parquet").to_pylist()
    parsed = {s["geom_id"]: parse_wkt(s["wkt"]) for s in shapes}
    by_rc = {lattice(c["x"], c["y"]): c["cell_id"] for c in cells}
    return cells, parsed, by_rc


def expected_inside(cells, parsed, kinds):
    out = {}
    for gid, g in parsed.items():
        if g and g[0] in kinds:
            for c in cells:
                hits = sum(inside_part(c["x"], c["y"], p) for p in g[1])
                if hits:
                    out[(gid, c["cell_id"])] = hits
    return out


def test_parse_geometries_validity(spark, sf001, tables):
    _, parsed, _ = tables
    got = {r["geom_id"]: (r["valid"], r["geom_type"]) for r in geometry_jobs.parse_geometries(spark, sf001).collect()}
    want = {gid: (g is not None, g[0] if g else None) for gid, g in parsed.items()}
    assert got == want


def test_cells_in_polygon(spark, sf001, tables):
    cells, parsed, _ = tables
    got = {(r["geom_id"], r["cell_id"]) for r in geometry_jobs.cells_in_polygon(spark, sf001).collect()}
    assert got == set(expected_inside(cells, parsed, ("POLYGON",)))


def test_cells_in_multipolygon(spark, sf001, tables):
    cells, parsed, _ = tables
    got = {(r["geom_id"], r["cell_id"]): r["n_parts_hit"]
           for r in geometry_jobs.cells_in_multipolygon(spark, sf001).collect()}
    assert got == expected_inside(cells, parsed, ("MULTIPOLYGON",))


def test_cells_at_points(spark, sf001, tables):
    _, parsed, by_rc = tables
    want = {}
    for gid, g in parsed.items():
        if g and g[0] in ("POINT", "MULTIPOINT"):
            for x, y in g[1]:
                cid = by_rc.get(lattice(x, y))
                if cid is not None:
                    want[(gid, cid)] = want.get((gid, cid), 0) + 1
    got = {(r["geom_id"], r["cell_id"]): r["n_points"] for r in geometry_jobs.cells_at_points(spark, sf001).collect()}
    assert got == want


def test_geometry_cells_rules(spark, sf001, tables):
    cells, parsed, by_rc = tables
    inside = expected_inside(cells, parsed, ("POLYGON", "MULTIPOLYGON"))
    want = {}
    for gid, g in parsed.items():
        if not g:
            continue
        if g[0] in ("POINT", "MULTIPOINT"):
            for x, y in g[1]:
                if lattice(x, y) in by_rc:
                    want[(gid, by_rc[lattice(x, y)])] = "point"
        else:
            hit = {k for k in inside if k[0] == gid}
            if hit:
                want.update({k: "inside" for k in hit})
            else:
                for part in g[1]:
                    for x, y in part[0]:
                        if lattice(x, y) in by_rc:
                            want[(gid, by_rc[lattice(x, y)])] = "vertex"
    rows = geometry_jobs.geometry_cells(spark, sf001).collect()
    got = {(r["geom_id"], r["cell_id"]): r["rule"] for r in rows}
    assert len(rows) == len(got)
    assert got == want


# Roll-ups over a selection, stated in SQL over the selection (checked above) and the cells.
SUMMARY_SQL = """
WITH c AS (
  SELECT s.geom_id, g.iso3, if(isnan(g.maiz_h), NULL, g.maiz_h) AS maiz_h, if(isnan(g.maiz_p), NULL, g.maiz_p) AS maiz_p,
         if(isnan(g.pn12_tot), NULL, g.pn12_tot) AS pn12_tot, g.aez5_clas
  FROM sel s JOIN grid_cells g ON g.cell_id = s.cell_id
),
m AS (
  SELECT geom_id, iso3, count(*) AS n_cells,
         CAST(round_even(CAST(CAST(coalesce((sum(maiz_h - maiz_h % 9.5367431640625E-7) + sum(maiz_h % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS maiz_h,
         CAST(round_even(CAST(CAST(coalesce((sum(maiz_p - maiz_p % 9.5367431640625E-7) + sum(maiz_p % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS maiz_p,
         CAST(round_even(CAST(CAST(coalesce((sum(maiz_p - maiz_p % 9.5367431640625E-7) + sum(maiz_p % 9.5367431640625E-7)), 0) / nullif((sum(maiz_h - maiz_h % 9.5367431640625E-7) + sum(maiz_h % 9.5367431640625E-7)), 0) * 1000 AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS maiz_y,
         CAST(round_even(CAST(CAST(coalesce((sum(pn12_tot - pn12_tot % 9.5367431640625E-7) + sum(pn12_tot % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS pn12_tot
  FROM c GROUP BY geom_id, iso3
),
d AS (
  SELECT geom_id, iso3, aez5_clas FROM (
    SELECT geom_id, iso3, aez5_clas,
           row_number() OVER (PARTITION BY geom_id, iso3 ORDER BY count(*) DESC, aez5_clas) AS rn
    FROM c WHERE aez5_clas IS NOT NULL GROUP BY geom_id, iso3, aez5_clas
  ) WHERE rn = 1
)
SELECT m.*, d.aez5_clas FROM m LEFT JOIN d ON m.geom_id = d.geom_id AND m.iso3 = d.iso3
"""

BY_ZONE_SQL = """
WITH c AS (
  SELECT s.geom_id, g.iso3, g.aez8_clas, if(isnan(g.cass_h), NULL, g.cass_h) AS cass_h,
         if(isnan(g.cass_p), NULL, g.cass_p) AS cass_p, if(isnan(g.elevation), NULL, g.elevation) AS elevation
  FROM sel s JOIN grid_cells g ON g.cell_id = s.cell_id
)
SELECT geom_id, iso3, aez8_clas, count(*) AS n_cells,
       CAST(round_even(CAST(CAST(coalesce((sum(cass_h - cass_h % 9.5367431640625E-7) + sum(cass_h % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS cass_h,
       CAST(round_even(CAST(CAST(coalesce((sum(cass_p - cass_p % 9.5367431640625E-7) + sum(cass_p % 9.5367431640625E-7)), 0) / nullif((sum(cass_h - cass_h % 9.5367431640625E-7) + sum(cass_h % 9.5367431640625E-7)), 0) * 1000 AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS cass_y,
       CAST(round_even(CAST(CAST((sum(elevation - elevation % 9.5367431640625E-7) + sum(elevation % 9.5367431640625E-7)) / count(elevation) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS elevation
FROM c GROUP BY geom_id, iso3, aez8_clas
"""

RANK_SQL = """
WITH u AS (
  SELECT * FROM (SELECT cell_id, iso3, COLUMNS('^[a-z]+_[hp]$') FROM grid_cells)
  UNPIVOT INCLUDE NULLS (v FOR code IN (COLUMNS(* EXCLUDE (cell_id, iso3))))
),
c AS (SELECT s.geom_id, u.iso3, u.code, if(isnan(u.v), NULL, u.v) AS v FROM sel s JOIN u ON u.cell_id = s.cell_id),
t AS (
  SELECT geom_id, iso3, code, CAST(round_even(CAST(CAST(coalesce((sum(v - v % 9.5367431640625E-7) + sum(v % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS value
  FROM c GROUP BY geom_id, iso3, code
),
p AS (SELECT t.geom_id, t.iso3, right(t.code, 1) AS measure, t.code, t.value
      FROM t JOIN indicator_catalog k ON k.var_code = t.code AND k.published)
SELECT geom_id, iso3, measure, code, value,
       CAST(rank() OVER (PARTITION BY geom_id, iso3, measure ORDER BY value DESC) AS INTEGER) AS rank
FROM p
"""


@pytest.fixture(scope="module")
def selection_con(spark, sf001):
    from tests.compare import duck

    con = duck(sf001)
    sel = geometry_jobs.geometry_cells(spark, sf001).toPandas()
    con.register("sel", sel)
    return con


def test_summary_by_geometry(spark, sf001, selection_con):
    from tests.compare import assert_same

    assert_same(geometry_jobs.summary_by_geometry(spark, sf001), selection_con, SUMMARY_SQL)


def test_geometry_by_zone_summary(spark, sf001, selection_con):
    from tests.compare import assert_same

    assert_same(geometry_jobs.geometry_by_zone_summary(spark, sf001), selection_con, BY_ZONE_SQL)


def test_rank_commodities_by_geometry(spark, sf001, selection_con):
    from gridlens.plans import ranking_jobs
    from tests.compare import assert_same

    assert_same(ranking_jobs.rank_commodities_by_geometry(spark, sf001), selection_con, RANK_SQL)


def test_cells_small_polygon(spark, sf001, tables):
    cells, parsed, by_rc = tables
    inside = expected_inside(cells, parsed, ("POLYGON", "MULTIPOLYGON"))
    covered = {gid for gid, _ in inside}
    want = set()
    for gid, g in parsed.items():
        if g and g[0] in ("POLYGON", "MULTIPOLYGON") and gid not in covered:
            for part in g[1]:
                for x, y in part[0]:
                    if lattice(x, y) in by_rc:
                        want.add((gid, by_rc[lattice(x, y)]))
    rows = geometry_jobs.cells_small_polygon(spark, sf001).collect()
    got = {(r["geom_id"], r["cell_id"]) for r in rows}
    assert len(rows) == len(got)
    assert got == want
