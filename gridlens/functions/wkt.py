"""Well-known text (WKT) for points, multipoints, polygons and multipolygons.

Parsing is a chain of built-in string and array expressions, so a table of
geometries is parsed by the executors in the same stage that reads it:

1. keywords are upper-cased and runs of white space (newlines included)
   collapsed to one space;
2. the whole text is checked for its type's structure, so only fully
   parseable text is accepted (``EMPTY``, line strings and broken brackets
   are not);
3. the checked body is split into parts, rings and coordinate pairs.

A ring must have at least four coordinate pairs with the last equal to the
first; otherwise the geometry is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_PAIR = rf"{_NUM} {_NUM}"


def _list_of(text: Column, token: str) -> Column:
    """``text`` is ``(t,t,...)``: one or more ``token`` items, comma-separated."""
    return text.rlike(rf"^\([{token},]+\)$") & ~text.rlike(rf"{token}{token}|,,|\(,|,\)")


def body_is_valid(kind: Column, body: Column) -> Column:
    """Whether a WKT body (after the keyword) is well formed for its type.

    Each coordinate pair is replaced by ``P`` and white space removed; lists
    of pairs, rings and polygons are then collapsed level by level. Every
    pattern works on characters or short strings, so long rings never make the
    regular-expression engine recurse deeply.
    """
    pairs = F.regexp_replace(body, _PAIR, "P")
    s = F.regexp_replace(pairs, " ", "")
    clean = ~s.rlike(r"[^P,()]")
    wrapped = F.regexp_replace(s, r"\(P\)", "W")
    rings = F.regexp_replace(s, r"\([P,]+\)", "R")
    polys = F.regexp_replace(rings, r"\([R,]+\)", "Q")
    ok = (F.when(kind == "POINT", s == "(P)")
          .when(kind == "MULTIPOINT", _list_of(s, "P") | _list_of(wrapped, "W"))
          .when(kind == "POLYGON", _list_of(rings, "R") & ~s.rlike(r",,|\(,|,\)|PP"))
          .when(kind == "MULTIPOLYGON", _list_of(polys, "Q") & ~s.rlike(r",,|\(,|,\)|PP|RR"))
          .otherwise(F.lit(False)))
    return clean & ok


POINT_TYPES = ("POINT", "MULTIPOINT")
POLYGON_TYPES = ("POLYGON", "MULTIPOLYGON")


def _xy(pair: Column) -> Column:
    nums = F.split(F.trim(pair), " ")
    return F.struct(F.get(nums, 0).try_cast("double").alias("x"), F.get(nums, 1).try_cast("double").alias("y"))


def _ring(text: Column) -> Column:
    return F.transform(F.split(F.trim(text), " ?, ?"), _xy)


def _rings(poly_text: Column) -> Column:
    """Rings of a polygon body ``((x y, ...), (x y, ...))``."""
    inner = F.regexp_replace(F.trim(poly_text), r"^\( ?\( ?| ?\) ?\)$", "")
    return F.transform(F.split(inner, r" ?\) ?, ?\( ?"), _ring)


def parse(shapes: DataFrame, wkt: str = "wkt") -> DataFrame:
    """Add ``geom_type``, ``valid``, ``points`` and ``parts`` to a geometry table.

    ``points`` is ``array<struct<x,y>>`` for point types; ``parts`` is
    ``array<array<array<struct<x,y>>>>`` (part -> ring -> vertex) for polygon
    types. Both are NULL for invalid rows.
    """
    text = F.trim(F.regexp_replace(F.upper(F.col(wkt)), r"\s+", " "))
    keyword = F.regexp_extract(text, r"^([A-Z]+)", 1)
    body = F.regexp_replace(text, r"^[A-Z]+ ?", "")
    shaped = body_is_valid(keyword, body)
    df = shapes.withColumn("_kw", keyword).withColumn("_body", body).withColumn("_shaped", shaped)

    b = F.col("_body")
    flat = F.split(F.trim(F.regexp_replace(b, r"[(),]", " ")), " +")
    n_pairs = (F.size(flat) / 2).cast("int")
    points = F.transform(F.sequence(F.lit(0), n_pairs - 1),
                         lambda i: F.struct(F.get(flat, 2 * i).try_cast("double").alias("x"),
                                            F.get(flat, 2 * i + 1).try_cast("double").alias("y")))
    polygon = F.array(_rings(b))
    multi_inner = F.regexp_replace(F.trim(b), r"^\( ?\( ?\( ?| ?\) ?\) ?\)$", "")
    multipolygon = F.transform(F.split(multi_inner, r" ?\) ?\) ?, ?\( ?\( ?"),
                               lambda p: F.transform(F.split(F.trim(p), r" ?\) ?, ?\( ?"), _ring))
    kw, ok = F.col("_kw"), F.col("_shaped")
    df = df.withColumn("points", F.when(ok & kw.isin(*POINT_TYPES), points)) \
        .withColumn("parts", F.when(ok & (kw == "POLYGON"), polygon)
                    .when(ok & (kw == "MULTIPOLYGON"), multipolygon))
    rings_closed = F.forall("parts", lambda p: F.forall(
        p, lambda r: (F.size(r) >= 4) & (r[0] == F.element_at(r, -1))))
    coords_ok = F.coalesce(
        F.forall("points", lambda q: q["x"].isNotNull() & q["y"].isNotNull()),
        F.forall("parts", lambda p: F.forall(p, lambda r: F.forall(r, lambda q: q["x"].isNotNull() & q["y"].isNotNull()))))
    valid = ok & F.when(kw.isin(*POLYGON_TYPES), F.coalesce(rings_closed, F.lit(False))).otherwise(True) \
        & F.coalesce(coords_ok, F.lit(False))
    df = df.withColumn("valid", F.coalesce(valid, F.lit(False)))
    df = df.withColumn("geom_type", F.when(F.col("valid"), kw)) \
        .withColumn("points", F.when(F.col("valid"), F.col("points"))) \
        .withColumn("parts", F.when(F.col("valid"), F.col("parts")))
    return df.drop("_kw", "_body", "_shaped")


def all_vertices(points: Column, parts: Column) -> Column:
    return F.coalesce(points, F.flatten(F.flatten(parts)))


def describe(parsed: DataFrame) -> DataFrame:
    """Type, size and extent of each parsed geometry (NULL fields for invalid ones)."""
    verts = all_vertices(F.col("points"), F.col("parts"))
    kind = F.col("geom_type")
    n_parts = F.when(kind == "POINT", 1).when(kind == "MULTIPOINT", F.size("points")) \
        .when(kind == "POLYGON", 1).when(kind == "MULTIPOLYGON", F.size("parts"))
    n_rings = F.when(kind.isin(*POINT_TYPES), 0).when(
        kind.isin(*POLYGON_TYPES), F.aggregate("parts", F.lit(0), lambda acc, p: acc + F.size(p)))
    return parsed.select(
        "geom_id", "valid", "geom_type", n_parts.cast("int").alias("n_parts"),
        n_rings.cast("int").alias("n_rings"), F.size(verts).cast("int").alias("n_vertices"),
        F.array_min(F.transform(verts, lambda q: q["x"])).alias("xmin"),
        F.array_min(F.transform(verts, lambda q: q["y"])).alias("ymin"),
        F.array_max(F.transform(verts, lambda q: q["x"])).alias("xmax"),
        F.array_max(F.transform(verts, lambda q: q["y"])).alias("ymax"),
    ).withColumn("n_vertices", F.when(F.col("valid"), F.col("n_vertices")))
