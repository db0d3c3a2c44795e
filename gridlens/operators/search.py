"""Catalog search, listings, counts and display records.

The catalog is small and fixed in size, but these are still plain DataFrame
operations so they compose with the rest of a plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators.ordering import number_rows

SEARCH_FIELDS = ("var_code", "var_label", "cat1", "cat2", "cat3")
CATEGORY_FIELDS = ("var_code", "cat1", "cat2", "cat3")
CATALOG_ORDER = ("cat1", "cat2", "cat3", "var_label", "var_code")


def matches_any(terms: Iterable[str], fields: Sequence[str]) -> Column:
    """True when any regular expression matches any field, case-free; NULL fields never match."""
    cond = F.lit(False)
    for term in terms:
        for f in fields:
            cond = cond | F.coalesce(F.col(f).rlike(f"(?iu){term}"), F.lit(False))
    return cond


def period(year: Column | None = None, year_end: Column | None = None) -> Column:
    """``year``, or ``'year - year_end'`` when an end year is given."""
    year = F.col("year") if year is None else year
    year_end = F.col("year_end") if year_end is None else year_end
    return F.when(year_end.isNotNull(), F.concat_ws(" - ", year.cast("string"), year_end.cast("string"))) \
        .otherwise(year.cast("string"))


def search(catalog: DataFrame, terms: Iterable[str], fields: Sequence[str] = SEARCH_FIELDS,
           published_only: bool = True, version: str | None = None, raster_only: bool = False) -> DataFrame:
    """Catalog rows matching any term in any field; optional release and raster filters."""
    terms = list(terms)
    if not terms or any(t == "" for t in terms):
        raise ValueError("a search needs at least one non-empty term")
    out = catalog.where(matches_any(terms, fields))
    if published_only:
        out = out.where(F.col("published"))
    if version is not None:
        out = out.where(F.col("version") == version)
    if raster_only:
        out = out.where(F.col("gen_raster"))
    return out


def with_catalog_position(rows: DataFrame) -> DataFrame:
    """Number rows by category, subcategory, item, label and code (byte order, NULLs first)."""
    return number_rows(rows, list(CATALOG_ORDER))


def search_records(catalog: DataFrame, terms: Iterable[str]) -> DataFrame:
    rows = search(catalog, terms)
    return with_catalog_position(rows).select(
        "position", F.col("var_code").alias("code"), F.col("var_label").alias("label"), "unit", "type",
        period().alias("period"), "cat1", "cat2", "cat3", "version")


def category_listing(catalog: DataFrame, term: str | None = None, published_only: bool = True) -> DataFrame:
    """Category, subcategory, item, code and label; a term matches codes and categories, not labels."""
    rows = catalog.where(F.col("published")) if published_only else catalog
    if term is not None:
        rows = rows.where(matches_any([term], CATEGORY_FIELDS))
    return with_catalog_position(rows).select(
        "position", F.col("cat1").alias("category"), F.col("cat2").alias("subcategory"),
        F.col("cat3").alias("item"), F.col("var_code").alias("code"), F.col("var_label").alias("label"))


def category_counts(catalog: DataFrame) -> DataFrame:
    return catalog.groupBy("cat1", "cat2").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("published"), 1)).alias("n_published"))


def catalog_tree(catalog: DataFrame) -> DataFrame:
    """Published indicators nested as category -> subcategory -> (code, label)."""
    pub = catalog.where(F.col("published"))
    leaves = pub.groupBy("cat1", "cat2").agg(
        F.sort_array(F.collect_list(F.struct(F.col("var_label").alias("label"), F.col("var_code").alias("code"))))
        .alias("_items"))
    leaves = leaves.select("cat1", F.struct(
        "cat2", F.transform("_items", lambda s: F.struct(s["code"].alias("code"), s["label"].alias("label")))
        .alias("indicators")).alias("sub"))
    return leaves.groupBy("cat1").agg(F.sort_array(F.collect_list("sub")).alias("subcategories"))


def nested_records(rows: DataFrame, levels: Sequence[str], leaf: Column, names: Sequence[str]) -> DataFrame:
    """Nest rows by their levels, from the last one up: one row per value of the first level.

    ``names`` are those of the arrays, outermost first. Every array is sorted by its level's name, NULL
    first, and the leaves by their fields.
    """
    nested = rows.groupBy(*levels).agg(F.sort_array(F.collect_list(leaf)).alias(names[-1]))
    for depth in range(len(levels) - 1, 0, -1):
        element = F.struct(levels[depth], names[depth])
        nested = nested.groupBy(*levels[:depth]).agg(F.sort_array(F.collect_list(element)).alias(names[depth - 1]))
    return nested


def indicator_browser(catalog: DataFrame, terms: Iterable[str], stops: DataFrame) -> DataFrame:
    """Mappable indicators found by a search, as categories -> subcategories -> items -> indicators.

    ``stops`` are legend stops (code, position, stop, label, color); each indicator carries its own in
    order, an empty list if it has none.
    """
    found = search(catalog, terms, raster_only=True).select("cat1", "cat2", "cat3", F.col("var_code").alias("code"), F.col("var_label").alias("label"))
    legends = stops.groupBy("code").agg(F.sort_array(F.collect_list(F.struct("position", "stop", "label", "color"))).alias("legend"))
    empty = F.array().cast("array<struct<position:int,stop:double,label:string,color:string>>")
    leaf = F.struct("label", "code", F.coalesce("legend", empty).alias("legend"))
    tree = nested_records(found.join(legends, "code", "left"), ["cat1", "cat2", "cat3"], leaf, ["subcategories", "items", "indicators"])
    # Labels lead while sorting and positions order the stops; the result has neither.
    indicator = lambda i: F.struct(i["code"].alias("code"), i["label"].alias("label"), F.transform(
        i["legend"], lambda s: F.struct(s["stop"].alias("stop"), s["label"].alias("label"), s["color"].alias("color"))).alias("legend"))
    item = lambda i: F.struct(i["cat3"].alias("cat3"), F.transform(i["indicators"], indicator).alias("indicators"))
    return tree.select("cat1", F.transform("subcategories", lambda s: F.struct(
        s["cat2"].alias("cat2"), F.transform(s["items"], item).alias("items"))).alias("subcategories"))


def display_records(catalog: DataFrame, base_url: str, map_url: str, as_of) -> DataFrame:
    """Display fields of published indicators: period, source, description, links, date."""
    raster = F.col("gen_raster")
    return catalog.where(F.col("published")).select(
        F.col("var_code").alias("code"), F.col("var_label").alias("label"), period().alias("period"),
        F.coalesce("sources", "source_mini").alias("source"),
        F.when(F.col("var_desc").isNotNull(), F.concat(F.col("var_title"), F.lit(". "), F.col("var_desc")))
        .otherwise(F.col("var_title")).alias("description"),
        F.when(raster, F.concat(F.lit(base_url), F.lower("var_code"))).alias("url"),
        F.when(raster, F.concat(F.lit(map_url), F.col("mxd_name"), F.lit("/MapServer/WMSServer"))).alias("wms"),
        F.col("owner").alias("contact"), "citation", F.lit(as_of).cast("date").alias("downloaded_on"))


def column_metadata(spark: SparkSession, catalog: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Label, description, unit and categories for each listed output column."""
    seen: dict[str, int] = {}
    for c in columns:
        seen.setdefault(c, len(seen) + 1)
    wanted = spark.createDataFrame([(p, c) for c, p in seen.items()], "position int, code string")
    meta = catalog.select(F.col("var_code").alias("code"), F.col("var_label").alias("label"),
                          F.col("var_desc").alias("description"), "unit", "cat1", "cat2", "cat3")
    # The catalog has a fixed number of rows, so broadcasting it is safe.
    return wanted.join(F.broadcast(meta), "code", "left").select(
        "position", "code", "label", "description", "unit", "cat1", "cat2", "cat3")
