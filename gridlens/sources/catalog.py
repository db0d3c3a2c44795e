"""The indicator catalog.

The catalog has one row per indicator (a fixed, small number of rows). It is
read as a typed DataFrame and, for planning, collected once into a
:class:`Catalog` that turns indicator codes into Spark column expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.sources.tables import read_table


def split_items(text: Column) -> Column:
    """Split a pipe-delimited list, trim each item and drop empty items."""
    items = F.transform(F.split(text, "[|]"), lambda s: F.regexp_replace(s, r"^\s+|\s+$", ""))
    return F.when(text.isNull(), F.lit(None)).otherwise(F.filter(items, lambda s: s != ""))


def parse_breaks(text: Column) -> Column:
    """Pipe-delimited breaks as ``array<double>``; a non-number fails the job."""
    def as_number(item: Column) -> Column:
        value = item.try_cast("double")
        return F.when(value.isNull(), F.raise_error(F.concat(F.lit("catalog break is not a number: "), item))).otherwise(value)

    return F.transform(split_items(text), as_number)


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalog records: every stored column plus split lists.

    ``code`` is ``var_code``; ``rollup_kind`` is ``agg_type`` upper-cased and
    ``rollup_formula`` the stored ``agg_fun``; ``breaks``, ``labels`` and
    ``colors`` are the pipe-delimited lists split and trimmed.
    """
    raw = read_table(spark, data_dir, "indicator_catalog")
    return raw.select(
        F.col("var_code").alias("code"),
        "*",
        F.upper(F.col("agg_type")).alias("rollup_kind"),
        F.col("agg_fun").alias("rollup_formula"),
        parse_breaks(F.col("class_breaks")).alias("breaks"),
        split_items(F.col("class_labels")).alias("labels"),
        split_items(F.col("class_colors")).alias("colors"),
    )


LOAD_CATALOG_COLUMNS = (
    "code", "type", "dec", "rollup_kind", "rollup_formula", "breaks", "labels", "colors",
    "published", "is_product", "gen_raster", "cat1", "cat2", "cat3", "var_label", "unit", "version",
)


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """All catalog rows, unpublished included, with lists split and typed."""
    return read_catalog(spark, data_dir).select(*LOAD_CATALOG_COLUMNS)


@dataclass(frozen=True)
class Indicator:
    code: str
    type: str
    dec: int | None
    kind: str | None
    formula: str | None
    breaks: tuple[float, ...] | None
    labels: tuple[str, ...] | None
    colors: tuple[str, ...] | None
    published: bool
    is_product: bool
    gen_raster: bool
    cat1: str | None = None
    cat2: str | None = None
    cat3: str | None = None
    label: str | None = None
    unit: str | None = None
    version: str | None = None
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def is_class(self) -> bool:
        return (self.type or "").lower() == "class"

    def integer_breaks(self) -> list[float]:
        """Catalog breaks truncated toward zero, repeats dropped, sorted."""
        if not self.breaks:
            return []
        return sorted({float(math.trunc(b)) for b in self.breaks})


class Catalog:
    """Driver-side view of the catalog, keyed by code."""

    def __init__(self, indicators: list[Indicator]):
        self._by_code: dict[str, Indicator] = {}
        lowered: dict[str, str] = {}
        for ind in indicators:
            if ind.code.lower() in lowered and lowered[ind.code.lower()] != ind.code:
                raise ValueError(f"catalog codes differ only by case: {ind.code}, {lowered[ind.code.lower()]}")
            lowered[ind.code.lower()] = ind.code
            self._by_code[ind.code] = ind

    @classmethod
    def from_frame(cls, catalog: DataFrame) -> "Catalog":
        rows = catalog.collect()
        out = []
        for r in rows:
            d = r.asDict()
            out.append(Indicator(
                code=d["code"], type=d["type"], dec=d["dec"], kind=d["rollup_kind"],
                formula=d["rollup_formula"],
                breaks=tuple(d["breaks"]) if d["breaks"] is not None else None,
                labels=tuple(d["labels"]) if d["labels"] is not None else None,
                colors=tuple(d["colors"]) if d["colors"] is not None else None,
                published=bool(d["published"]), is_product=bool(d["is_product"]),
                gen_raster=bool(d["gen_raster"]), cat1=d.get("cat1"), cat2=d.get("cat2"),
                cat3=d.get("cat3"), label=d.get("var_label"), unit=d.get("unit"),
                version=d.get("version"), extra=d,
            ))
        return cls(out)

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Catalog":
        """The catalog at ``data_dir`` as it is now."""
        return cls.from_frame(read_catalog(spark, data_dir))

    def __contains__(self, code: str) -> bool:
        return code in self._by_code

    def __iter__(self):
        return iter(self._by_code.values())

    def get(self, code: str) -> Indicator:
        try:
            return self._by_code[code]
        except KeyError:
            raise KeyError(f"unknown indicator code: {code!r}") from None

    def find(self, code: str) -> Indicator | None:
        return self._by_code.get(code)

    def codes(self) -> list[str]:
        return list(self._by_code)
