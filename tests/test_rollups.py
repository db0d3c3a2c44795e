"""Roll-up rules on small tables built here, checked against plain Python.

The tables are made up for the tests: a handful of cells in two zones, with
missing values, NaN, zero areas, tied classes and a zone whose values are all
missing.
"""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from gridlens.functions.rollups import rollup_terms
from gridlens.operators.legend import ramp_step
from gridlens.operators.tables import long_rollup_table
from gridlens.operators.zonal import summarise
from gridlens.sources.catalog import Catalog, Indicator
from gridlens.sources.tables import nan_to_null

NAN = float("nan")

SCHEMA = StructType([
    StructField("cell_id", LongType()), StructField("adm1_name", StringType()), StructField("adm1_code", IntegerType()),
    StructField("crop_h", DoubleType()), StructField("crop_p", DoubleType()), StructField("pop", DoubleType()),
    StructField("health", DoubleType()), StructField("temp", DoubleType()), StructField("klass", StringType()),
])

ROWS = [
    (1, "a", 1, 2.0, 10.0, 100.0, 20.0, 1.5, "B"),
    (2, "a", 1, 0.0, None, 50.0, None, NAN, "a"),
    (3, "a", 1, None, 4.0, None, 30.0, 2.5, "B"),
    (4, "a", 1, 3.0, 6.0, 150.0, 25.0, 3.0, "a"),
    (5, "b", 2, None, None, None, None, None, None),
    (6, "b", 2, NAN, NAN, NAN, NAN, None, None),
    (7, None, 3, 0.0, 0.0, 10.0, 15.0, 4.0, "C"),
    (7, None, 3, 0.0, 0.0, 10.0, 15.0, 4.0, "C"),
]


def indicator(code, type_="continuous", kind="SUM", formula=None, dec=2):
    return Indicator(code=code, type=type_, dec=dec, kind=kind, formula=formula, breaks=None, labels=None,
                     colors=None, published=True, is_product=False, gen_raster=False)


CATALOG = Catalog([
    indicator("crop_h", formula="SUM(crop_h)"),
    indicator("crop_p", formula="SUM(crop_p)"),
    indicator("crop_y", kind="WGHTD", formula="SUM(crop_p)/SUM(crop_h)*1000", dec=0),
    indicator("pop", formula="SUM(pop)", dec=0),
    indicator("health", kind="WGHTD", formula="SUM(health*pop)/SUM(pop)", dec=1),
    indicator("temp", kind="AVG", formula="AVG(temp)", dec=1),
    indicator("broken", kind="WGHTD", formula=None),
    indicator("klass", type_="class", kind="DOMINANT"),
])


@pytest.fixture(scope="module")
def cells(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    return nan_to_null(df.withColumn("crop_y", F.lit(None).cast("double")).withColumn("broken", F.lit(1.0)))


def present(v):
    return v is not None and not (isinstance(v, float) and math.isnan(v))


def by_zone(zone):
    return [r for r in ROWS if r[1] == zone]


def total(rows, i):
    return sum(r[i] for r in rows if present(r[i]))


def expected(zone):
    rows = by_zone(zone)
    h, p = total(rows, 3), total(rows, 4)
    wp = [(r[6], r[5]) for r in rows if present(r[6]) and present(r[5])]
    temps = [r[7] for r in rows if present(r[7])]
    counts = {}
    for r in rows:
        if present(r[8]):
            counts[r[8]] = counts.get(r[8], 0) + 1
    klass = sorted(counts, key=lambda c: (-counts[c], c))[0] if counts else None
    return {
        "crop_h": round(h, 2), "crop_p": round(p, 2), "pop": round(total(rows, 5)),
        "crop_y": round(p / h * 1000) if h else None,
        "health": round(sum(v * w for v, w in wp) / sum(w for _, w in wp), 1) if wp and sum(w for _, w in wp) else None,
        "temp": round(sum(temps) / len(temps), 1) if temps else None,
        "klass": klass,
    }


def test_summarise_follows_each_rule(cells):
    codes = ["crop_h", "crop_p", "crop_y", "pop", "health", "temp", "klass"]
    got = {r["adm1_name"]: r.asDict() for r in summarise(cells, CATALOG, codes, by=["adm1_name"]).collect()}
    assert set(got) == {"a", "b", None}
    for zone in ("a", "b", None):
        want = expected(zone)
        for code in codes:
            assert got[zone][code] == want[code], (zone, code, got[zone][code], want[code])


def test_all_missing_zone(cells):
    row = summarise(cells, CATALOG, ["crop_h", "crop_y", "temp", "klass"], by=["adm1_name"]).where("adm1_name = 'b'").first()
    assert row["crop_h"] == 0.0
    assert row["crop_y"] is None and row["temp"] is None and row["klass"] is None


def test_dominant_tie_goes_to_byte_order(cells):
    # Zone a has two "B" and two "a": upper case sorts first.
    row = summarise(cells, CATALOG, ["klass"], by=["adm1_name"]).where("adm1_name = 'a'").first()
    assert row["klass"] == "B"


def test_long_table_equals_wide_summary(cells):
    codes = ["crop_h", "crop_p", "crop_y", "pop", "health", "temp"]
    wide = {r["adm1_code"]: r.asDict() for r in summarise(cells, CATALOG, codes, by=["adm1_code"]).collect()}
    long = long_rollup_table(cells, CATALOG, ["adm1_code"], codes=codes).collect()
    assert len(long) == len(wide) * len(codes)
    for r in long:
        assert r["value"] == wide[r["adm1_code"]][r["code"]], (r, wide[r["adm1_code"]])


def test_long_table_unreadable_rule_gives_null(cells):
    rows = long_rollup_table(cells, CATALOG, ["adm1_code"], codes=["broken", "pop"]).collect()
    assert {r["value"] for r in rows if r["code"] == "broken"} == {None}
    assert len(rows) == 6


def test_rollup_terms():
    assert rollup_terms(CATALOG.get("crop_y")).finish == "ratio"
    assert rollup_terms(CATALOG.get("crop_y")).scale == 1000.0
    assert rollup_terms(CATALOG.get("health")).finish == "mean"
    assert rollup_terms(CATALOG.get("broken")).finish == "none"
    assert rollup_terms(CATALOG.get("klass")) is None


def test_sum_does_not_depend_on_partitioning(spark):
    values = [0.1 * k + 1e-7 * (k % 7) for k in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    cat = Catalog([indicator("v", kind="AVG", formula="AVG(v)", dec=5)])
    results = {summarise(df.repartition(n), cat, ["v"]).first()["v"] for n in (1, 3, 8, 17)}
    assert len(results) == 1


def test_ramp_step_keeps_missing_values(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "v double")
    got = [r[0] for r in df.select(ramp_step(F.col("v"), 0.0, 10.0)).collect()]
    assert got == [1, 51, 100, None]
    flat = [r[0] for r in df.select(ramp_step(F.col("v"), 3.0, 3.0)).collect()]
    assert flat == [1, 1, 1, None]
