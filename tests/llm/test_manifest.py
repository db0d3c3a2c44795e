"""The Merkle manifest against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from gridlens.llm import manifest
from gridlens.llm.manifest import folded, merkle_manifest, row_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def root_of(nodes, arity):
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)]
    return nodes[0]


ROWS = [
    *((k, "en", f"text {k}") for k in range(41)),
    *((k, "fr", "élève" * k) for k in range(7)),
    (3, None, "no language"), (None, None, None), (5, "de", "alone"),
    (9, "en", "same id"), (9, "en", "same id"), (None, "en", ""), (50, "", "x" * 200_000),
]


@pytest.mark.parametrize("arity, block", [(2, 16), (3, 9)])
def test_roots_and_proofs(spark, monkeypatch, arity, block):
    monkeypatch.setattr(manifest, "BLOCK_ROWS", block)
    rows = spark.createDataFrame(ROWS, "id long, lang string, text string").withColumn("root", F.lit("clashing name"))
    rows = rows.withColumn("leaf", row_digest("id", "lang", "text")).repartition(5)
    groups = {}
    for row in ROWS:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: root_of([leaf_of(r) for r in sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))], arity) for g in order}
    root = root_of([subroots[g] for g in order], arity)

    found = merkle_manifest(rows, "lang", "id", arity)
    assert found.columns == ["id", "lang", "text", "leaf", "subroot", "root", "path"]
    found = found.withColumn("again", folded(F.col("leaf"), F.col("path"))).withColumn("changed", folded(row_digest("lang"), F.col("path")))
    got = found.collect()
    assert sorted((r.leaf, r.subroot) for r in got) == sorted((leaf_of(r), subroots[r[1]]) for r in ROWS)
    assert {r.root for r in got} == {r.again for r in got} == {root}
    assert root not in {r.changed for r in got}


def test_one_row_is_its_own_root_and_no_rows_have_none(spark):
    rows = spark.createDataFrame([(1, "en")], "id long, lang string").withColumn("leaf", row_digest("id"))
    assert [(r.root, r.path) for r in merkle_manifest(rows, "lang", "id").collect()] == [(leaf_of([1]), [])]
    assert merkle_manifest(rows.limit(0), "lang", "id").collect() == []
