"""Audited balances and analogues on made-up rows with known answers."""

import math
import random
import statistics

from gridlens.operators import analogues as A
from gridlens.operators.audit import Balance, audit, crop_balances


def test_failing_cells_are_written_while_all_are_counted(spark, tmp_path):
    rows = [(1, 10.0, 4.0, 6.0, 20.0, 2000.0), (2, 10.0, 4.0, 6.1, 20.0, 2001.5), (3, None, 1.0, 1.0, 5.0, 1.0),
            (4, 0.0, 0.0, 0.0, 5.0, None), (5, 0.0, 0.5, 0.0, 0.0, 7.0), (6, 1000.0, 1000.0, 1.0, 1.0, 1.0)]
    cells = spark.createDataFrame(rows, "cell_id long, maiz_h double, maiz_i_h double, maiz_r_h double, maiz_p double, maiz_y double").repartition(3)
    rules = crop_balances(cells.columns)
    assert [(r.subject, r.rule) for r in rules] == [("maiz", "area"), ("maiz", "yield")]
    rules.append(Balance("maiz", "never checked", "maiz_h", "maiz_p", "0D", "false"))
    found = audit(cells, rules, str(tmp_path / "failing"))
    assert sorted((r.rule, r.n_checked, r.n_failed, r.worst and round(r.worst, 9)) for r in found.collect()) == [
        ("area", 5, 2, 0.5), ("never checked", 0, 0, None), ("yield", 3, 1, 1.5)]
    failing = spark.read.parquet(str(tmp_path / "failing")).collect()
    assert sorted((r.cell_id, r.rule, r.left, round(r.right, 9)) for r in failing) == [
        (2, "area", 10.0, 10.1), (2, "yield", 2001.5, 2000.0), (5, "area", 0.0, 0.5)]


def test_tables_without_cells_are_counted_too(spark, tmp_path):
    cells = spark.createDataFrame([], "cell_id long, a double, b double")
    found = audit(cells, [Balance("a", "equals b", "a", "b", "0D")], str(tmp_path / "none"))
    assert [tuple(r) for r in found.collect()] == [("a", "equals b", 0, 0, None)]


def test_analogues_do_not_depend_on_blocks(spark, monkeypatch):
    random.seed(4)
    units = [(random.choice("ABC"), k, random.choice([None, *range(9)]), 5.0, random.choice([None, "x", "y", "z"])) for k in range(60)]
    spread = statistics.stdev(u[2] for u in units if u[2] is not None)
    classes = [u[4] for u in units if u[4] is not None]

    def score(ref, unit):
        total = 0 if None in (ref[2], unit[2]) else abs(ref[2] - unit[2]) / spread
        if None not in (ref[4], unit[4]) and ref[4] != unit[4]:
            total += 1 / statistics.stdev(float(c == ref[4]) for c in classes)
        return round(total, 9)

    expected = []
    for ref in units:
        best = sorted((score(ref, u), u[0], u[1]) for u in units if u[0] != ref[0])[:4]
        expected += [(ref[0], ref[1], k + 1, country, code, s) for k, (s, country, code) in enumerate(best)]
    df = spark.createDataFrame([(a, b, None if c is None else float(c), d, e) for a, b, c, d, e in units], "land string, unit int, v double, flat double, zone string")
    for size in (7, 1000):
        monkeypatch.setattr(A, "UNITS_PER_BLOCK", size)
        got = sorted(map(tuple, A.analogues(df, ["land", "unit"], "land", ["v", "flat"], ["zone"], k=4).collect()))
        assert [g[:5] for g in got] == [e[:5] for e in sorted(expected)]
        assert all(math.isclose(g[5], e[5], abs_tol=2e-9) for g, e in zip(got, sorted(expected)))
