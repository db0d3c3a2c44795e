"""Physical plans: pruned scans, pushed filters, no Python in the hot path, no pair explosions."""

import contextlib
import io
import re

import pytest

from gridlens.plans import geometry_jobs, jobs, ranking_jobs, zonal_jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def cell_scan_columns(text: str) -> list[set]:
    """Column names read by each scan of the cell table."""
    out = []
    for block in re.split(r"\n(?=\(\d+\) )", text):
        if block.startswith("(") and "Scan parquet" in block.splitlines()[0] and "grid_cells" in block:
            schema = re.search(r"ReadSchema: struct<(.*)>", block).group(1)
            out.append({f.split(":")[0] for f in re.split(r",(?![^<]*>)", schema)})
    return out


def test_zonal_summary_reads_only_what_it_needs(spark, sf0001):
    text = plan_text(zonal_jobs.zonal_summary(spark, sf0001))
    scans = cell_scan_columns(text)
    assert scans, text
    needed = {"iso3", "adm0_name", "adm1_name", "adm2_name", "maiz_h", "cass_p", "cass_h", "bmi", "pn12_tot",
              "aez8_clas"}
    for cols in scans:
        assert cols <= needed, cols - needed
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(iso3,QDB\)", text) or "In(iso3" in text, text


def test_long_table_is_one_generator_and_a_small_aggregate(spark, sf0001):
    text = plan_text(zonal_jobs.country_indicator_table(spark, sf0001))
    assert "Generate" in text and "stack(" in text
    assert len(re.findall(r"HashAggregate", text)) <= 4


@pytest.mark.parametrize("job", [ranking_jobs.similar_units, ranking_jobs.match_reference, ranking_jobs.standardize])
def test_similarity_reads_kept_units_not_cells(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert cell_scan_columns(text) == [] and "Scan ExistingRDD" in text, text


def test_geometry_selection_has_no_pair_explosion(spark, sf0001):
    text = plan_text(geometry_jobs.geometry_cells(spark, sf0001))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_geometry_ranking_moves_cells_not_crop_rows(spark, sf0001):
    text = plan_text(ranking_jobs.rank_commodities_by_geometry(spark, sf0001))
    moved = re.findall(r"hashpartitioning\(([^)]*)\)", text)
    assert moved and not [keys for keys in moved if "code#" in keys or "measure#" in keys], moved


@pytest.mark.parametrize("name", sorted(set(jobs()) - {"query_router"}))
def test_no_python_udfs(spark, sf0001, name):
    text = plan_text(jobs()[name](spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text, (name, node)
