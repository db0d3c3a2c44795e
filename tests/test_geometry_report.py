"""The interval report against SQL over the cells that each geometry selects."""

import pytest

from gridlens.plans import geometry_jobs
from tests.compare import assert_same, duck

REPORT = """
SELECT geom_id, iso3, elevation_bin, bin_label, count(*) AS n_cells, round_even(coalesce(sum(maiz_h), 0), 0) AS maiz_h,
       round_even(avg(lgp_avg), 0) AS lgp_avg, min(top) AS fs_2012_tx
FROM (
  SELECT *, first(fs_2012_tx) OVER (PARTITION BY geom_id, iso3, elevation_bin ORDER BY fs_2012_tx IS NULL, votes DESC, fs_2012_tx) AS top
  FROM (
    SELECT *, count(*) OVER (PARTITION BY geom_id, iso3, elevation_bin, fs_2012_tx) AS votes
    FROM (
      SELECT s.geom_id, g.iso3, if(isnan(maiz_h), NULL, maiz_h) AS maiz_h, if(isnan(lgp_avg), NULL, lgp_avg) AS lgp_avg, fs_2012_tx,
             CASE WHEN elevation <= 300 THEN NULL WHEN elevation <= 500 THEN 1 WHEN elevation <= 1000 THEN 2 WHEN elevation <= 2000 THEN 3 WHEN elevation <= 4500 THEN 4 END AS elevation_bin,
             ['(300,500]', '(500,1000]', '(1000,2000]', '(2000,4500]'][elevation_bin] AS bin_label
      FROM selection s JOIN grid_cells g USING (cell_id)
      WHERE g.iso3 IN ('QDB', 'QHX', 'QCU', 'QBS', 'QIS', 'QDI') AND aez5_clas IN ('Humid', 'Sub-Humid')
    )
  )
) GROUP BY geom_id, iso3, elevation_bin, bin_label
"""


def test_interval_report(spark, sf001):
    con = duck(sf001)
    selection = geometry_jobs.geometry_cells(spark, sf001).select("geom_id", "cell_id").toPandas()
    con.register("selection", selection)
    report = geometry_jobs.geometry_interval_report(spark, sf001)
    assert report.count() > 0
    assert_same(report, con, REPORT)


def test_unknown_countries_raise(spark, sf001):
    with pytest.raises(ValueError, match="not a country"):
        geometry_jobs.geometry_interval_report(spark, sf001, countries=["QDB", "not a country"])
