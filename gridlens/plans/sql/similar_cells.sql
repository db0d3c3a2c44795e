-- Assigned QDB cells ranked by the sum of |v - v_ref| / sd over stored values (class as a same-as-reference flag).
WITH u AS (
  SELECT cell_id, if(isnan(elevation), NULL, elevation) AS elevation, if(isnan(pre_mean), NULL, pre_mean) AS pre_mean,
         if(isnan(soc_d5), NULL, soc_d5) AS soc_d5, fs_2012_tx
  FROM grid_cells WHERE iso3 = 'QDB' AND adm1_code <> 0
),
r AS (SELECT * FROM u WHERE cell_id = (SELECT min(cell_id) FROM u)),
f AS (
  SELECT u.cell_id, u.elevation AS v1, u.pre_mean AS v2, u.soc_d5 AS v3,
         CASE WHEN u.fs_2012_tx IS NULL OR r.fs_2012_tx IS NULL THEN NULL WHEN u.fs_2012_tx = r.fs_2012_tx THEN 1.0 ELSE 0.0 END AS v4,
         r.elevation AS r1, r.pre_mean AS r2, r.soc_d5 AS r3, CASE WHEN r.fs_2012_tx IS NOT NULL THEN 1.0 END AS r4
  FROM u CROSS JOIN r
),
sd AS (SELECT stddev_samp(v1) AS s1, stddev_samp(v2) AS s2, stddev_samp(v3) AS s3, stddev_samp(v4) AS s4 FROM f),
t AS (
  SELECT cell_id,
         coalesce(abs(v1 - r1) / nullif(s1, 0), 0) + coalesce(abs(v2 - r2) / nullif(s2, 0), 0)
         + coalesce(abs(v3 - r3) / nullif(s3, 0), 0) + coalesce(abs(v4 - r4) / nullif(s4, 0), 0) AS score
  FROM f CROSS JOIN sd
)
SELECT cell_id, score, CAST(row_number() OVER (ORDER BY score, cell_id) AS INTEGER) AS position FROM t
