-- QDB provinces ranked by the sum of |v - v_ref| / sd over indicators (class as a same-as-reference flag).
WITH c AS (
  SELECT adm1_code, if(isnan(pre_mean), NULL, pre_mean) AS pre_mean, if(isnan(pn12_tot), NULL, pn12_tot) AS pn12_tot,
         if(isnan(maiz_p), NULL, maiz_p) AS maiz_p, fs_2012_tx
  FROM grid_cells WHERE iso3 = 'QDB' AND adm1_code <> 0
),
s AS (
  SELECT adm1_code,
         CAST(round_even(CAST(CAST((sum(pre_mean - pre_mean % 9.5367431640625E-7) + sum(pre_mean % 9.5367431640625E-7)) / count(pre_mean) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS pre_mean,
         CAST(round_even(CAST(CAST(coalesce(sum(pn12_tot - pn12_tot % 9.5367431640625E-7) + sum(pn12_tot % 9.5367431640625E-7), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS pn12_tot,
         CAST(round_even(CAST(CAST(coalesce(sum(maiz_p - maiz_p % 9.5367431640625E-7) + sum(maiz_p % 9.5367431640625E-7), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS maiz_p
  FROM c GROUP BY adm1_code
),
d AS (
  SELECT adm1_code, fs_2012_tx FROM (
    SELECT adm1_code, fs_2012_tx, row_number() OVER (PARTITION BY adm1_code ORDER BY count(*) DESC, fs_2012_tx) AS rn
    FROM c WHERE fs_2012_tx IS NOT NULL GROUP BY adm1_code, fs_2012_tx
  ) WHERE rn = 1
),
u AS (SELECT s.*, d.fs_2012_tx FROM s LEFT JOIN d ON s.adm1_code = d.adm1_code),
r AS (SELECT * FROM u WHERE adm1_code = (SELECT min(adm1_code) FROM u WHERE adm1_code > 0)),
f AS (
  SELECT u.adm1_code, u.pre_mean AS v1, u.pn12_tot AS v2, u.maiz_p AS v3,
         CASE WHEN u.fs_2012_tx IS NULL OR r.fs_2012_tx IS NULL THEN NULL WHEN u.fs_2012_tx = r.fs_2012_tx THEN 1.0 ELSE 0.0 END AS v4,
         r.pre_mean AS r1, r.pn12_tot AS r2, r.maiz_p AS r3, CASE WHEN r.fs_2012_tx IS NOT NULL THEN 1.0 END AS r4
  FROM u CROSS JOIN r
),
sd AS (SELECT stddev_samp(v1) AS s1, stddev_samp(v2) AS s2, stddev_samp(v3) AS s3, stddev_samp(v4) AS s4 FROM f),
t AS (
  SELECT adm1_code,
         coalesce(abs(v1 - r1) / nullif(s1, 0), 0) + coalesce(abs(v2 - r2) / nullif(s2, 0), 0)
         + coalesce(abs(v3 - r3) / nullif(s3, 0), 0) + coalesce(abs(v4 - r4) / nullif(s4, 0), 0) AS score
  FROM f CROSS JOIN sd
)
SELECT adm1_code, score, CAST(row_number() OVER (ORDER BY score, adm1_code) AS INTEGER) AS position FROM t
