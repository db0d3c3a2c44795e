-- For every province, the five provinces of other countries with the smallest sum of |v - v_ref| / sd.
WITH c AS (
  SELECT iso3, adm1_code, if(isnan(lgp_avg), NULL, lgp_avg) AS lgp_avg, if(isnan(pre_mean), NULL, pre_mean) AS pre_mean,
         if(isnan(elevation), NULL, elevation) AS elevation, aez16_clas
  FROM grid_cells WHERE adm1_code <> 0
),
m AS (
  SELECT iso3, adm1_code,
         CAST(round_even(CAST(CAST((sum((lgp_avg) - (lgp_avg) % 9.5367431640625E-7) + sum((lgp_avg) % 9.5367431640625E-7)) / count(lgp_avg) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS lgp,
         CAST(round_even(CAST(CAST((sum((pre_mean) - (pre_mean) % 9.5367431640625E-7) + sum((pre_mean) % 9.5367431640625E-7)) / count(pre_mean) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS pre,
         CAST(round_even(CAST(CAST((sum((elevation) - (elevation) % 9.5367431640625E-7) + sum((elevation) % 9.5367431640625E-7)) / count(elevation) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS ele
  FROM c GROUP BY iso3, adm1_code
),
d AS (
  SELECT iso3, adm1_code, aez16_clas FROM (
    SELECT iso3, adm1_code, aez16_clas, row_number() OVER (PARTITION BY iso3, adm1_code ORDER BY count(*) DESC, aez16_clas) AS rn
    FROM c WHERE aez16_clas IS NOT NULL GROUP BY iso3, adm1_code, aez16_clas
  ) WHERE rn = 1
),
u AS (SELECT m.*, d.aez16_clas AS cls FROM m LEFT JOIN d USING (iso3, adm1_code)),
s AS (SELECT stddev_samp(lgp) AS s1, stddev_samp(pre) AS s2, stddev_samp(ele) AS s3 FROM u),
k AS (
  SELECT a.cls, stddev_samp(CASE WHEN b.cls = a.cls THEN 1.0 ELSE 0.0 END) AS s4
  FROM (SELECT DISTINCT cls FROM u WHERE cls IS NOT NULL) a CROSS JOIN (SELECT cls FROM u WHERE cls IS NOT NULL) b GROUP BY a.cls
),
t AS (
  SELECT r.iso3, r.adm1_code, v.iso3 AS match_iso3, v.adm1_code AS match_adm1_code,
         round(coalesce(abs(v.lgp - r.lgp) / nullif(s1, 0), 0) + coalesce(abs(v.pre - r.pre) / nullif(s2, 0), 0)
               + coalesce(abs(v.ele - r.ele) / nullif(s3, 0), 0)
               + coalesce(CASE WHEN v.cls <> r.cls THEN 1 / nullif(s4, 0) END, 0), 9) AS score
  FROM u r JOIN u v ON r.iso3 <> v.iso3 CROSS JOIN s LEFT JOIN k ON r.cls = k.cls
)
SELECT * FROM (
  SELECT iso3, adm1_code, CAST(row_number() OVER (PARTITION BY iso3, adm1_code ORDER BY score, match_iso3, match_adm1_code) AS INTEGER) AS position,
         match_iso3, match_adm1_code, score
  FROM t
) WHERE position <= 5
