-- Every QDB district (code 0 removed) with the smallest positive district's values and a same-class flag.
WITH c AS (
  SELECT adm2_code, if(isnan(lgp_avg), NULL, lgp_avg) AS lgp_avg, if(isnan(gmia_v5), NULL, gmia_v5) AS gmia_v5,
         if(isnan(cass_v), NULL, cass_v) AS cass_v, aez5_clas
  FROM grid_cells WHERE iso3 = 'QDB' AND adm2_code <> 0
),
s AS (
  SELECT adm2_code,
         CAST(round_even(CAST(CAST((sum(lgp_avg - lgp_avg % 9.5367431640625E-7) + sum(lgp_avg % 9.5367431640625E-7)) / count(lgp_avg) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS lgp_avg,
         CAST(round_even(CAST(CAST(coalesce(sum(gmia_v5 - gmia_v5 % 9.5367431640625E-7) + sum(gmia_v5 % 9.5367431640625E-7), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS gmia_v5,
         CAST(round_even(CAST(CAST(coalesce(sum(cass_v - cass_v % 9.5367431640625E-7) + sum(cass_v % 9.5367431640625E-7), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS cass_v
  FROM c GROUP BY adm2_code
),
d AS (
  SELECT adm2_code, aez5_clas FROM (
    SELECT adm2_code, aez5_clas, row_number() OVER (PARTITION BY adm2_code ORDER BY count(*) DESC, aez5_clas) AS rn
    FROM c WHERE aez5_clas IS NOT NULL GROUP BY adm2_code, aez5_clas
  ) WHERE rn = 1
),
u AS (
  SELECT s.adm2_code, s.lgp_avg, s.gmia_v5, s.cass_v, d.aez5_clas FROM s LEFT JOIN d ON s.adm2_code = d.adm2_code
),
r AS (SELECT * FROM u WHERE adm2_code = (SELECT min(adm2_code) FROM u WHERE adm2_code > 0))
SELECT u.adm2_code, u.lgp_avg, u.gmia_v5, u.cass_v, u.aez5_clas,
       r.lgp_avg AS ref_lgp_avg, r.gmia_v5 AS ref_gmia_v5, r.cass_v AS ref_cass_v,
       CASE WHEN u.aez5_clas IS NULL OR r.aez5_clas IS NULL THEN NULL ELSE u.aez5_clas = r.aez5_clas END AS aez5_same
FROM u CROSS JOIN r
