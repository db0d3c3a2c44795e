-- Province means of averaged indicators.
WITH c AS (
  SELECT iso3, adm1_code, if(isnan(elevation), NULL, elevation) AS elevation, if(isnan(lgp_avg), NULL, lgp_avg) AS lgp_avg, if(isnan(tmp_mean), NULL, tmp_mean) AS tmp_mean, if(isnan(tt_20k), NULL, tt_20k) AS tt_20k
  FROM grid_cells
),
m AS (
  SELECT iso3, adm1_code, CAST(round_even(CAST(CAST((sum((elevation) - (elevation) % 9.5367431640625E-7) + sum((elevation) % 9.5367431640625E-7)) / count(elevation) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS elevation, CAST(round_even(CAST(CAST((sum((lgp_avg) - (lgp_avg) % 9.5367431640625E-7) + sum((lgp_avg) % 9.5367431640625E-7)) / count(lgp_avg) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS lgp_avg, CAST(round_even(CAST(CAST((sum((tmp_mean) - (tmp_mean) % 9.5367431640625E-7) + sum((tmp_mean) % 9.5367431640625E-7)) / count(tmp_mean) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS tmp_mean, CAST(round_even(CAST(CAST((sum((tt_20k) - (tt_20k) % 9.5367431640625E-7) + sum((tt_20k) % 9.5367431640625E-7)) / count(tt_20k) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS tt_20k
  FROM c GROUP BY iso3, adm1_code
)
SELECT m.iso3, m.adm1_code, m.elevation, m.lgp_avg, m.tmp_mean, m.tt_20k
FROM m
