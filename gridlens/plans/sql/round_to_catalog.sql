-- District coordinates (unrounded) and rounded means and sums of QDB.
WITH c AS (
  SELECT adm2_code, if(isnan(x), NULL, x) AS x, if(isnan(y), NULL, y) AS y, if(isnan(tmp_mean), NULL, tmp_mean) AS tmp_mean, if(isnan(soc_d5), NULL, soc_d5) AS soc_d5, if(isnan(slope), NULL, slope) AS slope, if(isnan(pn12_tot), NULL, pn12_tot) AS pn12_tot
  FROM grid_cells WHERE iso3 = 'QDB'
),
m AS (
  SELECT adm2_code, (sum((x) - (x) % 9.5367431640625E-7) + sum((x) % 9.5367431640625E-7)) / count(x) AS x, (sum((y) - (y) % 9.5367431640625E-7) + sum((y) % 9.5367431640625E-7)) / count(y) AS y, CAST(round_even(CAST(CAST((sum((tmp_mean) - (tmp_mean) % 9.5367431640625E-7) + sum((tmp_mean) % 9.5367431640625E-7)) / count(tmp_mean) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS tmp_mean, CAST(round_even(CAST(CAST((sum((soc_d5) - (soc_d5) % 9.5367431640625E-7) + sum((soc_d5) % 9.5367431640625E-7)) / count(soc_d5) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS soc_d5, CAST(round_even(CAST(CAST((sum((slope) - (slope) % 9.5367431640625E-7) + sum((slope) % 9.5367431640625E-7)) / count(slope) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS slope, CAST(round_even(CAST(CAST(coalesce((sum((pn12_tot) - (pn12_tot) % 9.5367431640625E-7) + sum((pn12_tot) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS pn12_tot
  FROM c GROUP BY adm2_code
)
SELECT m.adm2_code, m.x, m.y, m.tmp_mean, m.soc_d5, m.slope, m.pn12_tot
FROM m
