-- Province summary of two countries.
WITH c AS (
  SELECT iso3, adm0_name, adm1_name, if(isnan(pn12_tot), NULL, pn12_tot) AS pn12_tot, if(isnan(tmp_mean), NULL, tmp_mean) AS tmp_mean
  FROM grid_cells WHERE iso3 IN ('QDB', 'QHX')
),
m AS (
  SELECT iso3, adm0_name, adm1_name, CAST(round_even(CAST(CAST(coalesce((sum((pn12_tot) - (pn12_tot) % 9.5367431640625E-7) + sum((pn12_tot) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS pn12_tot, CAST(round_even(CAST(CAST((sum((tmp_mean) - (tmp_mean) % 9.5367431640625E-7) + sum((tmp_mean) % 9.5367431640625E-7)) / count(tmp_mean) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS tmp_mean
  FROM c GROUP BY iso3, adm0_name, adm1_name
)
SELECT CAST(row_number() OVER (ORDER BY m.iso3 NULLS FIRST, m.adm0_name NULLS FIRST, m.adm1_name NULLS FIRST) AS INTEGER) AS position,
       m.iso3, m.adm0_name, m.adm1_name, m.pn12_tot, m.tmp_mean
FROM m
