-- Country totals of summed indicators, 0 when all missing.
WITH c AS (
  SELECT iso3, if(isnan(pn12_tot), NULL, pn12_tot) AS pn12_tot, if(isnan(gmia_v5), NULL, gmia_v5) AS gmia_v5, if(isnan(maiz_h), NULL, maiz_h) AS maiz_h, if(isnan(cott_i_h), NULL, cott_i_h) AS cott_i_h
  FROM grid_cells
),
m AS (
  SELECT iso3, count(*) AS n_cells, CAST(round_even(CAST(CAST(coalesce((sum((pn12_tot) - (pn12_tot) % 9.5367431640625E-7) + sum((pn12_tot) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS pn12_tot, CAST(round_even(CAST(CAST(coalesce((sum((gmia_v5) - (gmia_v5) % 9.5367431640625E-7) + sum((gmia_v5) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS gmia_v5, CAST(round_even(CAST(CAST(coalesce((sum((maiz_h) - (maiz_h) % 9.5367431640625E-7) + sum((maiz_h) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS maiz_h, CAST(round_even(CAST(CAST(coalesce((sum((cott_i_h) - (cott_i_h) % 9.5367431640625E-7) + sum((cott_i_h) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS cott_i_h
  FROM c GROUP BY iso3
)
SELECT m.iso3, m.n_cells, m.pn12_tot, m.gmia_v5, m.maiz_h, m.cott_i_h
FROM m
