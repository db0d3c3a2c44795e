-- Country yields: summed production over summed area times 1000.
WITH c AS (
  SELECT iso3, if(isnan(maiz_p), NULL, maiz_p) AS maiz_p, if(isnan(maiz_h), NULL, maiz_h) AS maiz_h, if(isnan(rice_p), NULL, rice_p) AS rice_p, if(isnan(rice_h), NULL, rice_h) AS rice_h, whea_p, if(isnan(whea_h), NULL, whea_h) AS whea_h, cass_p, if(isnan(cass_h), NULL, cass_h) AS cass_h, whea_i_p, whea_i_h
  FROM grid_cells
),
m AS (
  SELECT iso3, CAST(round_even(CAST(CAST(coalesce((sum((maiz_p) - (maiz_p) % 9.5367431640625E-7) + sum((maiz_p) % 9.5367431640625E-7)), 0) / nullif((sum((maiz_h) - (maiz_h) % 9.5367431640625E-7) + sum((maiz_h) % 9.5367431640625E-7)), 0) * 1000 AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS maiz_y, CAST(round_even(CAST(CAST(coalesce((sum((rice_p) - (rice_p) % 9.5367431640625E-7) + sum((rice_p) % 9.5367431640625E-7)), 0) / nullif((sum((rice_h) - (rice_h) % 9.5367431640625E-7) + sum((rice_h) % 9.5367431640625E-7)), 0) * 1000 AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS rice_y, CAST(round_even(CAST(CAST(coalesce((sum((whea_p) - (whea_p) % 9.5367431640625E-7) + sum((whea_p) % 9.5367431640625E-7)), 0) / nullif((sum((whea_h) - (whea_h) % 9.5367431640625E-7) + sum((whea_h) % 9.5367431640625E-7)), 0) * 1000 AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS whea_y, CAST(round_even(CAST(CAST(coalesce((sum((cass_p) - (cass_p) % 9.5367431640625E-7) + sum((cass_p) % 9.5367431640625E-7)), 0) / nullif((sum((cass_h) - (cass_h) % 9.5367431640625E-7) + sum((cass_h) % 9.5367431640625E-7)), 0) * 1000 AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS cass_y, CAST(round_even(CAST(CAST(coalesce((sum((whea_i_p) - (whea_i_p) % 9.5367431640625E-7) + sum((whea_i_p) % 9.5367431640625E-7)), 0) / nullif((sum((whea_i_h) - (whea_i_h) % 9.5367431640625E-7) + sum((whea_i_h) % 9.5367431640625E-7)), 0) * 1000 AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS whea_i_y
  FROM c GROUP BY iso3
)
SELECT m.iso3, m.maiz_y, m.rice_y, m.whea_y, m.cass_y, m.whea_i_y
FROM m
