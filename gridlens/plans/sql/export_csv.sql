-- Wheat area and yield by AEZ16 zone of two countries, as written to CSV and read back.
WITH c AS (
  SELECT iso3, adm0_name, aez16_clas, if(isnan(whea_h), NULL, whea_h) AS whea_h, if(isnan(whea_p), NULL, whea_p) AS whea_p
  FROM grid_cells WHERE iso3 IN ('QDB', 'QHX')
)
SELECT iso3, adm0_name, aez16_clas,
       CAST(round_even(CAST(CAST(coalesce((sum(whea_h - whea_h % 9.5367431640625E-7) + sum(whea_h % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS whea_h,
       CAST(round_even(CAST(CAST(coalesce((sum(whea_p - whea_p % 9.5367431640625E-7) + sum(whea_p % 9.5367431640625E-7)), 0) / nullif((sum(whea_h - whea_h % 9.5367431640625E-7) + sum(whea_h % 9.5367431640625E-7)), 0) * 1000 AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS whea_y
FROM c GROUP BY iso3, adm0_name, aez16_clas
