-- Cassava area and mean elevation by province of two countries, as written to the labelled table and read back.
WITH c AS (
  SELECT iso3, adm0_name, adm1_name, if(isnan(cass_h), NULL, cass_h) AS cass_h, if(isnan(elevation), NULL, elevation) AS elevation
  FROM grid_cells WHERE iso3 IN ('QDB', 'QHX')
)
SELECT iso3, adm0_name, adm1_name,
       CAST(round_even(CAST(CAST(coalesce((sum(cass_h - cass_h % 9.5367431640625E-7) + sum(cass_h % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS cass_h,
       CAST(round_even(CAST(CAST((sum(elevation - elevation % 9.5367431640625E-7) + sum(elevation % 9.5367431640625E-7)) / count(elevation) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS elevation
FROM c GROUP BY iso3, adm0_name, adm1_name
