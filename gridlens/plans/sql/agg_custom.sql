-- Relief: elevation range by province name.
WITH c AS (
  SELECT iso3, adm1_name, if(isnan(elevation), NULL, elevation) AS elevation
  FROM grid_cells
),
m AS (
  SELECT iso3, adm1_name, CAST(round_even(CAST(CAST(max(elevation) - min(elevation) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS relief
  FROM c GROUP BY iso3, adm1_name
)
SELECT m.iso3, m.adm1_name, m.relief
FROM m
