-- Every QDB cell as a point feature carrying its AEZ5 zone's sorghum production total.
WITH c AS (
  SELECT cell_id, x, y, iso3, aez5_clas, if(isnan(sorg_p), NULL, sorg_p) AS sorg_p FROM grid_cells WHERE iso3 = 'QDB'
),
z AS (
  SELECT aez5_clas, CAST(round_even(CAST(CAST(coalesce((sum(sorg_p - sorg_p % 9.5367431640625E-7) + sum(sorg_p % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS sorg_p FROM c GROUP BY aez5_clas
)
SELECT c.cell_id, c.x AS lon, c.y AS lat, c.iso3, c.aez5_clas, z.sorg_p
FROM c JOIN z ON c.aez5_clas IS NOT DISTINCT FROM z.aez5_clas
