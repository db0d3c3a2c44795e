-- Map-ready QDB cells without border cells: elevation on a 100-step ramp, AEZ16 class as catalog position.
WITH c AS (
  SELECT cell_id, x, y, if(isnan(elevation), NULL, elevation) AS elevation, aez16_clas
  FROM grid_cells WHERE iso3 = 'QDB' AND adm1_name <> 'buffer gridcell'
),
r AS (SELECT min(elevation) AS lo, max(elevation) AS hi FROM c),
k AS (
  SELECT list_filter(list_transform(string_split(class_labels, '|'), lambda s: trim(s)), lambda s: s <> '') AS labels
  FROM indicator_catalog WHERE var_code = 'aez16_clas'
)
SELECT 'elevation' AS code, cell_id, x, y,
       CAST(CASE WHEN elevation IS NULL THEN NULL WHEN hi = lo THEN 1
                 ELSE least(100, 1 + floor(100 * (elevation - lo) / (hi - lo))) END AS INTEGER) AS step,
       CAST(NULL AS INTEGER) AS class_index
FROM c, r
UNION ALL
SELECT 'aez16_clas', cell_id, x, y, CAST(NULL AS INTEGER),
       CAST(nullif(list_position(k.labels, aez16_clas), 0) - 1 AS INTEGER)
FROM c, k
