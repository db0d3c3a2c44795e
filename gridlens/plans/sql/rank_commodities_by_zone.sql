-- Crops ranked by harvested area within each AEZ5 zone of QDB (NULL zone included).
WITH u AS (
  SELECT * FROM (SELECT iso3, aez5_clas, COLUMNS('^[a-z]+_h$') FROM grid_cells WHERE iso3 = 'QDB')
  UNPIVOT INCLUDE NULLS (v FOR code IN (COLUMNS(* EXCLUDE (iso3, aez5_clas))))
),
t AS (
  SELECT iso3, aez5_clas, code, CAST(round_even(CAST(CAST(coalesce((sum((if(isnan(v), NULL, v)) - (if(isnan(v), NULL, v)) % 9.5367431640625E-7) + sum((if(isnan(v), NULL, v)) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS value
  FROM u GROUP BY iso3, aez5_clas, code
)
SELECT t.iso3, t.aez5_clas, t.code, k.cat3 AS crop, t.value,
       CAST(rank() OVER (PARTITION BY t.iso3, t.aez5_clas ORDER BY t.value DESC) AS INTEGER) AS rank
FROM t JOIN indicator_catalog k ON k.var_code = t.code AND k.published
