-- Crops ranked within each province of each country and measure from largest total to smallest.
WITH u AS (
  SELECT * FROM (SELECT iso3, adm1_code, COLUMNS('^[a-z]+_[hpv]$') FROM grid_cells)
  UNPIVOT INCLUDE NULLS (v FOR code IN (COLUMNS(* EXCLUDE (iso3, adm1_code))))
),
c AS (SELECT iso3, adm1_code, code, if(isnan(v), NULL, v) AS v FROM u),
t AS (
  SELECT iso3, adm1_code, code,
         CAST(round_even(CAST(CAST(coalesce(sum(v - v % 9.5367431640625E-7) + sum(v % 9.5367431640625E-7), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS value
  FROM c GROUP BY iso3, adm1_code, code
),
p AS (SELECT t.iso3, t.adm1_code, right(t.code, 1) AS measure, t.code, k.cat3 AS crop, t.value
      FROM t JOIN indicator_catalog k ON k.var_code = t.code AND k.published)
SELECT iso3, adm1_code, measure, code, crop, value,
       CAST(rank() OVER (PARTITION BY iso3, adm1_code, measure ORDER BY value DESC) AS INTEGER) AS rank
FROM p
