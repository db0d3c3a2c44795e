-- Every published continuous indicator rolled up by country, as long rows.
-- Cells are unpivoted to (cell, column, value); each catalog formula picks its
-- numerator and denominator columns. Sums add multiples of 2^-20 (exact in any
-- order) and the remainders separately, as the library does.
WITH w AS (
  SELECT cell_id, iso3, COLUMNS(* EXCLUDE (cell_id, x, y, iso3, adm0_name, adm1_code, adm1_name, adm2_code, adm2_name))::VARCHAR
  FROM grid_cells
),
u AS (
  SELECT * FROM w UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(* EXCLUDE (cell_id, iso3))))
),
l AS (
  SELECT cell_id, iso3, col, if(isnan(TRY_CAST(v AS DOUBLE)), NULL, TRY_CAST(v AS DOUBLE)) AS v FROM u
),
f AS (
  SELECT var_code AS code, agg_type, dec, upper(agg_type) AS kind,
         regexp_replace(agg_fun, '\s', '', 'g') AS fun
  FROM indicator_catalog
  WHERE published AND lower(type) = 'continuous' AND var_code NOT IN ('x', 'y')
    AND var_code IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'grid_cells')
),
k AS (
  SELECT code, agg_type, dec,
         CASE WHEN kind = 'SUM' THEN 'sum' WHEN kind = 'AVG' THEN 'avg'
              WHEN regexp_matches(fun, '^SUM\(\w+\*\w+\)/SUM\(\w+\)$') THEN 'wmean'
              WHEN regexp_matches(fun, '^SUM\(\w+\)/SUM\(\w+\)(\*[0-9.eE+-]+)?$') THEN 'ratio' ELSE 'none' END AS form,
         coalesce(nullif(CASE WHEN kind IN ('SUM', 'AVG') THEN regexp_extract(fun, '^\w+\((\w+)\)$', 1)
              WHEN regexp_matches(fun, '^SUM\(\w+\*\w+\)/SUM\(\w+\)$') THEN regexp_extract(fun, '^SUM\((\w+)\*', 1)
              ELSE regexp_extract(fun, '^SUM\((\w+)\)/', 1) END, ''), code) AS p1,
         CASE WHEN regexp_matches(fun, '^SUM\(\w+\*\w+\)/SUM\(\w+\)$') THEN regexp_extract(fun, '/SUM\((\w+)\)$', 1)
              WHEN kind = 'WGHTD' THEN regexp_extract(fun, '/SUM\((\w+)\)', 1) END AS p2,
         CAST(coalesce(nullif(regexp_extract(fun, '\*([0-9.eE+-]+)$', 1), ''), '1') AS DOUBLE) AS scale
  FROM f
),
t AS (
  SELECT a.iso3, k.code, k.agg_type, k.dec, k.form, k.scale,
         CASE k.form WHEN 'wmean' THEN a.v * b.v WHEN 'none' THEN NULL ELSE a.v END AS num,
         CASE k.form WHEN 'avg' THEN CASE WHEN a.v IS NOT NULL THEN 1.0 END
                     WHEN 'ratio' THEN b.v
                     WHEN 'wmean' THEN CASE WHEN a.v IS NOT NULL THEN b.v END END AS den
  FROM k JOIN l a ON a.col = k.p1
  LEFT JOIN l b ON b.col = k.p2 AND b.cell_id = a.cell_id
),
g AS (
  SELECT iso3, code, agg_type, dec,
         CASE form WHEN 'sum' THEN coalesce((sum(num - num % 9.5367431640625E-7) + sum(num % 9.5367431640625E-7)), 0)
                   WHEN 'ratio' THEN coalesce((sum(num - num % 9.5367431640625E-7) + sum(num % 9.5367431640625E-7)), 0) / nullif((sum(den - den % 9.5367431640625E-7) + sum(den % 9.5367431640625E-7)), 0) * scale
                   WHEN 'none' THEN NULL
                   ELSE (sum(num - num % 9.5367431640625E-7) + sum(num % 9.5367431640625E-7)) / nullif((sum(den - den % 9.5367431640625E-7) + sum(den % 9.5367431640625E-7)), 0) END AS v
  FROM t GROUP BY iso3, code, agg_type, dec, form, scale
)
SELECT iso3, code, agg_type AS rollup,
       CAST(CASE dec WHEN 0 THEN CAST(round_even(CAST(CAST(v AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE)
                     WHEN 1 THEN CAST(round_even(CAST(CAST(v AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE)
                     WHEN 2 THEN CAST(round_even(CAST(CAST(v AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)
                     WHEN 3 THEN CAST(round_even(CAST(CAST(v AS VARCHAR) AS DECIMAL(38, 18)), 3) AS DOUBLE)
                     WHEN 4 THEN CAST(round_even(CAST(CAST(v AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE)
                     WHEN 5 THEN CAST(round_even(CAST(CAST(v AS VARCHAR) AS DECIMAL(38, 18)), 5) AS DOUBLE)
                     ELSE v END AS DOUBLE) AS value
FROM g
