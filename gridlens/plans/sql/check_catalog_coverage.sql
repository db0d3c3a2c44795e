-- Catalog codes and cell columns (identity columns aside), where each appears and whether types agree.
WITH k AS (
  SELECT var_code AS code, type, published FROM indicator_catalog
  WHERE var_code NOT IN ('cell_id', 'x', 'y', 'iso3', 'adm0_name', 'adm1_code', 'adm1_name', 'adm2_code', 'adm2_name')
),
c AS (
  SELECT column_name AS code, data_type AS cell_type FROM information_schema.columns
  WHERE table_name = 'grid_cells'
    AND column_name NOT IN ('cell_id', 'x', 'y', 'iso3', 'adm0_name', 'adm1_code', 'adm1_name', 'adm2_code', 'adm2_name')
)
SELECT coalesce(k.code, c.code) AS code, k.code IS NOT NULL AS in_catalog, c.code IS NOT NULL AS in_cells,
       CASE WHEN k.code IS NOT NULL AND c.code IS NOT NULL THEN
         (lower(k.type) = 'continuous' AND c.cell_type = 'DOUBLE') OR (lower(k.type) = 'class' AND c.cell_type = 'VARCHAR')
       END AS type_ok,
       k.published
FROM k FULL OUTER JOIN c ON k.code = c.code
