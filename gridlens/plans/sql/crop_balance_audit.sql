-- Crop totals against their irrigated and rainfed parts, and yields against production over area.
WITH v AS (
  UNPIVOT (SELECT cell_id, COLUMNS('^[a-z]{4}(_[ir])?_[hpy]$') FROM grid_cells) ON COLUMNS(* EXCLUDE cell_id) INTO NAME col VALUE v
),
w AS (
  SELECT cell_id, left(col, 4) AS crop,
         max(v) FILTER (col[5:] = '_h') AS h, max(v) FILTER (col[5:] = '_i_h') AS ih, max(v) FILTER (col[5:] = '_r_h') AS rh,
         max(v) FILTER (col[5:] = '_p') AS p, max(v) FILTER (col[5:] = '_i_p') AS ip, max(v) FILTER (col[5:] = '_r_p') AS rp,
         max(v) FILTER (col[5:] = '_y') AS y
  FROM v WHERE NOT isnan(v) GROUP BY ALL
),
s AS (
  SELECT crop, 'area' AS rule, h AS l, ih + rh AS r, 0.001 * h AS allowed FROM w
  UNION ALL
  SELECT crop, 'production', p, ip + rp, 0.001 * p FROM w
  UNION ALL
  SELECT crop, 'yield', y, p / h * 1000, 1 FROM w WHERE h > 0
),
found AS (
  SELECT crop, rule, count(*) AS n_checked, count(*) FILTER (abs(l - r) > allowed) AS n_failed, max(abs(l - r)) FILTER (abs(l - r) > allowed) AS worst
  FROM s WHERE l IS NOT NULL AND r IS NOT NULL GROUP BY crop, rule
),
cols AS (
  SELECT left(column_name, 4) AS crop, list(column_name[5:]) AS has
  FROM (DESCRIBE SELECT COLUMNS('^[a-z]{4}(_[ir])?_[hpy]$') FROM grid_cells) GROUP BY 1
),
rules AS (
  SELECT crop, 'area' AS rule FROM cols WHERE list_has_all(has, ['_h', '_i_h', '_r_h'])
  UNION ALL
  SELECT crop, 'production' FROM cols WHERE list_has_all(has, ['_h', '_p', '_i_p', '_r_p'])
  UNION ALL
  SELECT crop, 'yield' FROM cols WHERE list_has_all(has, ['_h', '_p', '_y'])
)
SELECT crop, rule, coalesce(n_checked, 0) AS n_checked, coalesce(n_failed, 0) AS n_failed, worst FROM rules LEFT JOIN found USING (crop, rule)
