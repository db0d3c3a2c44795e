-- The first cell list collapsed to one row.
WITH c AS (
  SELECT if(isnan(whea_h), NULL, whea_h) AS whea_h, whea_p, if(isnan(elevation), NULL, elevation) AS elevation, fs_2012_tx
  FROM grid_cells WHERE cell_id IN (SELECT cell_id FROM cell_picks WHERE pick_id = (SELECT min(pick_id) FROM cell_picks))
),
m AS (
  SELECT count(*) AS n_cells, CAST(round_even(CAST(CAST(coalesce((sum((whea_h) - (whea_h) % 9.5367431640625E-7) + sum((whea_h) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS whea_h, CAST(round_even(CAST(CAST(coalesce((sum((whea_p) - (whea_p) % 9.5367431640625E-7) + sum((whea_p) % 9.5367431640625E-7)), 0) / nullif((sum((whea_h) - (whea_h) % 9.5367431640625E-7) + sum((whea_h) % 9.5367431640625E-7)), 0) * 1000 AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS whea_y, CAST(round_even(CAST(CAST((sum((elevation) - (elevation) % 9.5367431640625E-7) + sum((elevation) % 9.5367431640625E-7)) / count(elevation) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS elevation
  FROM c
),
d_fs_2012_tx AS (
  SELECT fs_2012_tx FROM (
    SELECT fs_2012_tx, row_number() OVER (ORDER BY count(*) DESC, fs_2012_tx) AS rn
    FROM c WHERE fs_2012_tx IS NOT NULL GROUP BY fs_2012_tx
  ) WHERE rn = 1
)
SELECT m.n_cells, m.whea_h, m.whea_y, m.elevation, d_fs_2012_tx.fs_2012_tx
FROM m
  LEFT JOIN d_fs_2012_tx ON TRUE
