-- Lattice row and column of every cell, the lattice centre, and whether the cell sits on it.
WITH c AS (
  SELECT cell_id, x, y, CAST(floor((x + 180) * 12) AS INTEGER) AS col, CAST(floor((90 - y) * 12) AS INTEGER) AS row
  FROM grid_cells
),
k AS (
  SELECT cell_id, x, y, row, col, -180 + (col + 0.5) / 12 AS cx, 90 - (row + 0.5) / 12 AS cy FROM c
)
SELECT cell_id, row, col, cx, cy, abs(cx - x) < 1e-6 AND abs(cy - y) < 1e-6 AS on_centre
FROM k
