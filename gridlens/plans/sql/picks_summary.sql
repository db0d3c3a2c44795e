-- Every user cell list rolled up, one row per list; repeats count once, unknown ids ignored.
WITH p AS (SELECT DISTINCT pick_id, cell_id FROM cell_picks),
c AS (
  SELECT p.pick_id, g.cell_id, if(isnan(g.rice_h), NULL, g.rice_h) AS rice_h, if(isnan(g.rice_p), NULL, g.rice_p) AS rice_p,
         if(isnan(g.pn12_tot), NULL, g.pn12_tot) AS pn12_tot, g.aez16_clas
  FROM p LEFT JOIN grid_cells g ON g.cell_id = p.cell_id
),
m AS (
  SELECT pick_id, count(cell_id) AS n_cells,
         CAST(round_even(CAST(CAST(coalesce((sum((rice_h) - (rice_h) % 9.5367431640625E-7) + sum((rice_h) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS rice_h,
         CAST(round_even(CAST(CAST(coalesce((sum((rice_p) - (rice_p) % 9.5367431640625E-7) + sum((rice_p) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS rice_p,
         CAST(round_even(CAST(CAST(coalesce((sum((rice_p) - (rice_p) % 9.5367431640625E-7) + sum((rice_p) % 9.5367431640625E-7)), 0) / nullif((sum((rice_h) - (rice_h) % 9.5367431640625E-7) + sum((rice_h) % 9.5367431640625E-7)), 0) * 1000 AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS rice_y,
         CAST(round_even(CAST(CAST(coalesce((sum((pn12_tot) - (pn12_tot) % 9.5367431640625E-7) + sum((pn12_tot) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS pn12_tot
  FROM c GROUP BY pick_id
),
d AS (
  SELECT pick_id, aez16_clas FROM (
    SELECT pick_id, aez16_clas, row_number() OVER (PARTITION BY pick_id ORDER BY count(*) DESC, aez16_clas) AS rn
    FROM c WHERE aez16_clas IS NOT NULL GROUP BY pick_id, aez16_clas
  ) WHERE rn = 1
)
SELECT m.pick_id, m.n_cells, m.rice_h, m.rice_p, m.rice_y, m.pn12_tot, d.aez16_clas
FROM m LEFT JOIN d ON m.pick_id = d.pick_id
