-- Totals over cells in chosen classes of two class layers.
WITH c AS (
  SELECT if(isnan(maiz_h), NULL, maiz_h) AS maiz_h, if(isnan(cass_h), NULL, cass_h) AS cass_h, if(isnan(pn12_tot), NULL, pn12_tot) AS pn12_tot
  FROM grid_cells WHERE aez5_clas IN ('Arid', 'Semi-Arid') AND fs_2012_tx IN ('Agro-pastoral', 'Pastoral')
),
m AS (
  SELECT count(*) AS n_cells, CAST(round_even(CAST(CAST(coalesce((sum((maiz_h) - (maiz_h) % 9.5367431640625E-7) + sum((maiz_h) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS maiz_h, CAST(round_even(CAST(CAST(coalesce((sum((cass_h) - (cass_h) % 9.5367431640625E-7) + sum((cass_h) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS cass_h, CAST(round_even(CAST(CAST(coalesce((sum((pn12_tot) - (pn12_tot) % 9.5367431640625E-7) + sum((pn12_tot) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS pn12_tot
  FROM c
)
SELECT m.n_cells, m.maiz_h, m.cass_h, m.pn12_tot
FROM m
