-- Population and population-weighted bmi by farming system over all cells, as written to JSON Lines and read back.
WITH c AS (
  SELECT fs_2012_tx, if(isnan(pn12_tot), NULL, pn12_tot) AS pn12_tot, if(isnan(bmi), NULL, bmi) AS bmi
  FROM grid_cells
),
w AS (SELECT fs_2012_tx, pn12_tot, bmi, bmi * pn12_tot AS bw, CASE WHEN bmi IS NOT NULL THEN pn12_tot END AS w FROM c)
SELECT fs_2012_tx,
       CAST(round_even(CAST(CAST(coalesce((sum(pn12_tot - pn12_tot % 9.5367431640625E-7) + sum(pn12_tot % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS pn12_tot,
       CAST(round_even(CAST(CAST((sum(bw - bw % 9.5367431640625E-7) + sum(bw % 9.5367431640625E-7)) / nullif((sum(w - w % 9.5367431640625E-7) + sum(w % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS bmi
FROM w GROUP BY fs_2012_tx
