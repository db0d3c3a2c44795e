-- Population and weighted bmi by zone crossed with bmi intervals 0 to 25 by 5.
WITH c AS (
  SELECT aez16_clas, if(isnan(pn12_tot), NULL, pn12_tot) AS pn12_tot, if(isnan(bmi), NULL, bmi) AS bmi, CASE WHEN if(isnan(bmi), NULL, bmi) <= 0 THEN NULL WHEN if(isnan(bmi), NULL, bmi) <= 5 THEN 1 WHEN if(isnan(bmi), NULL, bmi) <= 10 THEN 2 WHEN if(isnan(bmi), NULL, bmi) <= 15 THEN 3 WHEN if(isnan(bmi), NULL, bmi) <= 20 THEN 4 WHEN if(isnan(bmi), NULL, bmi) <= 25 THEN 5 END AS bmi_bin
  FROM grid_cells
),
m AS (
  SELECT aez16_clas, bmi_bin, count(*) AS n_cells, CAST(round_even(CAST(CAST(coalesce((sum((pn12_tot) - (pn12_tot) % 9.5367431640625E-7) + sum((pn12_tot) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS pn12_tot, CAST(round_even(CAST(CAST((sum((bmi * pn12_tot) - (bmi * pn12_tot) % 9.5367431640625E-7) + sum((bmi * pn12_tot) % 9.5367431640625E-7)) / nullif((sum((CASE WHEN bmi IS NOT NULL THEN pn12_tot END) - (CASE WHEN bmi IS NOT NULL THEN pn12_tot END) % 9.5367431640625E-7) + sum((CASE WHEN bmi IS NOT NULL THEN pn12_tot END) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS bmi
  FROM c GROUP BY aez16_clas, bmi_bin
)
SELECT m.aez16_clas, m.bmi_bin, m.n_cells, m.pn12_tot, m.bmi
FROM m
