-- Population-weighted means by country.
WITH c AS (
  SELECT iso3, if(isnan(bmi), NULL, bmi) AS bmi, if(isnan(pn12_tot), NULL, pn12_tot) AS pn12_tot, if(isnan(ftpov08_pt200), NULL, ftpov08_pt200) AS ftpov08_pt200
  FROM grid_cells
),
m AS (
  SELECT iso3, CAST(round_even(CAST(CAST((sum((bmi * pn12_tot) - (bmi * pn12_tot) % 9.5367431640625E-7) + sum((bmi * pn12_tot) % 9.5367431640625E-7)) / nullif((sum((CASE WHEN bmi IS NOT NULL THEN pn12_tot END) - (CASE WHEN bmi IS NOT NULL THEN pn12_tot END) % 9.5367431640625E-7) + sum((CASE WHEN bmi IS NOT NULL THEN pn12_tot END) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS bmi, CAST(round_even(CAST(CAST((sum((ftpov08_pt200 * pn12_tot) - (ftpov08_pt200 * pn12_tot) % 9.5367431640625E-7) + sum((ftpov08_pt200 * pn12_tot) % 9.5367431640625E-7)) / nullif((sum((CASE WHEN ftpov08_pt200 IS NOT NULL THEN pn12_tot END) - (CASE WHEN ftpov08_pt200 IS NOT NULL THEN pn12_tot END) % 9.5367431640625E-7) + sum((CASE WHEN ftpov08_pt200 IS NOT NULL THEN pn12_tot END) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS ftpov08_pt200
  FROM c GROUP BY iso3
)
SELECT m.iso3, m.bmi, m.ftpov08_pt200
FROM m
