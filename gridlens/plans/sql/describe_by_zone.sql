-- Distribution of province roll-ups (population, weighted bmi, maize yield) over all provinces.
WITH c AS (
  SELECT iso3, adm1_name, if(isnan(pn12_tot), NULL, pn12_tot) AS pn12_tot, if(isnan(bmi), NULL, bmi) AS bmi,
         if(isnan(maiz_p), NULL, maiz_p) AS maiz_p, if(isnan(maiz_h), NULL, maiz_h) AS maiz_h
  FROM grid_cells
),
z AS (
  SELECT iso3, adm1_name,
    CAST(round_even(CAST(CAST(coalesce((sum((pn12_tot) - (pn12_tot) % 9.5367431640625E-7) + sum((pn12_tot) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS pn12_tot,
    CAST(round_even(CAST(CAST((sum((bmi * pn12_tot) - (bmi * pn12_tot) % 9.5367431640625E-7) + sum((bmi * pn12_tot) % 9.5367431640625E-7)) / nullif((sum((CASE WHEN bmi IS NOT NULL THEN pn12_tot END) - (CASE WHEN bmi IS NOT NULL THEN pn12_tot END) % 9.5367431640625E-7) + sum((CASE WHEN bmi IS NOT NULL THEN pn12_tot END) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS bmi,
    CAST(round_even(CAST(CAST(coalesce((sum((maiz_p) - (maiz_p) % 9.5367431640625E-7) + sum((maiz_p) % 9.5367431640625E-7)), 0) / nullif((sum((maiz_h) - (maiz_h) % 9.5367431640625E-7) + sum((maiz_h) % 9.5367431640625E-7)), 0) * 1000 AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS maiz_y
  FROM c GROUP BY iso3, adm1_name
),
l AS (SELECT * FROM (SELECT pn12_tot, bmi, maiz_y FROM z) UNPIVOT INCLUDE NULLS (v FOR code IN (pn12_tot, bmi, maiz_y)))
SELECT code, count(*) AS n, count(*) - count(v) AS n_missing, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, (sum((v) - (v) % 9.5367431640625E-7) + sum((v) % 9.5367431640625E-7)) / count(v) AS mean,
       quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM l GROUP BY code
