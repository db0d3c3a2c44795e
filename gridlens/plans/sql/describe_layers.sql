-- Count, missing count, min, quartiles (linear interpolation), mean and max over all cells.
WITH c AS (
  SELECT if(isnan(bmi), NULL, bmi) AS bmi, if(isnan(cass_y), NULL, cass_y) AS cass_y,
         if(isnan(elevation), NULL, elevation) AS elevation, if(isnan(pn12_tot), NULL, pn12_tot) AS pn12_tot
  FROM grid_cells
),
l AS (SELECT * FROM c UNPIVOT INCLUDE NULLS (v FOR code IN (bmi, cass_y, elevation, pn12_tot)))
SELECT code, count(*) AS n, count(*) - count(v) AS n_missing, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, (sum((v) - (v) % 9.5367431640625E-7) + sum((v) % 9.5367431640625E-7)) / count(v) AS mean,
       quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM l GROUP BY code
