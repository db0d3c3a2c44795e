-- Population by five equal-width bmi intervals of QDB, outer edges widened by a thousandth of the range.
WITH c AS (
  SELECT if(isnan(bmi), NULL, bmi) AS bmi, if(isnan(pn12_tot), NULL, pn12_tot) AS pn12_tot
  FROM grid_cells WHERE iso3 = 'QDB'
),
r AS (SELECT min(bmi) AS lo, max(bmi) AS hi, max(bmi) - min(bmi) AS d FROM c),
e AS (
  SELECT k, CASE WHEN k = 0 THEN lo - d / 1000 WHEN k = 5 THEN lo + k * d / 5 + d / 1000 ELSE lo + k * d / 5 END AS edge
  FROM r, range(0, 6) t(k)
),
b AS (
  SELECT c.*, (SELECT min(e2.k) FROM e e1 JOIN e e2 ON e2.k = e1.k + 1
               WHERE c.bmi > e1.edge AND c.bmi <= e2.edge) AS bmi_bin
  FROM c
)
SELECT CAST(bmi_bin AS INTEGER) AS bmi_bin, lo.edge AS lo, hi.edge AS hi, count(*) AS n_cells,
       CAST(round_even(CAST(CAST(coalesce((sum((pn12_tot) - (pn12_tot) % 9.5367431640625E-7) + sum((pn12_tot) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS pn12_tot
FROM b LEFT JOIN e lo ON lo.k = b.bmi_bin - 1 LEFT JOIN e hi ON hi.k = b.bmi_bin
GROUP BY bmi_bin, lo.edge, hi.edge
