-- Median, Tukey hinges, whiskers at 1.5 hinge spreads and outlier counts over all cells.
WITH c AS (
  SELECT if(isnan(elevation), NULL, elevation) AS elevation, if(isnan(bmi), NULL, bmi) AS bmi,
         if(isnan(soc_d5), NULL, soc_d5) AS soc_d5
  FROM grid_cells
),
l AS (UNPIVOT c ON elevation, bmi, soc_d5 INTO NAME code VALUE v),
r AS (SELECT code, v, row_number() OVER (PARTITION BY code ORDER BY v) AS k, count(*) OVER (PARTITION BY code) AS n FROM l),
h AS (SELECT DISTINCT code, n, floor((n + 3) / 2) / 2 AS h FROM r),
m AS (
  SELECT h.code, h.n,
    (SELECT avg(v) FROM r WHERE r.code = h.code AND r.k IN (floor(h.h), ceil(h.h))) AS lh,
    (SELECT avg(v) FROM r WHERE r.code = h.code AND r.k IN (floor(h.n + 1 - h.h), ceil(h.n + 1 - h.h))) AS uh,
    (SELECT avg(v) FROM r WHERE r.code = h.code AND r.k IN (floor((h.n + 1) / 2), ceil((h.n + 1) / 2))) AS med
  FROM h
),
w AS (
  SELECT m.code, m.n, m.lh, m.uh, m.med,
    (SELECT min(v) FROM l WHERE l.code = m.code AND v >= m.lh - 1.5 * (m.uh - m.lh)) AS lw,
    (SELECT max(v) FROM l WHERE l.code = m.code AND v <= m.uh + 1.5 * (m.uh - m.lh)) AS uw
  FROM m
)
SELECT code, n, lw AS lower_whisker, lh AS lower_hinge, med AS median, uh AS upper_hinge, uw AS upper_whisker,
       (SELECT count(*) FROM l WHERE l.code = w.code AND (v < w.lw OR v > w.uw)) AS n_out
FROM w
