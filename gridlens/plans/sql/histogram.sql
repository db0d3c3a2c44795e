-- Counts in about thirty round-number bins (lo, hi] per indicator, the first bin holding its lower edge.
WITH c AS (
  SELECT if(isnan(bmi), NULL, bmi) AS bmi, if(isnan(cass_y), NULL, cass_y) AS cass_y,
         if(isnan(elevation), NULL, elevation) AS elevation
  FROM grid_cells
),
l AS (UNPIVOT c ON bmi, cass_y, elevation INTO NAME code VALUE v),
s AS (SELECT code, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 30 AS w FROM l GROUP BY code),
t AS (SELECT code, lo, hi, w, pow(10, floor(log10(w))) AS b FROM s WHERE hi > lo),
u AS (
  SELECT code, lo, hi,
         CASE WHEN w / b < 1.4 THEN b WHEN w / b < 2.8 THEN 2 * b WHEN w / b < 7 THEN 5 * b ELSE 10 * b END AS step
  FROM t
),
bins AS (
  SELECT code, CAST(k - floor(lo / step) + 1 AS INTEGER) AS bin, k * step AS blo, (k + 1) * step AS bhi
  FROM u, range(-100000, 100000) r(k)
  WHERE k >= floor(lo / step) AND k < ceil(hi / step)
  UNION ALL
  SELECT code, 1, lo, hi FROM s WHERE hi = lo
)
SELECT b.code, b.bin, b.blo AS lo, b.bhi AS hi, count(l.v) AS count
FROM bins b LEFT JOIN l ON l.code = b.code AND l.v <= b.bhi AND (l.v > b.blo OR b.bin = 1)
GROUP BY b.code, b.bin, b.blo, b.bhi
