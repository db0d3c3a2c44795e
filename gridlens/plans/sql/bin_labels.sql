-- Interval labels of the integer catalog breaks of four layers.
WITH b AS (
  SELECT var_code AS code, list_sort(list_distinct(list_transform(
           list_filter(list_transform(string_split(class_breaks, '|'), lambda s: trim(s)), lambda s: s <> ''),
           lambda s: CAST(trunc(CAST(s AS DOUBLE)) AS DOUBLE)))) AS e
  FROM indicator_catalog WHERE var_code IN ('elevation', 'bmi', 'lgp_avg', 'tt_20k')
)
SELECT code, CAST(k AS INTEGER) AS bin, e[k] AS lo, e[k + 1] AS hi,
       '(' || CAST(CAST(e[k] AS BIGINT) AS VARCHAR) || ',' || CAST(CAST(e[k + 1] AS BIGINT) AS VARCHAR) || ']' AS label
FROM b, range(1, 64) t(k) WHERE k < len(e)
