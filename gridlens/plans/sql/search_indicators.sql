-- Published indicators whose code, label or categories match 'yield' or '^pre_', case-free.
SELECT CAST(row_number() OVER (ORDER BY cat1 NULLS FIRST, cat2 NULLS FIRST, cat3 NULLS FIRST,
                                        var_label NULLS FIRST, var_code NULLS FIRST) AS INTEGER) AS position,
       var_code AS code, var_label AS label, unit, type,
       CASE WHEN year_end IS NOT NULL THEN CAST(year AS VARCHAR) || ' - ' || CAST(year_end AS VARCHAR)
            ELSE CAST(year AS VARCHAR) END AS period,
       cat1, cat2, cat3, version
FROM indicator_catalog
WHERE published AND (
  coalesce(regexp_matches(var_code, 'yield', 'i'), false) OR coalesce(regexp_matches(var_label, 'yield', 'i'), false)
  OR coalesce(regexp_matches(cat1, 'yield', 'i'), false) OR coalesce(regexp_matches(cat2, 'yield', 'i'), false)
  OR coalesce(regexp_matches(cat3, 'yield', 'i'), false)
  OR coalesce(regexp_matches(var_code, '^pre_', 'i'), false) OR coalesce(regexp_matches(var_label, '^pre_', 'i'), false)
  OR coalesce(regexp_matches(cat1, '^pre_', 'i'), false) OR coalesce(regexp_matches(cat2, '^pre_', 'i'), false)
  OR coalesce(regexp_matches(cat3, '^pre_', 'i'), false))
