-- Published indicators whose code or categories (not label) match 'irrigat', case-free.
SELECT CAST(row_number() OVER (ORDER BY cat1 NULLS FIRST, cat2 NULLS FIRST, cat3 NULLS FIRST,
                                        var_label NULLS FIRST, var_code NULLS FIRST) AS INTEGER) AS position,
       cat1 AS category, cat2 AS subcategory, cat3 AS item, var_code AS code, var_label AS label
FROM indicator_catalog
WHERE published AND (coalesce(regexp_matches(var_code, 'irrigat', 'i'), false)
  OR coalesce(regexp_matches(cat1, 'irrigat', 'i'), false) OR coalesce(regexp_matches(cat2, 'irrigat', 'i'), false)
  OR coalesce(regexp_matches(cat3, 'irrigat', 'i'), false))
