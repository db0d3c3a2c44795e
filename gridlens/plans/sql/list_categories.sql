-- Published indicators with category, subcategory and item, in catalog order.
SELECT CAST(row_number() OVER (ORDER BY cat1 NULLS FIRST, cat2 NULLS FIRST, cat3 NULLS FIRST,
                                        var_label NULLS FIRST, var_code NULLS FIRST) AS INTEGER) AS position,
       cat1 AS category, cat2 AS subcategory, cat3 AS item, var_code AS code, var_label AS label
FROM indicator_catalog WHERE published
