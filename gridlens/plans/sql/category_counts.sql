-- Indicators per category and subcategory, all rows and published rows.
SELECT cat1, cat2, count(*) AS n, count(*) FILTER (WHERE published) AS n_published
FROM indicator_catalog GROUP BY cat1, cat2
