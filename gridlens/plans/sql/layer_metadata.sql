-- Catalog metadata of the columns of a summary result, in column order.
WITH cols(position, code) AS (VALUES (1, 'iso3'), (2, 'adm0_name'), (3, 'adm1_name'), (4, 'maiz_h'), (5, 'cass_y'),
                                     (6, 'bmi'), (7, 'aez8_clas'), (8, 'relief'), (9, 'ftpov08_gap230'))
SELECT CAST(position AS INTEGER) AS position, code, var_label AS label, var_desc AS description, unit, cat1, cat2, cat3
FROM cols LEFT JOIN indicator_catalog ON var_code = code
