-- Country codes and names, with names from the cells for codes the lookup lacks.
WITH n AS (SELECT DISTINCT iso3, name FROM country_names),
g AS (SELECT DISTINCT iso3, adm0_name AS name FROM grid_cells WHERE iso3 NOT IN (SELECT iso3 FROM country_names)),
a AS (SELECT * FROM n UNION ALL SELECT * FROM g)
SELECT iso3, name, iso3 IN (SELECT iso3 FROM grid_cells) AS has_cells FROM a
