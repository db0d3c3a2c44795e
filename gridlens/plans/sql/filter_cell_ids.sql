-- Cells of the second user list, whatever their country.
SELECT cell_id, iso3,
       CAST(round_even(CAST(CAST(if(isnan(maiz_h), NULL, maiz_h) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS maiz_h
FROM grid_cells
WHERE cell_id IN (SELECT cell_id FROM cell_picks
                  WHERE pick_id = (SELECT DISTINCT pick_id FROM cell_picks ORDER BY pick_id LIMIT 1 OFFSET 1))
