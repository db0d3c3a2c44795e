-- The cell table as stored: every row and column, NaN in any double column read as NULL.
SELECT CASE WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND isnan(TRY_CAST(COLUMNS(*) AS DOUBLE)) THEN NULL ELSE COLUMNS(*) END
FROM grid_cells
