-- Cells of QDB and QHX.
SELECT cell_id, iso3, adm0_name FROM grid_cells WHERE iso3 IN ('QDB', 'QHX')
