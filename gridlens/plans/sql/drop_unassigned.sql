-- Cells of QDB that belong to a province and a district.
SELECT cell_id, adm1_code, adm2_code FROM grid_cells
WHERE iso3 = 'QDB' AND adm1_name <> 'buffer gridcell' AND adm1_code <> 0 AND adm2_code <> 0
