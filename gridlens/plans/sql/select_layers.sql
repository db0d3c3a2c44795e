-- Cells of QDB and QHX with maize area, cassava yield (the cell's own) and AEZ8 class.
SELECT cell_id, x, y, iso3, adm0_name, adm1_code, adm1_name, adm2_code, adm2_name,
       CAST(round_even(CAST(CAST(if(isnan(maiz_h), NULL, maiz_h) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS maiz_h,
       CAST(round_even(CAST(CAST(if(isnan(cass_y), NULL, cass_y) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS cass_y,
       aez8_clas
FROM grid_cells WHERE iso3 IN ('QDB', 'QHX')
