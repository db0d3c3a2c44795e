-- Catalog intervals of elevation (300, 500, 1000, 2000, 4500) and growing period for every cell.
SELECT cell_id,
  CASE WHEN if(isnan(elevation), NULL, elevation) <= 300 THEN NULL WHEN if(isnan(elevation), NULL, elevation) <= 500 THEN 1
       WHEN if(isnan(elevation), NULL, elevation) <= 1000 THEN 2 WHEN if(isnan(elevation), NULL, elevation) <= 2000 THEN 3
       WHEN if(isnan(elevation), NULL, elevation) <= 4500 THEN 4 END AS elevation_bin,
  CASE WHEN if(isnan(lgp_avg), NULL, lgp_avg) <= 0 THEN NULL WHEN if(isnan(lgp_avg), NULL, lgp_avg) <= 60 THEN 1
       WHEN if(isnan(lgp_avg), NULL, lgp_avg) <= 90 THEN 2 WHEN if(isnan(lgp_avg), NULL, lgp_avg) <= 120 THEN 3
       WHEN if(isnan(lgp_avg), NULL, lgp_avg) <= 150 THEN 4 WHEN if(isnan(lgp_avg), NULL, lgp_avg) <= 180 THEN 5
       WHEN if(isnan(lgp_avg), NULL, lgp_avg) <= 210 THEN 6 WHEN if(isnan(lgp_avg), NULL, lgp_avg) <= 270 THEN 7
       WHEN if(isnan(lgp_avg), NULL, lgp_avg) <= 365 THEN 8 END AS lgp_avg_bin
FROM grid_cells
