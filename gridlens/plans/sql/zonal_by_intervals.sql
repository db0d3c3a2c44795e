-- Banana area, dominant zone and mean temperature by province and catalog elevation interval.
WITH c AS (
  SELECT adm1_name, if(isnan(bana_h), NULL, bana_h) AS bana_h, aez8_clas, if(isnan(tmp_mean), NULL, tmp_mean) AS tmp_mean, CASE WHEN if(isnan(elevation), NULL, elevation) <= 300 THEN NULL WHEN if(isnan(elevation), NULL, elevation) <= 500 THEN 1 WHEN if(isnan(elevation), NULL, elevation) <= 1000 THEN 2 WHEN if(isnan(elevation), NULL, elevation) <= 2000 THEN 3 WHEN if(isnan(elevation), NULL, elevation) <= 4500 THEN 4 END AS elevation_bin
  FROM grid_cells
),
m AS (
  SELECT adm1_name, elevation_bin, CAST(round_even(CAST(CAST(coalesce((sum((bana_h) - (bana_h) % 9.5367431640625E-7) + sum((bana_h) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS bana_h, CAST(round_even(CAST(CAST((sum((tmp_mean) - (tmp_mean) % 9.5367431640625E-7) + sum((tmp_mean) % 9.5367431640625E-7)) / count(tmp_mean) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS tmp_mean
  FROM c GROUP BY adm1_name, elevation_bin
),
d_aez8_clas AS (
  SELECT adm1_name, elevation_bin, aez8_clas FROM (
    SELECT adm1_name, elevation_bin, aez8_clas, row_number() OVER (PARTITION BY adm1_name, elevation_bin ORDER BY count(*) DESC, aez8_clas) AS rn
    FROM c WHERE aez8_clas IS NOT NULL GROUP BY adm1_name, elevation_bin, aez8_clas
  ) WHERE rn = 1
)
SELECT m.adm1_name, m.elevation_bin, CASE m.elevation_bin WHEN 1 THEN '(300,500]' WHEN 2 THEN '(500,1000]' WHEN 3 THEN '(1000,2000]' WHEN 4 THEN '(2000,4500]' END AS bin_label, m.bana_h, d_aez8_clas.aez8_clas, m.tmp_mean
FROM m
  LEFT JOIN d_aez8_clas ON m.adm1_name IS NOT DISTINCT FROM d_aez8_clas.adm1_name AND m.elevation_bin IS NOT DISTINCT FROM d_aez8_clas.elevation_bin
