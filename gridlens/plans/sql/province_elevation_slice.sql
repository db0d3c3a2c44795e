-- Dominant agro-ecological zone, maize area and cassava yield by province and
-- elevation band (integer catalog breaks 300, 500, 1000, 2000, 4500) of QDB.
WITH b AS (
  SELECT *, CASE WHEN e <= 300 THEN NULL WHEN e <= 500 THEN 1 WHEN e <= 1000 THEN 2
                 WHEN e <= 2000 THEN 3 WHEN e <= 4500 THEN 4 END AS elevation_bin
  FROM (SELECT *, if(isnan(elevation), NULL, elevation) AS e FROM grid_cells WHERE iso3 = 'QDB')
), m AS (
  SELECT iso3, adm0_name, adm1_name, elevation_bin,
         coalesce((sum((if(isnan(maiz_h), NULL, maiz_h)) - (if(isnan(maiz_h), NULL, maiz_h)) % 9.5367431640625E-7) + sum((if(isnan(maiz_h), NULL, maiz_h)) % 9.5367431640625E-7)), 0) AS maiz_h,
         coalesce((sum((if(isnan(cass_p), NULL, cass_p)) - (if(isnan(cass_p), NULL, cass_p)) % 9.5367431640625E-7) + sum((if(isnan(cass_p), NULL, cass_p)) % 9.5367431640625E-7)), 0) / nullif((sum((if(isnan(cass_h), NULL, cass_h)) - (if(isnan(cass_h), NULL, cass_h)) % 9.5367431640625E-7) + sum((if(isnan(cass_h), NULL, cass_h)) % 9.5367431640625E-7)), 0) * 1000 AS cass_y
  FROM b GROUP BY ALL
), z AS (
  SELECT iso3, adm0_name, adm1_name, elevation_bin, aez5_clas FROM b WHERE aez5_clas IS NOT NULL
  GROUP BY iso3, adm0_name, adm1_name, elevation_bin, aez5_clas
  QUALIFY row_number() OVER (PARTITION BY iso3, adm0_name, adm1_name, elevation_bin
                             ORDER BY count(*) DESC, aez5_clas) = 1
)
SELECT m.iso3, m.adm0_name, m.adm1_name, m.elevation_bin, z.aez5_clas,
       CAST(round_even(CAST(CAST(maiz_h AS VARCHAR) AS DECIMAL(38, 10)), 0) AS DOUBLE) AS maiz_h,
       CAST(round_even(CAST(CAST(cass_y AS VARCHAR) AS DECIMAL(38, 10)), 0) AS DOUBLE) AS cass_y
FROM m LEFT JOIN z ON m.iso3 = z.iso3 AND m.adm0_name = z.adm0_name AND m.adm1_name = z.adm1_name
  AND m.elevation_bin IS NOT DISTINCT FROM z.elevation_bin
