-- Each QDB cell with its district's sorghum area, yield and dominant zone.
WITH c AS (
  SELECT cell_id, x, y, iso3, adm2_code, if(isnan(sorg_h), NULL, sorg_h) AS sorg_h,
         if(isnan(sorg_p), NULL, sorg_p) AS sorg_p, aez5_clas
  FROM grid_cells WHERE iso3 = 'QDB'
),
m AS (
  SELECT iso3, adm2_code,
         CAST(round_even(CAST(CAST(coalesce((sum((sorg_h) - (sorg_h) % 9.5367431640625E-7) + sum((sorg_h) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS sorg_h,
         CAST(round_even(CAST(CAST(coalesce((sum((sorg_p) - (sorg_p) % 9.5367431640625E-7) + sum((sorg_p) % 9.5367431640625E-7)), 0) / nullif((sum((sorg_h) - (sorg_h) % 9.5367431640625E-7) + sum((sorg_h) % 9.5367431640625E-7)), 0) * 1000 AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS sorg_y
  FROM c GROUP BY iso3, adm2_code
),
d AS (
  SELECT iso3, adm2_code, aez5_clas FROM (
    SELECT iso3, adm2_code, aez5_clas, row_number() OVER (PARTITION BY iso3, adm2_code ORDER BY count(*) DESC, aez5_clas) AS rn
    FROM c WHERE aez5_clas IS NOT NULL GROUP BY iso3, adm2_code, aez5_clas
  ) WHERE rn = 1
)
SELECT c.cell_id, c.x, c.y, c.iso3, c.adm2_code, m.sorg_h, m.sorg_y, d.aez5_clas
FROM c JOIN m ON c.iso3 = m.iso3 AND c.adm2_code = m.adm2_code
  LEFT JOIN d ON c.iso3 = d.iso3 AND c.adm2_code = d.adm2_code
