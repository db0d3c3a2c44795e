-- Roll-ups of the region, countries, provinces and districts, each from its own cells.
WITH c AS (
  SELECT iso3, adm0_name, adm1_code, adm1_name, adm2_code, adm2_name, if(isnan(maiz_h), NULL, maiz_h) AS maiz_h, if(isnan(maiz_p), NULL, maiz_p) AS maiz_p,
         if(isnan(bmi), NULL, bmi) AS bmi, if(isnan(pn12_tot), NULL, pn12_tot) AS pn12_tot, aez8_clas
  FROM grid_cells
),
m AS (
  SELECT 'region' AS level, 'SSA' AS iso3, CAST(NULL AS INTEGER) AS adm1_code, CAST(NULL AS INTEGER) AS adm2_code, CAST(NULL AS VARCHAR) AS name, count(*) AS n_cells,
         CAST(round_even(CAST(CAST(coalesce((sum((maiz_h) - (maiz_h) % 9.5367431640625E-7) + sum((maiz_h) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS maiz_h,
         CAST(round_even(CAST(CAST(coalesce((sum((maiz_p) - (maiz_p) % 9.5367431640625E-7) + sum((maiz_p) % 9.5367431640625E-7)), 0) / nullif((sum((maiz_h) - (maiz_h) % 9.5367431640625E-7) + sum((maiz_h) % 9.5367431640625E-7)), 0) * 1000 AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS maiz_y,
         CAST(round_even(CAST(CAST((sum((bmi * pn12_tot) - (bmi * pn12_tot) % 9.5367431640625E-7) + sum((bmi * pn12_tot) % 9.5367431640625E-7)) / nullif((sum((CASE WHEN bmi IS NOT NULL THEN pn12_tot END) - (CASE WHEN bmi IS NOT NULL THEN pn12_tot END) % 9.5367431640625E-7) + sum((CASE WHEN bmi IS NOT NULL THEN pn12_tot END) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS bmi
  FROM c
  UNION ALL
  SELECT 'country' AS level, iso3 AS iso3, CAST(NULL AS INTEGER) AS adm1_code, CAST(NULL AS INTEGER) AS adm2_code, CAST(min(adm0_name) AS VARCHAR) AS name, count(*) AS n_cells,
         CAST(round_even(CAST(CAST(coalesce((sum((maiz_h) - (maiz_h) % 9.5367431640625E-7) + sum((maiz_h) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS maiz_h,
         CAST(round_even(CAST(CAST(coalesce((sum((maiz_p) - (maiz_p) % 9.5367431640625E-7) + sum((maiz_p) % 9.5367431640625E-7)), 0) / nullif((sum((maiz_h) - (maiz_h) % 9.5367431640625E-7) + sum((maiz_h) % 9.5367431640625E-7)), 0) * 1000 AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS maiz_y,
         CAST(round_even(CAST(CAST((sum((bmi * pn12_tot) - (bmi * pn12_tot) % 9.5367431640625E-7) + sum((bmi * pn12_tot) % 9.5367431640625E-7)) / nullif((sum((CASE WHEN bmi IS NOT NULL THEN pn12_tot END) - (CASE WHEN bmi IS NOT NULL THEN pn12_tot END) % 9.5367431640625E-7) + sum((CASE WHEN bmi IS NOT NULL THEN pn12_tot END) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS bmi
  FROM c GROUP BY iso3
  UNION ALL
  SELECT 'province' AS level, iso3 AS iso3, CAST(adm1_code AS INTEGER) AS adm1_code, CAST(NULL AS INTEGER) AS adm2_code, CAST(min(adm1_name) AS VARCHAR) AS name, count(*) AS n_cells,
         CAST(round_even(CAST(CAST(coalesce((sum((maiz_h) - (maiz_h) % 9.5367431640625E-7) + sum((maiz_h) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS maiz_h,
         CAST(round_even(CAST(CAST(coalesce((sum((maiz_p) - (maiz_p) % 9.5367431640625E-7) + sum((maiz_p) % 9.5367431640625E-7)), 0) / nullif((sum((maiz_h) - (maiz_h) % 9.5367431640625E-7) + sum((maiz_h) % 9.5367431640625E-7)), 0) * 1000 AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS maiz_y,
         CAST(round_even(CAST(CAST((sum((bmi * pn12_tot) - (bmi * pn12_tot) % 9.5367431640625E-7) + sum((bmi * pn12_tot) % 9.5367431640625E-7)) / nullif((sum((CASE WHEN bmi IS NOT NULL THEN pn12_tot END) - (CASE WHEN bmi IS NOT NULL THEN pn12_tot END) % 9.5367431640625E-7) + sum((CASE WHEN bmi IS NOT NULL THEN pn12_tot END) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS bmi
  FROM c GROUP BY iso3, adm1_code
  UNION ALL
  SELECT 'district' AS level, iso3 AS iso3, CAST(adm1_code AS INTEGER) AS adm1_code, CAST(adm2_code AS INTEGER) AS adm2_code, CAST(min(adm2_name) AS VARCHAR) AS name, count(*) AS n_cells,
         CAST(round_even(CAST(CAST(coalesce((sum((maiz_h) - (maiz_h) % 9.5367431640625E-7) + sum((maiz_h) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS maiz_h,
         CAST(round_even(CAST(CAST(coalesce((sum((maiz_p) - (maiz_p) % 9.5367431640625E-7) + sum((maiz_p) % 9.5367431640625E-7)), 0) / nullif((sum((maiz_h) - (maiz_h) % 9.5367431640625E-7) + sum((maiz_h) % 9.5367431640625E-7)), 0) * 1000 AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS maiz_y,
         CAST(round_even(CAST(CAST((sum((bmi * pn12_tot) - (bmi * pn12_tot) % 9.5367431640625E-7) + sum((bmi * pn12_tot) % 9.5367431640625E-7)) / nullif((sum((CASE WHEN bmi IS NOT NULL THEN pn12_tot END) - (CASE WHEN bmi IS NOT NULL THEN pn12_tot END) % 9.5367431640625E-7) + sum((CASE WHEN bmi IS NOT NULL THEN pn12_tot END) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS bmi
  FROM c GROUP BY iso3, adm1_code, adm2_code
),
d AS (
  SELECT 'region' AS level, 'SSA' AS iso3, CAST(NULL AS INTEGER) AS adm1_code, CAST(NULL AS INTEGER) AS adm2_code, aez8_clas,
         row_number() OVER (ORDER BY count(*) DESC, aez8_clas) AS rn
  FROM c WHERE aez8_clas IS NOT NULL GROUP BY aez8_clas
  UNION ALL
  SELECT 'country' AS level, iso3 AS iso3, CAST(NULL AS INTEGER) AS adm1_code, CAST(NULL AS INTEGER) AS adm2_code, aez8_clas,
         row_number() OVER (PARTITION BY iso3 ORDER BY count(*) DESC, aez8_clas) AS rn
  FROM c WHERE aez8_clas IS NOT NULL GROUP BY iso3, aez8_clas
  UNION ALL
  SELECT 'province' AS level, iso3 AS iso3, CAST(adm1_code AS INTEGER) AS adm1_code, CAST(NULL AS INTEGER) AS adm2_code, aez8_clas,
         row_number() OVER (PARTITION BY iso3, adm1_code ORDER BY count(*) DESC, aez8_clas) AS rn
  FROM c WHERE aez8_clas IS NOT NULL GROUP BY iso3, adm1_code, aez8_clas
  UNION ALL
  SELECT 'district' AS level, iso3 AS iso3, CAST(adm1_code AS INTEGER) AS adm1_code, CAST(adm2_code AS INTEGER) AS adm2_code, aez8_clas,
         row_number() OVER (PARTITION BY iso3, adm1_code, adm2_code ORDER BY count(*) DESC, aez8_clas) AS rn
  FROM c WHERE aez8_clas IS NOT NULL GROUP BY iso3, adm1_code, adm2_code, aez8_clas
)
SELECT m.*, d.aez8_clas FROM m LEFT JOIN d
  ON d.rn = 1 AND m.level = d.level AND m.iso3 = d.iso3 AND m.adm1_code IS NOT DISTINCT FROM d.adm1_code AND m.adm2_code IS NOT DISTINCT FROM d.adm2_code
