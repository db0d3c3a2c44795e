-- Maize area, cassava yield, weighted bmi, dominant zone and population by district of QDB.
WITH c AS (
  SELECT iso3, adm0_name, adm1_name, adm2_name, if(isnan(maiz_h), NULL, maiz_h) AS maiz_h, cass_p, if(isnan(cass_h), NULL, cass_h) AS cass_h, if(isnan(bmi), NULL, bmi) AS bmi, if(isnan(pn12_tot), NULL, pn12_tot) AS pn12_tot, aez8_clas
  FROM grid_cells WHERE iso3 = 'QDB'
),
m AS (
  SELECT iso3, adm0_name, adm1_name, adm2_name, CAST(round_even(CAST(CAST(coalesce((sum((maiz_h) - (maiz_h) % 9.5367431640625E-7) + sum((maiz_h) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS maiz_h, CAST(round_even(CAST(CAST(coalesce((sum((cass_p) - (cass_p) % 9.5367431640625E-7) + sum((cass_p) % 9.5367431640625E-7)), 0) / nullif((sum((cass_h) - (cass_h) % 9.5367431640625E-7) + sum((cass_h) % 9.5367431640625E-7)), 0) * 1000 AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS cass_y, CAST(round_even(CAST(CAST((sum((bmi * pn12_tot) - (bmi * pn12_tot) % 9.5367431640625E-7) + sum((bmi * pn12_tot) % 9.5367431640625E-7)) / nullif((sum((CASE WHEN bmi IS NOT NULL THEN pn12_tot END) - (CASE WHEN bmi IS NOT NULL THEN pn12_tot END) % 9.5367431640625E-7) + sum((CASE WHEN bmi IS NOT NULL THEN pn12_tot END) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS bmi, CAST(round_even(CAST(CAST(coalesce((sum((pn12_tot) - (pn12_tot) % 9.5367431640625E-7) + sum((pn12_tot) % 9.5367431640625E-7)), 0) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) AS pn12_tot
  FROM c GROUP BY iso3, adm0_name, adm1_name, adm2_name
),
d_aez8_clas AS (
  SELECT iso3, adm0_name, adm1_name, adm2_name, aez8_clas FROM (
    SELECT iso3, adm0_name, adm1_name, adm2_name, aez8_clas, row_number() OVER (PARTITION BY iso3, adm0_name, adm1_name, adm2_name ORDER BY count(*) DESC, aez8_clas) AS rn
    FROM c WHERE aez8_clas IS NOT NULL GROUP BY iso3, adm0_name, adm1_name, adm2_name, aez8_clas
  ) WHERE rn = 1
)
SELECT m.iso3, m.adm0_name, m.adm1_name, m.adm2_name, m.maiz_h, m.cass_y, m.bmi, d_aez8_clas.aez8_clas, m.pn12_tot
FROM m
  LEFT JOIN d_aez8_clas ON m.iso3 IS NOT DISTINCT FROM d_aez8_clas.iso3 AND m.adm0_name IS NOT DISTINCT FROM d_aez8_clas.adm0_name AND m.adm1_name IS NOT DISTINCT FROM d_aez8_clas.adm1_name AND m.adm2_name IS NOT DISTINCT FROM d_aez8_clas.adm2_name
