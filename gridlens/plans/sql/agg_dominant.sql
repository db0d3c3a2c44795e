-- Most frequent class per province, ties to the smallest class.
WITH c AS (
  SELECT iso3, adm1_code, aez5_clas, aez16_clas, fs_2012_tx
  FROM grid_cells
),
m AS (
  SELECT iso3, adm1_code
  FROM c GROUP BY iso3, adm1_code
),
d_aez5_clas AS (
  SELECT iso3, adm1_code, aez5_clas FROM (
    SELECT iso3, adm1_code, aez5_clas, row_number() OVER (PARTITION BY iso3, adm1_code ORDER BY count(*) DESC, aez5_clas) AS rn
    FROM c WHERE aez5_clas IS NOT NULL GROUP BY iso3, adm1_code, aez5_clas
  ) WHERE rn = 1
),
d_aez16_clas AS (
  SELECT iso3, adm1_code, aez16_clas FROM (
    SELECT iso3, adm1_code, aez16_clas, row_number() OVER (PARTITION BY iso3, adm1_code ORDER BY count(*) DESC, aez16_clas) AS rn
    FROM c WHERE aez16_clas IS NOT NULL GROUP BY iso3, adm1_code, aez16_clas
  ) WHERE rn = 1
),
d_fs_2012_tx AS (
  SELECT iso3, adm1_code, fs_2012_tx FROM (
    SELECT iso3, adm1_code, fs_2012_tx, row_number() OVER (PARTITION BY iso3, adm1_code ORDER BY count(*) DESC, fs_2012_tx) AS rn
    FROM c WHERE fs_2012_tx IS NOT NULL GROUP BY iso3, adm1_code, fs_2012_tx
  ) WHERE rn = 1
)
SELECT m.iso3, m.adm1_code, d_aez5_clas.aez5_clas, d_aez16_clas.aez16_clas, d_fs_2012_tx.fs_2012_tx
FROM m
  LEFT JOIN d_aez5_clas ON m.iso3 IS NOT DISTINCT FROM d_aez5_clas.iso3 AND m.adm1_code IS NOT DISTINCT FROM d_aez5_clas.adm1_code
  LEFT JOIN d_aez16_clas ON m.iso3 IS NOT DISTINCT FROM d_aez16_clas.iso3 AND m.adm1_code IS NOT DISTINCT FROM d_aez16_clas.adm1_code
  LEFT JOIN d_fs_2012_tx ON m.iso3 IS NOT DISTINCT FROM d_fs_2012_tx.iso3 AND m.adm1_code IS NOT DISTINCT FROM d_fs_2012_tx.adm1_code
