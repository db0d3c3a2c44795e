-- Monthly means per country.
WITH c AS (
  SELECT iso3, if(isnan(pre_01), NULL, pre_01) AS pre_01, if(isnan(tmp_01), NULL, tmp_01) AS tmp_01, if(isnan(pet_01), NULL, pet_01) AS pet_01, if(isnan(pre_02), NULL, pre_02) AS pre_02, if(isnan(tmp_02), NULL, tmp_02) AS tmp_02, if(isnan(pet_02), NULL, pet_02) AS pet_02, if(isnan(pre_03), NULL, pre_03) AS pre_03, if(isnan(tmp_03), NULL, tmp_03) AS tmp_03, if(isnan(pet_03), NULL, pet_03) AS pet_03, if(isnan(pre_04), NULL, pre_04) AS pre_04, if(isnan(tmp_04), NULL, tmp_04) AS tmp_04, if(isnan(pet_04), NULL, pet_04) AS pet_04, if(isnan(pre_05), NULL, pre_05) AS pre_05, if(isnan(tmp_05), NULL, tmp_05) AS tmp_05, if(isnan(pet_05), NULL, pet_05) AS pet_05, if(isnan(pre_06), NULL, pre_06) AS pre_06, if(isnan(tmp_06), NULL, tmp_06) AS tmp_06, if(isnan(pet_06), NULL, pet_06) AS pet_06, if(isnan(pre_07), NULL, pre_07) AS pre_07, if(isnan(tmp_07), NULL, tmp_07) AS tmp_07, if(isnan(pet_07), NULL, pet_07) AS pet_07, if(isnan(pre_08), NULL, pre_08) AS pre_08, if(isnan(tmp_08), NULL, tmp_08) AS tmp_08, if(isnan(pet_08), NULL, pet_08) AS pet_08, if(isnan(pre_09), NULL, pre_09) AS pre_09, if(isnan(tmp_09), NULL, tmp_09) AS tmp_09, if(isnan(pet_09), NULL, pet_09) AS pet_09, if(isnan(pre_10), NULL, pre_10) AS pre_10, if(isnan(tmp_10), NULL, tmp_10) AS tmp_10, if(isnan(pet_10), NULL, pet_10) AS pet_10, if(isnan(pre_11), NULL, pre_11) AS pre_11, if(isnan(tmp_11), NULL, tmp_11) AS tmp_11, if(isnan(pet_11), NULL, pet_11) AS pet_11, if(isnan(pre_12), NULL, pre_12) AS pre_12, if(isnan(tmp_12), NULL, tmp_12) AS tmp_12, if(isnan(pet_12), NULL, pet_12) AS pet_12
  FROM grid_cells
),
m AS (
  SELECT iso3, CAST(round_even(CAST(CAST((sum((pre_01) - (pre_01) % 9.5367431640625E-7) + sum((pre_01) % 9.5367431640625E-7)) / count(pre_01) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS pre_01, CAST(round_even(CAST(CAST((sum((tmp_01) - (tmp_01) % 9.5367431640625E-7) + sum((tmp_01) % 9.5367431640625E-7)) / count(tmp_01) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS tmp_01, CAST(round_even(CAST(CAST((sum((pet_01) - (pet_01) % 9.5367431640625E-7) + sum((pet_01) % 9.5367431640625E-7)) / count(pet_01) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS pet_01, CAST(round_even(CAST(CAST((sum((pre_02) - (pre_02) % 9.5367431640625E-7) + sum((pre_02) % 9.5367431640625E-7)) / count(pre_02) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS pre_02, CAST(round_even(CAST(CAST((sum((tmp_02) - (tmp_02) % 9.5367431640625E-7) + sum((tmp_02) % 9.5367431640625E-7)) / count(tmp_02) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS tmp_02, CAST(round_even(CAST(CAST((sum((pet_02) - (pet_02) % 9.5367431640625E-7) + sum((pet_02) % 9.5367431640625E-7)) / count(pet_02) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS pet_02, CAST(round_even(CAST(CAST((sum((pre_03) - (pre_03) % 9.5367431640625E-7) + sum((pre_03) % 9.5367431640625E-7)) / count(pre_03) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS pre_03, CAST(round_even(CAST(CAST((sum((tmp_03) - (tmp_03) % 9.5367431640625E-7) + sum((tmp_03) % 9.5367431640625E-7)) / count(tmp_03) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS tmp_03, CAST(round_even(CAST(CAST((sum((pet_03) - (pet_03) % 9.5367431640625E-7) + sum((pet_03) % 9.5367431640625E-7)) / count(pet_03) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS pet_03, CAST(round_even(CAST(CAST((sum((pre_04) - (pre_04) % 9.5367431640625E-7) + sum((pre_04) % 9.5367431640625E-7)) / count(pre_04) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS pre_04, CAST(round_even(CAST(CAST((sum((tmp_04) - (tmp_04) % 9.5367431640625E-7) + sum((tmp_04) % 9.5367431640625E-7)) / count(tmp_04) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS tmp_04, CAST(round_even(CAST(CAST((sum((pet_04) - (pet_04) % 9.5367431640625E-7) + sum((pet_04) % 9.5367431640625E-7)) / count(pet_04) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS pet_04, CAST(round_even(CAST(CAST((sum((pre_05) - (pre_05) % 9.5367431640625E-7) + sum((pre_05) % 9.5367431640625E-7)) / count(pre_05) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS pre_05, CAST(round_even(CAST(CAST((sum((tmp_05) - (tmp_05) % 9.5367431640625E-7) + sum((tmp_05) % 9.5367431640625E-7)) / count(tmp_05) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS tmp_05, CAST(round_even(CAST(CAST((sum((pet_05) - (pet_05) % 9.5367431640625E-7) + sum((pet_05) % 9.5367431640625E-7)) / count(pet_05) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS pet_05, CAST(round_even(CAST(CAST((sum((pre_06) - (pre_06) % 9.5367431640625E-7) + sum((pre_06) % 9.5367431640625E-7)) / count(pre_06) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS pre_06, CAST(round_even(CAST(CAST((sum((tmp_06) - (tmp_06) % 9.5367431640625E-7) + sum((tmp_06) % 9.5367431640625E-7)) / count(tmp_06) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS tmp_06, CAST(round_even(CAST(CAST((sum((pet_06) - (pet_06) % 9.5367431640625E-7) + sum((pet_06) % 9.5367431640625E-7)) / count(pet_06) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS pet_06, CAST(round_even(CAST(CAST((sum((pre_07) - (pre_07) % 9.5367431640625E-7) + sum((pre_07) % 9.5367431640625E-7)) / count(pre_07) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS pre_07, CAST(round_even(CAST(CAST((sum((tmp_07) - (tmp_07) % 9.5367431640625E-7) + sum((tmp_07) % 9.5367431640625E-7)) / count(tmp_07) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS tmp_07, CAST(round_even(CAST(CAST((sum((pet_07) - (pet_07) % 9.5367431640625E-7) + sum((pet_07) % 9.5367431640625E-7)) / count(pet_07) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS pet_07, CAST(round_even(CAST(CAST((sum((pre_08) - (pre_08) % 9.5367431640625E-7) + sum((pre_08) % 9.5367431640625E-7)) / count(pre_08) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS pre_08, CAST(round_even(CAST(CAST((sum((tmp_08) - (tmp_08) % 9.5367431640625E-7) + sum((tmp_08) % 9.5367431640625E-7)) / count(tmp_08) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS tmp_08, CAST(round_even(CAST(CAST((sum((pet_08) - (pet_08) % 9.5367431640625E-7) + sum((pet_08) % 9.5367431640625E-7)) / count(pet_08) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS pet_08, CAST(round_even(CAST(CAST((sum((pre_09) - (pre_09) % 9.5367431640625E-7) + sum((pre_09) % 9.5367431640625E-7)) / count(pre_09) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS pre_09, CAST(round_even(CAST(CAST((sum((tmp_09) - (tmp_09) % 9.5367431640625E-7) + sum((tmp_09) % 9.5367431640625E-7)) / count(tmp_09) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS tmp_09, CAST(round_even(CAST(CAST((sum((pet_09) - (pet_09) % 9.5367431640625E-7) + sum((pet_09) % 9.5367431640625E-7)) / count(pet_09) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS pet_09, CAST(round_even(CAST(CAST((sum((pre_10) - (pre_10) % 9.5367431640625E-7) + sum((pre_10) % 9.5367431640625E-7)) / count(pre_10) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS pre_10, CAST(round_even(CAST(CAST((sum((tmp_10) - (tmp_10) % 9.5367431640625E-7) + sum((tmp_10) % 9.5367431640625E-7)) / count(tmp_10) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS tmp_10, CAST(round_even(CAST(CAST((sum((pet_10) - (pet_10) % 9.5367431640625E-7) + sum((pet_10) % 9.5367431640625E-7)) / count(pet_10) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS pet_10, CAST(round_even(CAST(CAST((sum((pre_11) - (pre_11) % 9.5367431640625E-7) + sum((pre_11) % 9.5367431640625E-7)) / count(pre_11) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS pre_11, CAST(round_even(CAST(CAST((sum((tmp_11) - (tmp_11) % 9.5367431640625E-7) + sum((tmp_11) % 9.5367431640625E-7)) / count(tmp_11) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS tmp_11, CAST(round_even(CAST(CAST((sum((pet_11) - (pet_11) % 9.5367431640625E-7) + sum((pet_11) % 9.5367431640625E-7)) / count(pet_11) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS pet_11, CAST(round_even(CAST(CAST((sum((pre_12) - (pre_12) % 9.5367431640625E-7) + sum((pre_12) % 9.5367431640625E-7)) / count(pre_12) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS pre_12, CAST(round_even(CAST(CAST((sum((tmp_12) - (tmp_12) % 9.5367431640625E-7) + sum((tmp_12) % 9.5367431640625E-7)) / count(tmp_12) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS tmp_12, CAST(round_even(CAST(CAST((sum((pet_12) - (pet_12) % 9.5367431640625E-7) + sum((pet_12) % 9.5367431640625E-7)) / count(pet_12) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS pet_12
  FROM c GROUP BY iso3
)
SELECT iso3, 1 AS month, pre_01 AS pre, tmp_01 AS tmp, pet_01 AS pet FROM m
UNION ALL
SELECT iso3, 2 AS month, pre_02 AS pre, tmp_02 AS tmp, pet_02 AS pet FROM m
UNION ALL
SELECT iso3, 3 AS month, pre_03 AS pre, tmp_03 AS tmp, pet_03 AS pet FROM m
UNION ALL
SELECT iso3, 4 AS month, pre_04 AS pre, tmp_04 AS tmp, pet_04 AS pet FROM m
UNION ALL
SELECT iso3, 5 AS month, pre_05 AS pre, tmp_05 AS tmp, pet_05 AS pet FROM m
UNION ALL
SELECT iso3, 6 AS month, pre_06 AS pre, tmp_06 AS tmp, pet_06 AS pet FROM m
UNION ALL
SELECT iso3, 7 AS month, pre_07 AS pre, tmp_07 AS tmp, pet_07 AS pet FROM m
UNION ALL
SELECT iso3, 8 AS month, pre_08 AS pre, tmp_08 AS tmp, pet_08 AS pet FROM m
UNION ALL
SELECT iso3, 9 AS month, pre_09 AS pre, tmp_09 AS tmp, pet_09 AS pet FROM m
UNION ALL
SELECT iso3, 10 AS month, pre_10 AS pre, tmp_10 AS tmp, pet_10 AS pet FROM m
UNION ALL
SELECT iso3, 11 AS month, pre_11 AS pre, tmp_11 AS tmp, pet_11 AS pet FROM m
UNION ALL
SELECT iso3, 12 AS month, pre_12 AS pre, tmp_12 AS tmp, pet_12 AS pet FROM m
