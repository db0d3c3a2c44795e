-- Class layers of every cell as 0-based positions in the catalog labels, 255 when missing or unlisted.
WITH k AS (
  SELECT var_code, list_filter(list_transform(string_split(class_labels, '|'), lambda s: trim(s)), lambda s: s <> '') AS labels
  FROM indicator_catalog
)
SELECT cell_id,
  CAST(coalesce(nullif(list_position((SELECT labels FROM k WHERE var_code = 'aez5_clas'), aez5_clas), 0) - 1, 255) AS INTEGER) AS aez5_code,
  CAST(coalesce(nullif(list_position((SELECT labels FROM k WHERE var_code = 'aez8_clas'), aez8_clas), 0) - 1, 255) AS INTEGER) AS aez8_code,
  CAST(coalesce(nullif(list_position((SELECT labels FROM k WHERE var_code = 'fs_2012_tx'), fs_2012_tx), 0) - 1, 255) AS INTEGER) AS fs_2012_code
FROM grid_cells
