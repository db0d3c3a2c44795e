-- Typed catalog records with pipe-delimited lists split, items trimmed, empty items dropped.
SELECT var_code AS code, type, dec, upper(agg_type) AS rollup_kind, agg_fun AS rollup_formula,
       list_transform(list_filter(list_transform(string_split(class_breaks, '|'), lambda s: trim(s)), lambda s: s <> ''),
                      lambda s: CAST(s AS DOUBLE)) AS breaks,
       list_filter(list_transform(string_split(class_labels, '|'), lambda s: trim(s)), lambda s: s <> '') AS labels,
       list_filter(list_transform(string_split(class_colors, '|'), lambda s: trim(s)), lambda s: s <> '') AS colors,
       published, is_product, gen_raster, cat1, cat2, cat3, var_label, unit, version
FROM indicator_catalog
