-- Published release-r2.5 indicators with a raster that match 'rice' or 'temperature'.
SELECT var_code AS code, var_label AS label, version, gen_raster
FROM indicator_catalog
WHERE published AND version = 'r2.5' AND gen_raster AND (
  coalesce(regexp_matches(var_code, 'rice', 'i'), false) OR coalesce(regexp_matches(var_label, 'rice', 'i'), false)
  OR coalesce(regexp_matches(cat1, 'rice', 'i'), false) OR coalesce(regexp_matches(cat2, 'rice', 'i'), false)
  OR coalesce(regexp_matches(cat3, 'rice', 'i'), false)
  OR coalesce(regexp_matches(var_code, 'temperature', 'i'), false) OR coalesce(regexp_matches(var_label, 'temperature', 'i'), false)
  OR coalesce(regexp_matches(cat1, 'temperature', 'i'), false) OR coalesce(regexp_matches(cat2, 'temperature', 'i'), false)
  OR coalesce(regexp_matches(cat3, 'temperature', 'i'), false))
