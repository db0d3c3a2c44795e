-- Display records of published indicators.
SELECT var_code AS code, var_label AS label,
       CASE WHEN year_end IS NOT NULL THEN CAST(year AS VARCHAR) || ' - ' || CAST(year_end AS VARCHAR)
            ELSE CAST(year AS VARCHAR) END AS period,
       coalesce(sources, source_mini) AS source,
       CASE WHEN var_desc IS NOT NULL THEN var_title || '. ' || var_desc ELSE var_title END AS description,
       CASE WHEN gen_raster THEN 'https://data.example.org/' || lower(var_code) END AS url,
       CASE WHEN gen_raster THEN 'https://maps.example.org/services/' || mxd_name || '/MapServer/WMSServer' END AS wms,
       owner AS contact, citation, DATE '2026-12-31' AS downloaded_on
FROM indicator_catalog WHERE published
