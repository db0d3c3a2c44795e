"""gridlens: catalog-driven analytics over gridded indicator tables on Spark.

A cell table holds one row per grid cell and one column per indicator. An
indicator catalog states how each indicator rolls up over a zone (sum, mean,
ratio of sums, weighted mean, dominant class or a custom aggregate), how it is
binned when used as a zone and how results are rounded. Users name indicators
and zones; gridlens builds the Spark plan.

Subpackages:

* ``sources``   -- readers for the cell table, catalog, country names, shapes
                   and cell lists; the checked, partitioned cell store.
* ``functions`` -- column expressions: roll-ups, bins, rounding, lattice
                   index, WKT parsing, round-number breaks, class codes.
* ``operators`` -- DataFrame -> DataFrame operators: zonal summaries,
                   filters, geometry selection, ranking, similarity,
                   distributions, legends, catalog search.
* ``sinks``     -- CSV, JSON Lines, GeoJSON, labelled Parquet, raster tiles,
                   ASCII grids and data packages.
* ``plans``     -- ready-made jobs taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
