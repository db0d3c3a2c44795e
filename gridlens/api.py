"""One entry point for requests: geometry, table, map, statistics or file output.

``query`` routes in this order: a geometry (``wkt``) selects cells and rolls
them up per geometry and country; otherwise the output kind picks a zonal
table, map-ready cells, a distribution summary or a written file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import wkt as wkt_text
from gridlens.operators import distribution, geometry, legend
from gridlens.operators.filters import UNASSIGNED_NAME, check_country_codes, country_list, select_layers
from gridlens.operators.zonal import broadcast_zones, select_cells, summarise
from gridlens.sinks import raster, tables
from gridlens.session import cut_lineage
from gridlens.sources.catalog import Catalog
from gridlens.sources.cell_store import read_store
from gridlens.sources.tables import read_cells, read_country_names

OUTPUTS = ("table", "cells", "map", "stats", "csv", "json", "geojson", "raster", "asc")


def query(spark: SparkSession, data_dir: str, var: Sequence[str], iso3=None, by: Sequence = (),
          ids=None, wkt=None, output: str = "table", path: str | None = None, collapse: bool = True,
          store: str | None = None) -> DataFrame:
    """Answer one request over the cell table in ``data_dir``.

    Without zones, a cell list or a geometry the answer is the cells themselves. Zones make it one row
    per zone, or with ``collapse=False`` the cells with their zones' values; a cell list makes it one row.
    ``wkt`` is a WKT string or a DataFrame ``(geom_id, wkt)``; ``by`` lists
    zones; ``iso3`` lists countries (``None`` or the region code for all);
    ``ids`` is a cell list overriding ``iso3``. ``store`` names a cell store to read instead of the
    cell table; a request for some countries then reads only theirs. A combination of arguments that
    cannot be answered raises ValueError.
    """
    if not var:
        raise ValueError("at least one indicator is required")
    if output not in OUTPUTS:
        raise ValueError(f"unknown output kind {output!r}; expected one of {OUTPUTS}")
    cells = read_store(spark, store) if store else read_cells(spark, data_dir)
    catalog = Catalog.load(spark, data_dir)
    if output in ("csv", "json", "geojson", "raster", "asc") and path is None:
        raise ValueError(f"output {output!r} needs a path")
    if by and output in ("cells", "map"):
        raise ValueError(f"output {output!r} has no zones; leave out 'by'")
    if output == "stats" and (classes := [v for v in var if catalog.get(v).is_class]):
        raise ValueError(f"class layers have no distribution: {classes}")
    if ids is None and (codes := country_list(iso3)):
        check_country_codes(codes, read_country_names(spark, data_dir).select("iso3").unionByName(cells.select("iso3")))
    selected, _ = select_cells(cells, iso3, ids)
    if wkt is not None:
        if output not in ("table", "csv", "json"):
            raise ValueError(f"output {output!r} cannot be made for geometries")
        shapes = wkt if isinstance(wkt, DataFrame) else spark.createDataFrame([(1, wkt)], "geom_id long, wkt string")
        selection = geometry.geometry_cells(cut_lineage(wkt_text.parse(shapes)), cells)
        out = geometry.summarise_selection(selected, catalog, selection, var, by=by)
        return out if output == "table" else _write(out, output, path)
    if output == "cells":
        return select_layers(selected, catalog, var)
    if output == "map":
        return legend.map_layer(selected.where(F.col("adm1_name") != UNASSIGNED_NAME), catalog, var)
    if output == "stats":
        zones = summarise(cells, catalog, var, by=by, countries=iso3, ids=ids) if by else selected
        return distribution.describe(zones, list(var))
    if output in ("raster", "asc", "geojson"):
        # Spatial files keep the cells; with zones, each cell carries its zone's values.
        placed = broadcast_zones(cells, catalog, var, by=by, countries=iso3, ids=ids) if by else selected
        if output == "raster":
            return raster.raster_tiles(placed, catalog, var, path)
        if output == "asc":
            return raster.ascii_grids(placed, catalog, var, path)
        placed = placed if by else select_layers(placed, catalog, var)
        return tables.write_point_features(placed, path, [c for c in placed.columns if c not in ("x", "y")])
    if not by and ids is None:
        out = select_layers(selected, catalog, var)
    elif by and not collapse:
        out = broadcast_zones(cells, catalog, var, by=by, countries=iso3, ids=ids)
    else:
        out = summarise(cells, catalog, var, by=by, countries=iso3, ids=ids)
    return out if output == "table" else _write(out, output, path)


def _write(out: DataFrame, output: str, path: str) -> DataFrame:
    return tables.write_csv(out, path) if output == "csv" else tables.write_json_lines(out, path)
