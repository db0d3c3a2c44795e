"""Raster sinks: dense north-up bands from sparse cells, and ESRI ASCII grids.

Cells are grouped by lattice row, and the gaps between them are filled inside the row, so the largest
unit that a task assembles is one row of pixels. With ``keys`` (such as the country), one plan makes a
raster of its own extent for each key. Values are those of the cells' columns: stored ones, or the
values of zones when :func:`gridlens.operators.zonal.broadcast_zones` put them there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.grid import DEFAULT_GRID, GridSpec
from gridlens.functions.rollups import q, sql_string
from gridlens.operators.legend import CLASS_NODATA, class_position
from gridlens.session import cut_lineage
from gridlens.sources.catalog import Catalog, Indicator

# No-data value of continuous bands.
CONTINUOUS_NODATA = -9999.0

HEADER_LINES = 6


def nodata(indicator: Indicator) -> float:
    return float(CLASS_NODATA) if indicator.is_class else CONTINUOUS_NODATA


def pixel_value(indicator: Indicator, full_precision: bool = False) -> Column:
    """A cell's pixel: the class's position in the catalog, or the number at float32 precision unless asked otherwise."""
    if indicator.is_class:
        value = class_position(indicator.code, indicator.labels).cast("double")
    else:
        value = F.col(indicator.code) if full_precision else F.col(indicator.code).cast("float").cast("double")
    return F.coalesce(value, F.lit(nodata(indicator)))


def dense_rows(cells: DataFrame, catalog: Catalog, layers: Sequence[str], keys: Sequence[str] = (),
               grid: GridSpec = DEFAULT_GRID, full_precision: bool = False) -> DataFrame:
    """``(keys..., band, row, row_min, row_max, col_min, col_max, pixels)``: every row of each key's extent.

    Pixels without a cell hold the band's no-data value. Of several cells in one pixel, the one with
    the smallest ``cell_id`` counts.
    """
    values = [pixel_value(catalog.get(c), full_precision).alias(f"v{k}") for k, c in enumerate(layers)]
    located = cells.select(*keys, grid.row(F.col("y")).alias("row"),
                           F.struct(grid.col(F.col("x")).alias("col"), "cell_id", *values).alias("px"))
    rows = cut_lineage(located.groupBy(*keys, "row").agg(F.sort_array(F.collect_list("px")).alias("px")))
    extents = rows.groupBy(*keys).agg(F.min("row").alias("row_min"), F.max("row").alias("row_max"),
                                      F.min(F.col("px")[0]["col"]).alias("col_min"), F.max(F.element_at("px", -1)["col"]).alias("col_max"))
    every_row = extents.select("*", F.explode(F.sequence("row_min", "row_max")).alias("row"))
    joined = every_row.join(rows, [*keys, "row"], "left")
    bands = []
    for k, code in enumerate(layers):
        none = f"{nodata(catalog.get(code))!r}D"
        # Each cell brings the gap to the one before it; a second cell in a pixel brings nothing.
        filled = (f"flatten(transform(px, (e, i) -> IF(i > 0 AND e.col = px[i - 1].col, array(), concat(array_repeat({none}, "
                  f"e.col - IF(i = 0, col_min, px[i - 1].col + 1)), array(e.v{k})))))")
        pixels = f"concat({filled}, array_repeat({none}, col_max - element_at(px, -1).col))"
        bands.append(f"named_struct('band', {sql_string(code)}, 'pixels', coalesce({pixels}, array_repeat({none}, col_max - col_min + 1)))")
    extent = ["row", "row_min", "row_max", "col_min", "col_max"]
    return joined.selectExpr(*map(q, keys), *extent, f"inline(array({', '.join(bands)}))").select(*keys, "band", *extent, "pixels")


def raster_tiles(cells: DataFrame, catalog: Catalog, layers: Sequence[str], path: str | None = None,
                 grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Dense north-up bands over the cells' extent; written as Parquet when ``path`` is given."""
    out = dense_rows(cells, catalog, layers, grid=grid).select("band", "row", "col_min", "pixels")
    if path is None:
        return out
    out.write.mode("overwrite").partitionBy("band").parquet(path)
    return cells.sparkSession.read.schema(out.schema).parquet(path).select("band", "row", "col_min", "pixels")


def _number_text(v: Column) -> Column:
    """Whole numbers without a decimal point, as no-data values and classes are written."""
    return F.when((v == F.floor(v)) & (F.abs(v) < 1e15), v.cast("long").cast("string")).otherwise(v.cast("string"))


def _write_texts(lines: DataFrame, keys: Sequence[str], order: Sequence[str], path: str) -> None:
    """One text file for each key: the size of a grid is bounded by that of the lattice."""
    lines.repartition(*keys).sortWithinPartitions(*keys, *order).select(*keys, "text") \
        .write.mode("overwrite").partitionBy(*keys).text(path)


def ascii_grids(cells: DataFrame, catalog: Catalog, layers: Sequence[str], path: str, keys: Sequence[str] = (),
                grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """One ESRI ASCII grid per key and layer, each over its own extent.

    Beside the grids, ``<path>_georeference`` holds a world file for each, and ``<path>_classes`` the
    class names with their numbers for each class layer. Returns ``(keys..., layer, line_no, text)``
    read back from the grids.
    """
    files = [*keys, "layer"]
    rows = dense_rows(cells, catalog, layers, keys, grid, full_precision=True).withColumnRenamed("band", "layer")
    size = grid.cellsize
    west, north = F.lit(grid.west) + F.col("col_min") * size, F.lit(grid.north) - F.col("row_min") * size
    none = F.element_at(F.create_map(*[F.lit(v) for c in layers for v in (c, str(int(nodata(catalog.get(c)))))]), F.col("layer"))
    header = F.array(
        F.concat(F.lit("ncols "), F.col("col_max") - F.col("col_min") + 1), F.concat(F.lit("nrows "), F.col("row_max") - F.col("row_min") + 1),
        F.concat(F.lit("xllcorner "), west), F.concat(F.lit("yllcorner "), F.lit(grid.north) - (F.col("row_max") + 1) * size),
        F.lit("cellsize 0.083333333333") if grid == DEFAULT_GRID else F.lit(f"cellsize {size!r}"), F.concat(F.lit("NODATA_value "), none))
    line = F.array(F.array_join(F.transform("pixels", _number_text), " "))
    first = F.col("row") == F.col("row_min")
    lines = rows.select(*files, "row", F.posexplode(F.when(first, F.concat(header, line)).otherwise(line)).alias("_k", "text"))
    _write_texts(lines, files, ["row", "_k"], path)

    corners = cut_lineage(rows.where(first).select(*files, west.alias("west"), north.alias("north")))
    world = F.array(*[v.cast("string") for v in (F.lit(size), F.lit(0.0), F.lit(0.0), F.lit(-size), F.col("west") + size / 2, F.col("north") - size / 2)])
    _write_texts(corners.select(*files, F.posexplode(world).alias("_k", "text")), files, ["_k"], f"{path.rstrip('/')}_georeference")
    names = {c: catalog.get(c).labels or () for c in layers if catalog.get(c).is_class}
    if names:
        listed = [(c, k, f"{k} {label}") for c, labels in names.items() for k, label in enumerate(labels)]
        table = cells.sparkSession.createDataFrame(listed, "layer string, _k int, text string")
        _write_texts(corners.join(F.broadcast(table), "layer"), files, ["_k"], f"{path.rstrip('/')}_classes")
    return read_grid_lines(cells.sparkSession, path, [f"{k} {cells.schema[k].dataType.simpleString()}" for k in keys])


def read_grid_lines(spark: SparkSession, path: str, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., layer, line_no, text)`` of all grids in a folder; ``keys`` as in ``"iso3 string"``."""
    names = [*[k.split()[0] for k in keys], "layer"]
    lines = spark.read.schema(", ".join(["value string", *keys, "layer string"])).text(path)
    # Lines are numbered inside each part of a file, and the parts of a file by where they start.
    lines = lines.select(*names, F.col("_metadata.file_block_start").alias("_part"), F.monotonically_increasing_id().alias("_id"), "value")
    number = F.row_number().over(Window.partitionBy(*names).orderBy("_part", "_id"))
    return lines.select(*names, number.alias("line_no"), F.col("value").alias("text"))


def grid_rows(lines: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """``(keys..., layer, row, col_min, pixels)``: grid lines as numbers, placed on the lattice by their header."""
    files = [c for c in lines.columns if c not in ("line_no", "text")]
    field = lambda name: F.max(F.when(F.split("text", " +")[0] == name, F.split("text", " +")[1].cast("double")))
    places = lines.where(F.col("line_no") <= HEADER_LINES).groupBy(*files).agg(
        field("nrows").alias("_n"), field("xllcorner").alias("_x"), field("yllcorner").alias("_y"))
    row = F.round((F.lit(grid.north) - F.col("_y")) * grid.cells_per_degree - F.col("_n")) + F.col("line_no") - HEADER_LINES - 1
    col = F.round((F.col("_x") - grid.west) * grid.cells_per_degree)
    pixels = F.split("text", " ").cast("array<double>")
    return lines.where(F.col("line_no") > HEADER_LINES).join(places, files).select(
        *files, row.cast("int").alias("row"), col.cast("int").alias("col_min"), pixels.alias("pixels"))
