"""GeoTIFF tiles: fixed-size pieces of the lattice, written by the executors as single-band images.

Cells are grouped by layer and tile, so a task holds one tile of pixels at a time. The files are written
by a Spark data source: every task puts its tiles under names of its own, and they move to their places
only when all tasks are done, so a retried or failed task leaves no half tile behind.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from gridlens.functions.grid import DEFAULT_GRID, GridSpec
from gridlens.functions.rollups import sql_string
from gridlens.sinks.raster import nodata, pixel_value
from gridlens.sources.catalog import Catalog

TILE_PIXELS = 256

# TIFF field types: struct code and size in bytes.
_TYPES = {2: ("s", 1), 3: ("H", 2), 4: ("I", 4), 12: ("d", 8)}
# Tag numbers of the TIFF and GeoTIFF formats.
WIDTH, HEIGHT, BITS, COMPRESSION, PHOTOMETRIC, DESCRIPTION, STRIP_OFFSETS, SAMPLES, ROWS_PER_STRIP, STRIP_BYTES = (
    256, 257, 258, 259, 262, 270, 273, 277, 278, 279)
COLOR_MAP, SAMPLE_FORMAT, PIXEL_SCALE, TIE_POINT, GEO_KEYS, NODATA = 320, 339, 33550, 33922, 34735, 42113
# Geographic coordinates in degrees, pixels as areas, EPSG:4326: (key, location, count, value) after the header.
GEO_KEY_VALUES = [1, 1, 0, 3, 1024, 0, 1, 2, 1025, 0, 1, 1, 2048, 0, 1, 4326]


def encode(pixels: np.ndarray, west: float, north: float, cellsize: float, none: float,
           classes: Sequence[tuple[str, str | None]] = ()) -> bytes:
    """One band as a GeoTIFF: float32 or, for uint8 pixels, bytes with class names and colours.

    ``classes`` lists (name, ``#RRGGBB`` or None) of pixel values 0, 1, 2 and so on; the names are kept as
    JSON in the image description.
    """
    data = zlib.compress(np.ascontiguousarray(pixels, pixels.dtype.newbyteorder("<")).tobytes())
    height, width = pixels.shape
    tags = {
        WIDTH: (4, [width]), HEIGHT: (4, [height]), BITS: (3, [pixels.itemsize * 8]), COMPRESSION: (3, [8]),
        PHOTOMETRIC: (3, [3 if classes else 1]), STRIP_OFFSETS: (4, [8]), SAMPLES: (3, [1]), ROWS_PER_STRIP: (4, [height]),
        STRIP_BYTES: (4, [len(data)]), SAMPLE_FORMAT: (3, [1 if pixels.dtype == np.uint8 else 3]),
        PIXEL_SCALE: (12, [cellsize, cellsize, 0.0]), TIE_POINT: (12, [0.0, 0.0, 0.0, west, north, 0.0]),
        GEO_KEYS: (3, GEO_KEY_VALUES), NODATA: (2, f"{none:g}\0".encode()),
    }
    if classes:
        colors = np.zeros((3, 256), int)
        for k, (_, color) in enumerate(classes):
            if color:
                colors[:, k] = [int(color[i : i + 2], 16) * 257 for i in (1, 3, 5)]
        tags[COLOR_MAP] = (3, colors.ravel().tolist())
        tags[DESCRIPTION] = (2, json.dumps([name for name, _ in classes]).encode() + b"\0")
    body = bytearray(struct.pack("<2sHI", b"II", 42, 0) + data + b"\0" * (len(data) % 2))
    entries = b""
    for tag, (kind, values) in sorted(tags.items()):
        packed = values if kind == 2 else struct.pack(f"<{len(values)}{_TYPES[kind][0]}", *values)
        if len(packed) <= 4:
            place = packed.ljust(4, b"\0")
        else:
            place = struct.pack("<I", len(body))
            body += packed + b"\0" * (len(packed) % 2)
        entries += struct.pack("<HHI", tag, kind, len(values)) + place
    struct.pack_into("<I", body, 4, len(body))
    return bytes(body) + struct.pack("<H", len(tags)) + entries + b"\0" * 4


def read_tags(image: bytes) -> dict[int, tuple | bytes]:
    """The fields of a GeoTIFF written by ``encode``, by tag number."""
    start = struct.unpack_from("<I", image, 4)[0]
    tags = {}
    for k in range(struct.unpack_from("<H", image, start)[0]):
        at = start + 2 + 12 * k
        tag, kind, count = struct.unpack_from("<HHI", image, at)
        code, size = _TYPES[kind]
        place = at + 8 if count * size <= 4 else struct.unpack_from("<I", image, at + 8)[0]
        found = struct.unpack_from(f"<{count}{code}", image, place)
        tags[tag] = found[0].rstrip(b"\0") if kind == 2 else found
    return tags


def decode(image: bytes) -> tuple[float, float, np.ndarray]:
    """West and north edge and the pixels of a GeoTIFF written by ``encode``."""
    tags = read_tags(image)
    start = tags[STRIP_OFFSETS][0]
    data = zlib.decompress(image[start : start + tags[STRIP_BYTES][0]])
    kind = np.uint8 if tags[BITS][0] == 8 else np.dtype("<f4")
    west, north = tags[TIE_POINT][3:5]
    return west, north, np.frombuffer(data, kind).reshape(tags[HEIGHT][0], tags[WIDTH][0])


@dataclass
class Written(WriterCommitMessage):
    """The files of one task, as (where they are, where they belong)."""
    files: list[tuple[str, str]]


class TileSource(DataSource):
    """Writes rows (name, image) as files ``<path>/<name>``."""

    @classmethod
    def name(cls) -> str:
        return "gridlens_files"

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return TileWriter(self.options["path"])


class TileWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path
        self.staging = f"_staging-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, base = FileSystem.from_uri(self.path)
        folder = f"{base}/{self.staging}/{uuid.uuid4().hex}"
        files.create_dir(folder)
        done = []
        for batch in iterator:
            for row in batch.to_pylist():
                name = f"{folder}/{len(done)}"
                with files.open_output_stream(name) as out:
                    out.write(row["image"])
                done.append((name, f"{base}/{row['name']}"))
        return Written(done)

    def commit(self, messages: list[Written | None]) -> None:
        files, _ = FileSystem.from_uri(self.path)
        moves = [move for message in messages if message for move in message.files]
        for folder in {target.rsplit("/", 1)[0] for _, target in moves}:
            files.create_dir(folder)
        for source, target in moves:
            files.move(source, target)
        self.abort(messages)

    def abort(self, messages: list[Written | None]) -> None:
        """Remove the staging folder, which this write made itself."""
        files, base = FileSystem.from_uri(self.path)
        if files.get_file_info(f"{base}/{self.staging}").type == FileType.Directory:
            files.delete_dir(f"{base}/{self.staging}")


def tile_pixels(cells: DataFrame, catalog: Catalog, layers: Sequence[str], grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """``(layer, tile_row, tile_col, pixels)`` of every tile that holds a cell.

    ``pixels`` lists (position in the tile, cell_id, value), in this order; positions run line by line.
    """
    row, col = grid.row(F.col("y")), grid.col(F.col("x"))
    values = [pixel_value(catalog.get(c)).alias(f"v{k}") for k, c in enumerate(layers)]
    placed = cells.select("cell_id", row.alias("row"), col.alias("col"), *values)
    rows = ", ".join(f"{sql_string(c)}, v{k}" for k, c in enumerate(layers))
    long = placed.selectExpr(
        f"CAST(row DIV {TILE_PIXELS} AS INT) AS tile_row", f"CAST(col DIV {TILE_PIXELS} AS INT) AS tile_col",
        f"row % {TILE_PIXELS} * {TILE_PIXELS} + col % {TILE_PIXELS} AS at", "cell_id", f"stack({len(layers)}, {rows}) AS (layer, value)")
    return long.groupBy("layer", "tile_row", "tile_col").agg(F.sort_array(F.collect_list(F.struct("at", "cell_id", "value"))).alias("pixels"))


def write_geotiff_tiles(cells: DataFrame, catalog: Catalog, layers: Sequence[str], path: str,
                        grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Write ``<path>/<layer>/<tile_row>_<tile_col>.tif`` for every tile with a cell; returns them read back.

    Pixels without a value hold the layer's no-data value; of several cells in one pixel, the smallest
    ``cell_id`` counts.
    """
    found = [catalog.get(c) for c in layers]
    none = {i.code: nodata(i) for i in found}
    classes = {i.code: list(zip(i.labels or (), (i.colors or ()) + (None,) * len(i.labels or ()))) for i in found if i.is_class}
    size = grid.cellsize

    def images(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                layer, row, col = (batch.column(c)[k].as_py() for c in ("layer", "tile_row", "tile_col"))
                pixels = batch.column("pixels")[k].values
                tile = np.full(TILE_PIXELS**2, none[layer], np.uint8 if layer in classes else np.float32)
                # Later values overwrite earlier ones, so the smallest cell_id of a pixel comes last.
                tile[pixels.field("at").to_numpy()[::-1]] = pixels.field("value").to_numpy()[::-1]
                image = encode(tile.reshape(TILE_PIXELS, -1), grid.west + col * TILE_PIXELS / grid.cells_per_degree,
                               grid.north - row * TILE_PIXELS / grid.cells_per_degree, size, none[layer], classes.get(layer, ()))
                yield pa.RecordBatch.from_pylist([{"name": f"{layer}/{row}_{col}.tif", "image": image}])

    spark = cells.sparkSession
    spark.dataSource.register(TileSource)
    tiles = tile_pixels(cells, catalog, layers, grid).mapInArrow(images, "name string, image binary")
    tiles.write.format(TileSource.name()).option("path", path).mode("append").save()
    return read_geotiff_tiles(spark, path, grid)


def read_geotiff_tiles(spark: SparkSession, path: str, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """``(layer, tile_row, tile_col, west, north, pixels)`` of the tiles in a folder, pixels line by line."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, image in zip(batch.column("path").to_pylist(), batch.column("content")):
                west, north, pixels = decode(image.as_py())
                tile_row = round((grid.north - north) * grid.cells_per_degree / TILE_PIXELS)
                tile_col = round((west - grid.west) * grid.cells_per_degree / TILE_PIXELS)
                columns = [[name.split("/")[-2]], pa.array([tile_row], pa.int32()), pa.array([tile_col], pa.int32()), [west], [north],
                           pa.array([pixels.ravel().astype(float)])]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, list) else c for c in columns],
                                                 ["layer", "tile_row", "tile_col", "west", "north", "pixels"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tif").option("recursiveFileLookup", True).load(path)
    return files.select("path", "content").mapInArrow(
        rows, "layer string, tile_row int, tile_col int, west double, north double, pixels array<double>")
