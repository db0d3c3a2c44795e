"""Survey estimates of irregular regions, put onto the grid.

This is the reverse of selecting cells by geometry: every cell stays, and gets the one region that
holds its centre. Regions meet cells through the same tile and row keys as any geometry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions import wkt
from gridlens.functions.grid import DEFAULT_GRID, GridSpec
from gridlens.operators.geometry import cells_inside_parts, polygon_parts
from gridlens.session import cut_lineage


def region_of_cells(regions: DataFrame, cells: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """``(cell_id, region_id)`` of every cell whose centre lies in a region; the smallest ``geom_id`` wins.

    ``regions`` is ``(geom_id, wkt)``. Rows that are no valid polygon or multipolygon hold no cell.
    """
    inside = cells_inside_parts(polygon_parts(cut_lineage(wkt.parse(regions))), cells, grid)
    return inside.groupBy("cell_id").agg(F.min("geom_id").alias("region_id"))


def survey_to_grid(cells: DataFrame, surveys: DataFrame, estimate: str, population: str, path: str,
                   grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Every cell with its region's estimate and the number of people that this share stands for.

    ``surveys`` is ``(geom_id, wkt, <estimate>)``, the estimate in percent of the people. Returns
    ``cell_id, region_id, <estimate>, poor``, NULL for cells outside all regions; ``poor`` is NULL too
    where the cell's population is. Valid regions that no cell was given to, because they hold no
    centre or lose all of them to others, are written to ``path`` with their estimates.
    """
    won = cut_lineage(region_of_cells(surveys, cells, grid))
    estimates = surveys.select(F.col("geom_id").alias("region_id"), estimate)
    valid = wkt.parse(surveys).where(F.col("valid") & F.col("geom_type").isin(*wkt.POLYGON_TYPES))
    empty = valid.select(F.col("geom_id").alias("region_id"), estimate).join(won, "region_id", "left_anti")
    empty.write.parquet(path)
    placed = cells.select("cell_id", population).join(won.join(estimates, "region_id"), "cell_id", "left")
    return placed.select("cell_id", "region_id", estimate, (F.col(estimate) / 100 * F.col(population)).alias("poor"))
