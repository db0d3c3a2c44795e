"""The regular lon/lat lattice: cell row and column from coordinates, and back."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class GridSpec:
    """A north-up lattice: north-west corner, cells per degree, size."""
    west: float = -180.0
    north: float = 90.0
    cells_per_degree: int = 12
    ncols: int = 4320
    nrows: int = 2160

    @property
    def cellsize(self) -> float:
        return 1.0 / self.cells_per_degree

    def col(self, x: Column) -> Column:
        """0-based column; a point on a vertical edge goes to the cell east of it."""
        return self._index((x - F.lit(self.west)) * F.lit(self.cells_per_degree), self.ncols)

    def row(self, y: Column) -> Column:
        """0-based row; a point on a horizontal edge goes to the cell south of it."""
        return self._index((F.lit(self.north) - y) * F.lit(self.cells_per_degree), self.nrows)

    @staticmethod
    def _index(position: Column, size: int) -> Column:
        """Whole cells from the edge; anything off the lattice, however far, is -1 or ``size``."""
        near = F.least(F.greatest(position, F.lit(-1.0)), F.lit(float(size)))
        return F.when(position.isNotNull(), F.floor(near)).cast("int")

    def centre_x(self, col: Column) -> Column:
        return F.lit(self.west) + (col + F.lit(0.5)) / F.lit(float(self.cells_per_degree))

    def centre_y(self, row: Column) -> Column:
        return F.lit(self.north) - (row + F.lit(0.5)) / F.lit(float(self.cells_per_degree))

    def clamp_row(self, r: Column) -> Column:
        # least() and greatest() skip NULLs; a missing row stays missing.
        return F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(0)), F.lit(self.nrows - 1)))

    def clamp_col(self, c: Column) -> Column:
        return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(0)), F.lit(self.ncols - 1)))


DEFAULT_GRID = GridSpec()


def grid_index(cells, grid: GridSpec = DEFAULT_GRID, tolerance: float = 1e-6):
    """Each cell's lattice row and column, the lattice centre, and whether the cell sits on it."""
    row, col = grid.row(F.col("y")), grid.col(F.col("x"))
    out = cells.select("cell_id", "x", "y", row.alias("row"), col.alias("col"))
    cx, cy = grid.centre_x(F.col("col")), grid.centre_y(F.col("row"))
    return out.select(
        "cell_id", "row", "col", cx.alias("cx"), cy.alias("cy"),
        ((F.abs(cx - F.col("x")) < tolerance) & (F.abs(cy - F.col("y")) < tolerance)).alias("on_centre"))
