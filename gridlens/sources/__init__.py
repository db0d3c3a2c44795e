"""Readers for the cell table, the indicator catalog and the request tables."""

from gridlens.sources.tables import (
    IDENTITY_COLUMNS,
    read_cell_picks,
    read_cells,
    read_country_names,
    read_query_shapes,
    read_table,
)
from gridlens.sources.catalog import Catalog, Indicator, load_catalog, read_catalog

__all__ = [
    "IDENTITY_COLUMNS",
    "Catalog",
    "Indicator",
    "load_catalog",
    "read_catalog",
    "read_cell_picks",
    "read_cells",
    "read_country_names",
    "read_query_shapes",
    "read_table",
]
