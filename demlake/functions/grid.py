"""Column functions for the global cell grid, tiles and patches.

The fine grid is EPSG:4326 at 1/9000 degree with origin (-180, 90): ``gx`` counts cells
eastwards and ``gy`` southwards, so keys are never negative. Coarser layers use the same
origin at ``cpd`` cells per degree. Tiles are 1-degree cells named by their south-west
corner.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FINE_CPD = 9000
CELLS_PER_TILE = FINE_CPD * FINE_CPD


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def centre_x(gx, cpd: int | Column = FINE_CPD) -> Column:
    """Longitude of a cell centre."""
    return F.lit(-180.0) + (_c(gx) + F.lit(0.5)) / cpd


def centre_y(gy, cpd: int | Column = FINE_CPD) -> Column:
    """Latitude of a cell centre."""
    return F.lit(90.0) - (_c(gy) + F.lit(0.5)) / cpd


def cell_of_lon(x, cpd: int = FINE_CPD) -> Column:
    return F.floor((_c(x) + F.lit(180.0)) * cpd)


def cell_of_lat(y, cpd: int = FINE_CPD) -> Column:
    return F.floor((F.lit(90.0) - _c(y)) * cpd)


def source_cell(g, src_cpd, dst_cpd: int = FINE_CPD) -> Column:
    """Index on a ``src_cpd`` grid of the cell under the centre of cell ``g`` of ``dst_cpd``.

    Integer arithmetic: floor((g + 0.5) * src / dst) == ((2g + 1) * src) div (2 dst).
    """
    src = _c(src_cpd) if not isinstance(src_cpd, int) else F.lit(src_cpd)
    return F.floor(((F.lit(2) * _c(g) + F.lit(1)) * src) / F.lit(2 * dst_cpd)).cast("bigint")


def tile_name(lon, lat) -> Column:
    """Tile name from an integer south-west corner: (105, 9) -> N09_E105, (-75, -5) -> S05_W75."""
    lon, lat = _c(lon), _c(lat)
    return F.concat(
        F.when(lat >= 0, F.lit("N")).otherwise(F.lit("S")),
        F.lpad(F.abs(lat).cast("string"), 2, "0"),
        F.lit("_"),
        F.when(lon >= 0, F.lit("E")).otherwise(F.lit("W")),
        F.abs(lon).cast("string"),
    )


def tile_lon_of_cell(gx, cpd: int | Column = FINE_CPD) -> Column:
    return (F.floor(_c(gx) / cpd) - 180).cast("int")


def tile_lat_of_cell(gy, cpd: int | Column = FINE_CPD) -> Column:
    return (F.lit(89) - F.floor(_c(gy) / cpd)).cast("int")


def tile_of_cell(gx, gy, cpd: int | Column = FINE_CPD) -> Column:
    """Name of the 1-degree tile holding a cell."""
    return tile_name(tile_lon_of_cell(gx, cpd), tile_lat_of_cell(gy, cpd))


def patch_index(g, size: int, cpd: int = FINE_CPD) -> Column:
    """Patch column (or row) of a cell; patches restart in every tile."""
    return F.floor(F.pmod(_c(g), F.lit(cpd)) / size).cast("int")


def grid_cpd(xres) -> Column:
    """Cells per degree of a raster from its pixel width."""
    return F.round(F.lit(1.0) / _c(xres)).cast("int")
