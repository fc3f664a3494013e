"""Great-circle distances, and a spatial grid that turns proximity searches into equi-joins.

The grid uses Earth-centred Cartesian coordinates, so the poles and the date line need no special
handling. A chord is never longer than its arc, so a cell search has no false negatives.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from loamflow.functions import ColumnLike, as_column

EARTH_RADIUS_M = 6_371_000


def quantize_coordinate(degrees: ColumnLike, digits: int = 2) -> Column:
    """Scale a coordinate by ``10**digits`` and round it to a whole number, half to even."""
    return F.rint(as_column(degrees) * 10**digits)


def great_circle_m(
    lat1: ColumnLike, lon1: ColumnLike, lat2: ColumnLike, lon2: ColumnLike
) -> Column:
    """Return the haversine distance in metres."""
    lat1, lon1, lat2, lon2 = map(F.radians, (lat1, lon1, lat2, lon2))
    haversine = (
        F.sin((lat2 - lat1) / 2) ** 2
        + F.cos(lat1) * F.cos(lat2) * F.sin((lon2 - lon1) / 2) ** 2
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(F.abs(haversine))))
    )


def grid_cell(
    lat: ColumnLike,
    lon: ColumnLike,
    cell_size_m: ColumnLike | float,
    shift: float = 0.0,
) -> Column:
    """Return the 3D grid cell containing a position, after offsetting it by ``shift`` cells along each axis."""
    lat, lon = F.radians(lat), F.radians(lon)
    unit_vector = {
        "x": F.cos(lat) * F.cos(lon),
        "y": F.cos(lat) * F.sin(lon),
        "z": F.sin(lat),
    }
    scale = EARTH_RADIUS_M / as_column(cell_size_m)
    return F.struct(
        *[
            F.floor(component * scale + shift).alias(axis)
            for axis, component in unit_vector.items()
        ]
    )


def neighbor_cells(cell: ColumnLike, axis_offsets: Sequence[int]) -> Column:
    """Return the array of cells offset from ``cell`` by every combination of ``axis_offsets`` along x, y and z."""
    cell = as_column(cell)
    offsets = F.expr(
        f"array({', '.join(f'array{offset}' for offset in product(axis_offsets, repeat=3))})"
    )
    return F.transform(
        offsets,
        lambda offset: F.struct(
            *[(cell[axis] + offset[i]).alias(axis) for i, axis in enumerate("xyz")]
        ),
    )
