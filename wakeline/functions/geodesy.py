"""Distances, speeds and map cells on a spherical Earth."""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, expr, lit, nanvl, pmod, radians, sin, sqrt

from wakeline.functions import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)
KNOT_M_PER_S = 1_852 / 3_600

# No vessel is believed to move faster than this between two positions.
MAX_KNOTS = 50.0


def distance_m(
    latitude_a: ColumnOrName,
    longitude_a: ColumnOrName,
    latitude_b: ColumnOrName,
    longitude_b: ColumnOrName,
) -> Column:
    """The great-circle distance in metres; null if any coordinate is null."""
    lat_a, lon_a, lat_b, lon_b = map(
        as_column, (latitude_a, longitude_a, latitude_b, longitude_b)
    )
    north = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    east = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    half_chord = sqrt(north + cos(radians(lat_a)) * cos(radians(lat_b)) * east)
    # Rounding can lift the half chord of antipodes just above 1, where asin is NaN.
    return nanvl(asin(half_chord), lit(math.pi / 2)) * (2 * EARTH_RADIUS_M)


def array_distance_m(
    latitude_a: np.ndarray,
    longitude_a: np.ndarray,
    latitude_b: np.ndarray,
    longitude_b: np.ndarray,
) -> np.ndarray:
    """:func:`distance_m` for NumPy arrays inside a task."""
    north = np.sin(np.radians(latitude_b - latitude_a) / 2) ** 2
    east = np.sin(np.radians(longitude_b - longitude_a) / 2) ** 2
    squared = (
        north + np.cos(np.radians(latitude_a)) * np.cos(np.radians(latitude_b)) * east
    )
    return np.arcsin(np.sqrt(np.minimum(squared, 1.0))) * (2 * EARTH_RADIUS_M)


def is_jump(metres: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Whether covering ``metres`` in ``seconds`` is too fast for a vessel."""
    return as_column(metres) > as_column(seconds) * (MAX_KNOTS * KNOT_M_PER_S)


def grid_cell(cells_per_degree: int) -> dict[str, Column]:
    """``cell_x`` and ``cell_y`` of the ``longitude`` and ``latitude`` columns."""
    return {
        "cell_x": expr(f"int(floor(longitude * {cells_per_degree}))"),
        "cell_y": expr(f"int(floor(latitude * {cells_per_degree}))"),
    }


def wrap_degrees(angle: ColumnOrName) -> Column:
    """``angle`` brought into the range from -180 up to 180."""
    return pmod(as_column(angle) + 180.0, lit(360.0)) - 180.0


def interpolate(start: ColumnOrName, end: ColumnOrName, share: ColumnOrName) -> Column:
    """The value ``share`` of the way from ``start`` to ``end``."""
    start = as_column(start)
    return start + (as_column(end) - start) * as_column(share)
