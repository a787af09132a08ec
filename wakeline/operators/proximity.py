"""Spatial grid keys for running a proximity join as an equi-join.

Points are bucketed into cubic cells (boxes) in Earth-centred Cartesian coordinates, in metres. The
grid has no discontinuity at the poles or the antimeridian, and the distance along any axis never
exceeds the surface distance. Joining each point's own cell on one side to all cells within the
search radius on the other therefore finds every nearby pair exactly once.
"""

from pyspark.sql import DataFrame

from wakeline.functions.geodesy import EARTH_RADIUS_M

_AXES = {
    "box_x": f"{EARTH_RADIUS_M}D * cos(radians(latitude)) * cos(radians(longitude))",
    "box_y": f"{EARTH_RADIUS_M}D * cos(radians(latitude)) * sin(radians(longitude))",
    "box_z": f"{EARTH_RADIUS_M}D * sin(radians(latitude))",
}
BOX_COLUMNS = list(_AXES)

# Larger cells shuffle fewer replicated rows; smaller cells produce fewer false candidate pairs.
_BOX_SIZE_IN_RADII = 6
_ROUNDING_MARGIN_M = 0.001


def in_own_box(places: DataFrame, metres: float) -> DataFrame:
    """Add ``BOX_COLUMNS`` for the grid cell containing ``latitude`` and ``longitude``."""
    cell_size = (metres + _ROUNDING_MARGIN_M) * _BOX_SIZE_IN_RADII
    return places.selectExpr(
        "*",
        *(
            f"floor({coord} / {cell_size}D) AS {column}"
            for column, coord in _AXES.items()
        ),
    )


def in_nearby_boxes(places: DataFrame, metres: float) -> DataFrame:
    """Explode each row into one row per grid cell (``BOX_COLUMNS``) within ``metres`` of it."""
    radius = metres + _ROUNDING_MARGIN_M
    for column, coord in _AXES.items():
        bounds = (
            f"floor(({coord} {sign} {radius}D) / {radius * _BOX_SIZE_IN_RADII}D)"
            for sign in "-+"
        )
        places = places.selectExpr(
            "*", f"explode(sequence({', '.join(bounds)})) AS {column}"
        )
    return places
