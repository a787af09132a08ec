"""Track simplification with a bounded time-synchronized position error."""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from wakeline.functions.geodesy import array_distance_m
from wakeline.functions.times import to_time
from wakeline.operators.fixes import DAY_OF_FIX, POSITION_COLUMNS, map_vessel_days


def simplify_tracks(fixes: DataFrame, tolerance_m: float = 100.0) -> DataFrame:
    """Simplify each vessel-day so that dropped fixes can be interpolated within ``tolerance_m``.

    Uses Douglas-Peucker with the error measured against the position interpolated at the same
    timestamp (Meratnia and de By, EDBT 2004), which preserves stops and speed changes.

    The algorithm is seeded with the fixes that any valid result must contain: the first and last
    of the day, and every fix more than twice the tolerance from the line between its neighbours,
    since no single segment can approximate all three. A noisy track consists of such fixes and
    would otherwise need one iteration per fix.
    """
    daily_fixes = fixes.selectExpr("mmsi", f"{DAY_OF_FIX} AS day", *POSITION_COLUMNS)
    schema = "mmsi bigint, m bigint, latitude double, longitude double"
    simplified = map_vessel_days(
        daily_fixes, partial(_simplify_chunk, tolerance_m=tolerance_m), schema
    )
    return simplified.select(
        "mmsi", to_time("m").alias("report_time"), "latitude", "longitude"
    )


def _simplify_chunk(
    fixes: pd.DataFrame, starts: np.ndarray, tolerance_m: float
) -> pd.DataFrame:
    """Simplify a chunk, splitting all segments that exceed the tolerance in each iteration."""
    m, latitude, longitude = (fixes[name].to_numpy() for name in POSITION_COLUMNS)

    def interpolation_error(
        interior: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        fraction = (m[interior] - m[start]) / (m[end] - m[start])
        return array_distance_m(
            latitude[interior],
            longitude[interior],
            latitude[start] + (latitude[end] - latitude[start]) * fraction,
            longitude[start] + (longitude[end] - longitude[start]) * fraction,
        )

    keep_mask = np.zeros(len(fixes), bool)
    keep_mask[starts[:-1]] = keep_mask[starts[1:] - 1] = True
    interior = np.flatnonzero(~keep_mask)
    keep_mask[interior] = (
        interpolation_error(interior, interior - 1, interior + 1) > 2 * tolerance_m
    )
    left = np.flatnonzero(keep_mask)[:-1]
    right = np.flatnonzero(keep_mask)[1:]
    while (has_interior := right - left > 1).any():
        left = left[has_interior]
        right = right[has_interior]
        sizes = right - left - 1
        offsets = np.cumsum(sizes) - sizes
        start, end = np.repeat(left, sizes), np.repeat(right, sizes)
        interior = start + 1 + np.arange(len(start)) - np.repeat(offsets, sizes)
        error = interpolation_error(interior, start, end)
        max_error = np.maximum.reduceat(error, offsets)
        split_candidates = np.where(
            error == np.repeat(max_error, sizes), interior, len(fixes)
        )
        needs_split = max_error > tolerance_m
        split_indices = np.minimum.reduceat(split_candidates, offsets)[needs_split]
        keep_mask[split_indices] = True
        left = np.r_[left[needs_split], split_indices]
        right = np.r_[split_indices, right[needs_split]]
    return fixes.loc[keep_mask, ["mmsi", *POSITION_COLUMNS]]
