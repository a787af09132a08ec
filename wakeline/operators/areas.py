"""Spatial joins of points and segments with charted areas.

Areas are indexed by grid cell, so both joins are equi-joins on the cell key. Interior cells need
no geometry test; boundary cells store only the edges relevant to them. Point-in-polygon tests use
the even-odd rule, include the boundary, and treat edges as straight in longitude and latitude.
"""

from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from wakeline.functions import sql_columns
from wakeline.operators.distribution import (
    is_broadcastable,
    repartition_for_parallelism,
)
from wakeline.storage.workspace import materialize

# Cell sizes in degrees. They are powers of two, so that dividing by them is exact.
CELL_SIZES = (1 / 64, 1 / 4, 4.0)
MAX_CELLS_ACROSS = 256

_CELL_KEYS = ["cell_size", "cell_x", "cell_y"]
_IN_CELL = "least(e.x1, e.x2) <= (cell_x + 1) * cell_size"
_ROUNDING_MARGIN = 1e-9


class AreaIndex:
    """Grid index over ``areas``. Matches include every area column except ``ring``."""

    def __init__(self, areas: DataFrame):
        cells = materialize(_cells(areas))
        extents = sql_columns(
            "min(cell_x) AS west",
            "max(cell_x) AS east",
            "min(cell_y) AS south",
            "max(cell_y) AS north",
        )
        fallback_grid = Row(cell_size=CELL_SIZES[0], west=0, east=0, south=0, north=0)
        self._grids = cells.groupBy("cell_size").agg(*extents).take(
            len(CELL_SIZES)
        ) or [fallback_grid]
        self._cells = cells
        self._as_join_side = broadcast if is_broadcastable(cells) else lambda df: df

    def locate(
        self, points: DataFrame, x: str = "longitude", y: str = "latitude"
    ) -> DataFrame:
        """Join each point with every area that contains it."""
        sizes = ", ".join(f"{grid.cell_size}D" for grid in self._grids)
        probes = points.selectExpr(
            "*", f"explode(array({sizes})) AS cell_size"
        ).selectExpr(
            "*",
            f"floor({x} / cell_size) AS cell_x",
            f"floor({y} / cell_size) AS cell_y",
        )
        candidates = _with_cell_key(probes).join(
            self._as_join_side(_with_cell_key(self._cells)), "_cell"
        )
        return candidates.filter(_covers_sql(x, y)).drop("_cell", "edges")

    def cross(self, segments: DataFrame) -> DataFrame:
        """Join segments (``previous_x``, ``previous_y``, ``x``, ``y``) with areas they intersect.

        A segment intersects an area if it ends inside it or touches its boundary. The result is
        not deduplicated: a segment-area pair appears once per match.
        """
        edges = self._cells.selectExpr(
            "* EXCEPT (edges)", "explode(edges) AS e"
        ).filter(_IN_CELL)
        probes = reduce(
            DataFrame.union,
            (_explode_segments_to_cells(segments, grid) for grid in self._grids),
        )
        candidates = _with_cell_key(probes).join(
            self._as_join_side(_with_cell_key(edges)), "_cell"
        )
        boundary_matches = candidates.filter(
            _intersects_sql(("previous_x", "previous_y"), ("x", "y"))
        )
        return boundary_matches.drop("_cell", "e").unionByName(
            self.locate(segments, "x", "y")
        )


def _with_cell_key(df: DataFrame) -> DataFrame:
    """Pack the three cell columns into one integer join key, which Spark looks up much faster."""
    cell_key = (
        f"(bigint(cell_size / {CELL_SIZES[0]}D) * 100000 + cell_x) * 100000 + cell_y"
    )
    return df.selectExpr(f"* EXCEPT ({', '.join(_CELL_KEYS)})", f"{cell_key} AS _cell")


def _cells(areas: DataFrame) -> DataFrame:
    """Return one row per area and overlapping cell; ``edges`` is null for interior cells."""
    area_columns = [name for name in areas.columns if name != "ring"]
    polygons = repartition_for_parallelism(areas.filter("size(ring) >= 3")).selectExpr(
        *area_columns,
        # Orient every edge south to north, so that y1 <= y2.
        """zip_with(ring, array_append(slice(ring, 2, size(ring)), ring[0]), (a, b) ->
               if(a.y <= b.y,
                  struct(a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2),
                  struct(b.x AS x1, b.y AS y1, a.x AS x2, a.y AS y2))) AS edges""",
        "greatest(array_min(ring.x), -180) AS west",
        "least(array_max(ring.x), 180) AS east",
        "greatest(array_min(ring.y), -90) AS south",
        "least(array_max(ring.y), 90) AS north",
    )
    size_cases = " ".join(
        f"WHEN greatest(east - west, north - south) <= {size * MAX_CELLS_ACROSS} THEN {size}D"
        for size in CELL_SIZES
    )
    with_cell_size = polygons.filter("west <= east AND south <= north").selectExpr(
        "*", f"CASE {size_cases} END AS cell_size"
    )
    # A ray cast east from a point can only cross edges that overlap its grid row.
    grid_rows = with_cell_size.selectExpr(
        *(*area_columns, "west", "east", "cell_size"),
        """inline(transform(
               sequence(floor(south / cell_size), floor(north / cell_size)),
               row -> named_struct('cell_y', row, 'edges', filter(edges, e ->
                   e.y1 <= (row + 1) * cell_size AND e.y2 >= row * cell_size))))""",
    )
    # The ray also cannot cross edges that lie entirely west of the point's cell.
    cells = grid_rows.selectExpr(
        *(*area_columns, "cell_size", "cell_y"),
        """inline(transform(
               sequence(floor(west / cell_size), floor(east / cell_size)),
               col -> named_struct('cell_x', col, 'edges', filter(edges, e ->
                   greatest(e.x1, e.x2) >= col * cell_size))))""",
    )
    on_boundary = f"exists(edges, e -> {_IN_CELL})"
    centre_inside = _covers_sql(
        "((cell_x + 0.5D) * cell_size)", "((cell_y + 0.5D) * cell_size)"
    )
    return cells.filter(f"{on_boundary} OR {centre_inside}").selectExpr(
        *area_columns, *_CELL_KEYS, f"if({on_boundary}, edges, NULL) AS edges"
    )


def _explode_segments_to_cells(segments: DataFrame, grid: Row) -> DataFrame:
    """Return one row per segment and cell it passes through, clipped to the extent of ``grid``."""
    size = f"{grid.cell_size}D"

    def interpolate_x_sql(row: str, x_if_horizontal: str) -> str:
        fraction = (
            f"greatest(0, least(1, ({row} * {size} - previous_y) / (y - previous_y)))"
        )
        return f"if(y = previous_y, {x_if_horizontal}, previous_x + (x - previous_x) * {fraction})"

    def explode_range_sql(low: str, high: str, min_index: int, max_index: int) -> str:
        start = f"greatest(floor(({low} - {_ROUNDING_MARGIN}) / {size}), {min_index})"
        end = f"least(floor(({high} + {_ROUNDING_MARGIN}) / {size}), {max_index})"
        return f"explode(if({start} <= {end}, sequence({start}, {end}), NULL))"

    cell_y = explode_range_sql(
        "least(previous_y, y)", "greatest(previous_y, y)", grid.south, grid.north
    )
    cell_x = explode_range_sql(
        "least(_x0, _x1)", "greatest(_x0, _x1)", grid.west, grid.east
    )
    return (
        segments.selectExpr("*", f"{size} AS cell_size", f"{cell_y} AS cell_y")
        .selectExpr(
            "*",
            f"{interpolate_x_sql('cell_y', 'previous_x')} AS _x0",
            f"{interpolate_x_sql('(cell_y + 1)', 'x')} AS _x1",
        )
        .selectExpr("*", f"{cell_x} AS cell_x")
        .drop("_x0", "_x1")
    )


_Point = tuple[str, str]
_EDGE_START = ("e.x1", "e.y1")
_EDGE_END = ("e.x2", "e.y2")


def _orientation_sql(a: _Point, b: _Point, point: _Point) -> str:
    """Return SQL giving 1 if ``point`` is left of line ``a``-``b``, -1 if right, 0 if collinear."""
    return (
        f"signum(({b[0]} - {a[0]}) * ({point[1]} - {a[1]})"
        f" - ({b[1]} - {a[1]}) * ({point[0]} - {a[0]}))"
    )


def _covers_sql(x: str, y: str) -> str:
    """Return a SQL predicate for whether a point in a cell is covered by that cell's area."""
    orientation = _orientation_sql(_EDGE_START, _EDGE_END, (x, y))
    # The accumulator is the parity of eastward ray crossings, or 2 if the point is on the boundary.
    return f"""(edges IS NULL OR aggregate(edges, 0, (state, e) -> CASE
        WHEN {y} < e.y1 OR {y} > e.y2 OR state = 2 THEN state
        WHEN {orientation} > 0 THEN if({y} < e.y2, 1 - state, state)
        WHEN {x} >= least(e.x1, e.x2) AND {x} <= greatest(e.x1, e.x2) AND {orientation} = 0 THEN 2
        ELSE state END) > 0)"""


def _intersects_sql(start: _Point, end: _Point) -> str:
    """Return a SQL predicate for whether a segment intersects or touches the edge ``e``."""
    boxes_overlap = " AND ".join(
        f"least({a}, {b}) <= greatest({c}, {d}) AND least({c}, {d}) <= greatest({a}, {b})"
        for a, b, c, d in zip(start, end, _EDGE_START, _EDGE_END)
    )
    return f"""{boxes_overlap}
        AND {_orientation_sql(start, end, _EDGE_START)} * {_orientation_sql(start, end, _EDGE_END)} <= 0
        AND {_orientation_sql(_EDGE_START, _EDGE_END, start)} * {_orientation_sql(_EDGE_START, _EDGE_END, end)} <= 0"""
