"""Build and transform trajectories: one timestamped linestring per vessel.

Trajectories are processed as vertex rows (``mmsi``, ``vertex_no``, ``x``, ``y``, ``m``). Each one
has a header row with ``vertex_no`` 0 and null coordinates. Vertices are only collected into a
single value when a consumer needs an array or EWKT text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wakeline.functions import sql_columns
from wakeline.functions.lines import ewkt, make_point_m, vertex_text
from wakeline.functions.times import DAY, HOUR, day_number, epoch_seconds, to_date
from wakeline.operators.distribution import repartition_by_row_count
from wakeline.operators.sequences import (
    window_clause,
    with_lag_lead,
    with_running_total,
)

HAS_VALID_COORDINATES = "x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90"

_HOUR_BLOCK = f"floor(m / {HOUR})"
_VERTEX_BLOCK = "vertex_no DIV 4096"
_TIME_ORDER = ("m", "batch_id", "seq")
_HEAD_ROW_EXPRS = (
    "0L AS vertex_no",
    "double(NULL) AS x",
    "double(NULL) AS y",
    "double(NULL) AS m",
)


def extract_track_points(clean_df: DataFrame) -> DataFrame:
    """Extract ``x``, ``y`` and ``m`` from cleaned reports. ``x`` is null if longitude is null."""
    return clean_df.select(
        *sql_columns("mmsi", "batch_id", "seq", "longitude AS x", "latitude AS y"),
        epoch_seconds("report_time").alias("m"),
    )


def build_sorted_vertices(points: DataFrame) -> DataFrame:
    """Build each vessel's vertex rows in event-time order, including late-arriving points.

    A vessel with no non-null ``x`` gets an empty trajectory: one row with ``vertex_no`` 0.
    """
    positioned = points.filter("x IS NOT NULL")
    numbered = with_running_total(
        positioned, "vertex_no", ["mmsi"], _TIME_ORDER, _HOUR_BLOCK
    )
    vertices = numbered.selectExpr("mmsi", "vertex_no", "x", "y", "double(m) AS m")
    empty_lines = (
        points.groupBy("mmsi").agg(expr("count(x) AS points")).filter("points = 0")
    )
    return vertices.union(empty_lines.selectExpr("mmsi", *_HEAD_ROW_EXPRS))


def build_pieces(points: DataFrame) -> DataFrame:
    """Build a time-sorted ``trajectory`` array per batch and vessel, empty if all ``x`` are null."""
    return _collect_as_arrays(points, ["batch_id", "mmsi"], _HOUR_BLOCK, _TIME_ORDER)


def tracks_as_ewkt(points: DataFrame, keys: Sequence[str] = ("mmsi",)) -> DataFrame:
    """Return one time-sorted ``ewkt`` linestring per key, with its count of ``vertices``.

    A single value is limited to 2 GB, or about 60 million vertices. For longer histories, see
    :func:`build_daily_tracks`.
    """
    return _collect_as_ewkt(points, keys, _HOUR_BLOCK, _TIME_ORDER)


def build_daily_tracks(points: DataFrame, vertices_per_part: int = 500) -> DataFrame:
    """Split each vessel's track per ``report_day`` into ``ewkt`` parts numbered by ``part_no``.

    Every part has ``vertices_per_part`` vertices, except that a day's last part may be shorter.
    A day with no non-null ``x`` has one empty part.
    """
    day_keys = ["mmsi", "report_day"]
    with_day = points.withColumn("report_day", to_date(day_number("m")))
    numbered = with_running_total(
        with_day, "place", day_keys, _TIME_ORDER, _HOUR_BLOCK, "int(x IS NOT NULL)"
    )
    parts = numbered.selectExpr(
        "*", f"(greatest(place, 1) - 1) DIV {vertices_per_part} + 1 AS part_no"
    )
    part_texts = _collect_sorted_blocks(
        parts, day_keys, "part_no", ["place"], vertex_text("x", "y", "m")
    )
    return part_texts.select(
        *day_keys,
        *sql_columns("block AS part_no", "bigint(size(items)) AS vertices"),
        ewkt("array_join(items, ',')").alias("ewkt"),
    )


def lines_as_ewkt(vertices: DataFrame) -> DataFrame:
    """Collect vertex rows into one ``ewkt`` string per ``mmsi``, with its count of ``vertices``."""
    return _collect_as_ewkt(vertices, ["mmsi"], _VERTEX_BLOCK, ["vertex_no"])


def assemble_lines(vertices: DataFrame) -> DataFrame:
    """Collect vertex rows into one ``trajectory`` array per ``mmsi``."""
    return _collect_as_arrays(vertices, ["mmsi"], _VERTEX_BLOCK, ["vertex_no"])


def explode_lines(lines: DataFrame) -> DataFrame:
    """Explode ``trajectory`` arrays into vertex rows, treating a null array as empty."""
    vertices = lines.selectExpr(
        "mmsi", "posexplode(trajectory) AS (at, vertex)"
    ).selectExpr("mmsi", "at + 1L AS vertex_no", "vertex.*")
    return vertices.unionByName(lines.selectExpr("mmsi", *_HEAD_ROW_EXPRS))


def get_line_ends(vertices: DataFrame) -> DataFrame:
    """Return the last row of each trajectory."""
    last_vertex_aggs = sql_columns(
        "max(vertex_no) AS vertex_no",
        "max_by(x, vertex_no) AS x",
        "max_by(y, vertex_no) AS y",
    )
    return vertices.groupBy("mmsi").agg(*last_vertex_aggs)


def list_vertices(vertices: DataFrame, line_ends: DataFrame) -> DataFrame:
    """Return the vertex rows, with a header row only for empty trajectories."""
    empty_lines = line_ends.filter("vertex_no = 0").select("mmsi", "vertex_no")
    return vertices.filter("vertex_no > 0").unionByName(
        empty_lines, allowMissingColumns=True
    )


def with_previous_vertex(vertices: DataFrame, *columns: str) -> DataFrame:
    """Drop header rows and add ``previous_<column>``, the lagged value in ``vertex_no`` order."""
    without_headers = vertices.filter("vertex_no > 0")
    return with_lag_lead(
        without_headers, ["mmsi"], ["vertex_no"], _VERTEX_BLOCK, previous=columns
    )


def plan_extension(points: DataFrame, line_ends: DataFrame) -> DataFrame:
    """Compute each batch's vertex range within its trajectory, without sorting the points.

    Batches are appended in order and never merged, so late-arriving points make ``m`` decrease.
    A batch's first point is skipped if it duplicates the ``x`` and ``y`` of the trajectory's
    endpoint. Skipping does not move that endpoint, so all batches can be planned at once.
    """
    vertex_expr = "if(x IS NULL, NULL, struct(m, seq, x, y))"
    batch_summaries = points.groupBy("mmsi", "batch_id").agg(
        *sql_columns(
            "count(x) AS points",
            f"min({vertex_expr}) AS first",
            f"max({vertex_expr}) AS last",
        )
    )
    batch_summaries = batch_summaries.selectExpr(
        *("mmsi", "batch_id", "points"),
        *("first.x AS first_x", "first.y AS first_y", "last.x", "last.y"),
    )
    existing_ends = line_ends.selectExpr("mmsi", "vertex_no AS points", "x", "y")

    window_args = ["mmsi"], ["batch_id NULLS FIRST"]
    running_window = window_clause(*window_args, "ROWS UNBOUNDED PRECEDING")
    with_endpoint = batch_summaries.unionByName(
        existing_ends, allowMissingColumns=True
    ).selectExpr(
        "*", f"last(if(x IS NULL, NULL, struct(x, y)), true) {running_window} AS tail"
    )
    with_skip_flag = with_endpoint.selectExpr(
        "*", f"lag(tail) {window_clause(*window_args)} AS seam"
    ).selectExpr("*", "if(seam.x = first_x AND seam.y = first_y, 1, 0) AS skipped")
    return with_skip_flag.selectExpr(
        *("mmsi", "batch_id", "points", "skipped", "tail.x", "tail.y"),
        f"sum(points - skipped) {running_window} AS vertex_no",
        f"lag(false, 1, true) {window_clause(*window_args)} AND batch_id IS NOT NULL AS starts_line",
        f"lead(false, 1, true) {window_clause(*window_args)} AS ends_line",
    )


def build_planned_vertices(points: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the rows a plan appends: numbered vertices and a header row per new trajectory.

    ``points`` is counted first, so that a larger load is sorted in more partitions rather than
    larger ones.
    """
    batch_keys = ["mmsi", "batch_id"]
    block_keys = [*batch_keys, "hour"]
    positioned = points.filter("x IS NOT NULL").selectExpr(
        "*", f"{_HOUR_BLOCK} AS hour"
    )
    row_count = positioned.count()
    partitioned = repartition_by_row_count(positioned, *block_keys, count=row_count)
    ranked = partitioned.selectExpr(
        "*", f"row_number() {window_clause(block_keys, ['m', 'seq'])} AS place"
    )
    hour_offsets = repartition_by_row_count(
        partitioned.groupBy(*block_keys).count(), *batch_keys, count=row_count
    ).selectExpr(
        *block_keys,
        f"sum(count) {window_clause(batch_keys, ['hour'])} - count AS earlier",
    )
    offsets = hour_offsets.join(plan, batch_keys).selectExpr(
        *block_keys, "earlier", "skipped", "vertex_no - points AS offset"
    )
    # The points are already partitioned and sorted by block, which a sort-merge join preserves.
    vertices = (
        ranked.join(offsets.hint("merge"), block_keys)
        .filter("earlier + place > skipped")
        .withColumn("vertex_no", expr("offset + earlier + place"))
        .selectExpr("mmsi", "vertex_no", "x", "y", "double(m) AS m", "batch_id")
    )
    return vertices.unionByName(
        plan.filter("starts_line").selectExpr("mmsi", *_HEAD_ROW_EXPRS, "batch_id")
    )


def build_planned_ends(plan: DataFrame) -> DataFrame:
    """Return the endpoint of every trajectory, extended or not, after the plan is applied."""
    return plan.filter("ends_line").select("mmsi", "vertex_no", "x", "y")


def get_valid_vertices(vertices: DataFrame) -> DataFrame:
    """Filter to valid coordinates and deduplicate on ``mmsi`` and ``m``, keeping the first."""
    value_columns = [name for name in vertices.columns if name not in ("mmsi", "m")]
    by_timestamp = vertices.filter(HAS_VALID_COORDINATES).groupBy("mmsi", "m")
    return by_timestamp.agg(
        *(expr(f"min_by({name}, vertex_no) AS {name}") for name in value_columns)
    )


def repair_lines(vertices: DataFrame) -> DataFrame:
    """Renumber the valid vertices in time order, keeping the old number as ``old_vertex_no``."""
    valid_vertices = get_valid_vertices(vertices).withColumnRenamed(
        "vertex_no", "old_vertex_no"
    )
    renumbered = with_running_total(
        valid_vertices, "vertex_no", ["mmsi"], ["m"], f"floor(m / {DAY})"
    )
    return renumbered.unionByName(
        vertices.filter("vertex_no = 0"), allowMissingColumns=True
    )


def _collect_as_ewkt(
    points: DataFrame, keys: Sequence[str], block_expr: str, order_by: Sequence[str]
) -> DataFrame:
    sorted_blocks = _collect_sorted_blocks(
        points, keys, block_expr, order_by, vertex_text("x", "y", "m")
    )
    block_texts = sorted_blocks.selectExpr(
        *keys, "block", "size(items) AS vertices", "array_join(items, ',') AS text"
    )
    lines = block_texts.groupBy(*keys).agg(
        expr("sum(vertices) AS vertices"),
        expr(
            "sort_array(collect_list(if(vertices > 0, struct(block, text), NULL))).text AS texts"
        ),
    )
    concatenated = lines.selectExpr(*keys, "vertices", "array_join(texts, ',') AS ewkt")
    return concatenated.withColumn("ewkt", ewkt("ewkt"))


def _collect_as_arrays(
    points: DataFrame, keys: Sequence[str], block_expr: str, order_by: Sequence[str]
) -> DataFrame:
    sorted_blocks = _collect_sorted_blocks(
        points, keys, block_expr, order_by, make_point_m("x", "y", "m")
    )
    return sorted_blocks.groupBy(*keys).agg(
        expr(
            "flatten(sort_array(collect_list(struct(block, items))).items) AS trajectory"
        )
    )


def _collect_sorted_blocks(
    points: DataFrame,
    keys: Sequence[str],
    block_expr: str,
    order_by: Sequence[str],
    item_col: Column,
) -> DataFrame:
    """Collect sorted ``items`` per key and block, so a long trajectory is sorted in parallel."""
    entry_expr = f"if(x IS NULL, NULL, struct({', '.join(order_by)}, item))"
    by_block = points.withColumn("item", item_col).groupBy(
        *keys, expr(f"{block_expr} AS block")
    )
    return by_block.agg(expr(f"sort_array(collect_list({entry_expr})).item AS items"))
