"""Traffic density grids and mooring zone detection."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg

from wakeline.functions import sql_columns
from wakeline.functions.geodesy import grid_cell
from wakeline.functions.times import to_date
from wakeline.functions.values import is_stationary, sog_or_null
from wakeline.operators.fixes import (
    DAY_OF_FIX,
    get_positioned_reports,
    with_nearby_fixes,
)
from wakeline.operators.graphs import connected_components
from wakeline.storage.workspace import materialize, tidy

CELL_COLUMNS = ["cell_x", "cell_y"]

# 2^13 HyperLogLog registers give a standard error of about 1.1%.
SKETCH_BITS = 13


def traffic_density_grid(fixes: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Compute the fix count, vessel count, dwell time and mean speed per grid cell."""
    fixes_with_next = with_nearby_fixes(fixes, following=["m"])
    return (
        fixes_with_next.withColumns(
            grid_cell(cells_per_degree) | {"sog": sog_or_null()}
        )
        .groupBy(*CELL_COLUMNS)
        .agg(
            *sql_columns(
                "count(*) AS fixes",
                "count(DISTINCT mmsi) AS vessels",
                "coalesce(sum(next_m - m), 0) AS dwell_seconds",
                "avg(sog) AS mean_sog",
            )
        )
    )


def daily_vessel_sketches(reports: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the MMSIs per grid cell and ``report_day``."""
    gridded_reports = get_positioned_reports(reports).withColumns(
        grid_cell(cells_per_degree)
    )
    daily_vessels = gridded_reports.select(
        *CELL_COLUMNS, to_date(DAY_OF_FIX).alias("report_day"), "mmsi"
    ).distinct()
    return daily_vessels.groupBy(*CELL_COLUMNS, "report_day").agg(
        hll_sketch_agg("mmsi", SKETCH_BITS).alias("sketch")
    )


def vessels_per_cell(
    sketches: DataFrame, first_day: date = date.min, last_day: date = date.max
) -> DataFrame:
    """Estimate distinct vessels per cell for each day in an inclusive date range.

    Rows with a null ``report_day`` hold the estimate for the whole range.
    """
    sketches_in_range = sketches.filter(
        f"report_day BETWEEN DATE '{first_day}' AND DATE '{last_day}'"
    )
    grouped = sketches_in_range.groupingSets(
        [[*CELL_COLUMNS, "report_day"], CELL_COLUMNS], *CELL_COLUMNS, "report_day"
    )
    return grouped.agg(
        expr("greatest(hll_sketch_estimate(hll_union_agg(sketch)), 1) AS vessels")
    )


@tidy
def mooring_zones(
    fixes: DataFrame, cells_per_degree: int = 200, min_vessels: int = 2
) -> DataFrame:
    """Detect berths and anchorages as connected components of adjacent grid cells.

    A cell qualifies if at least ``min_vessels`` distinct vessels were stationary in it.
    """
    # Node IDs order cells by x, then y. Padding rows keep the two poles from being adjacent.
    grid_rows = 180 * cells_per_degree + 3
    stationary_fixes = fixes.filter(is_stationary()).withColumns(
        grid_cell(cells_per_degree)
    )
    cell_vessels = materialize(
        stationary_fixes.selectExpr(
            *CELL_COLUMNS, f"cell_x * {grid_rows}L + cell_y AS node", "mmsi"
        ).distinct()
    )
    cell_counts = cell_vessels.groupBy("node", *CELL_COLUMNS).agg(
        expr("count(*) AS vessels")
    )
    dense_cells = materialize(cell_counts.filter(f"vessels >= {min_vessels}"))

    neighbours_sql = ", ".join(
        f"node + {offset}" for offset in (1, grid_rows - 1, grid_rows, grid_rows + 1)
    )
    candidate_edges = dense_cells.selectExpr(
        "node AS source", f"explode(array({neighbours_sql})) AS target"
    )
    edges = candidate_edges.join(
        dense_cells.selectExpr("node AS target"), "target", "semi"
    )
    cells = dense_cells.join(connected_components(edges), "node", "left").selectExpr(
        "*", "coalesce(component, node) AS zone"
    )
    zones = cells.groupBy("zone").agg(
        *sql_columns(
            "min_by(cell_x, node) AS zone_x",
            "min_by(cell_y, node) AS zone_y",
            "count(*) AS zone_cells",
        )
    )
    zone_vessels = cell_vessels.join(cells.select("node", "zone"), "node")
    zone_counts = zone_vessels.groupBy("zone").agg(
        expr("count(DISTINCT mmsi) AS zone_vessels")
    )
    enriched_cells = cells.join(materialize(zones.join(zone_counts, "zone")), "zone")
    return enriched_cells.select(
        *CELL_COLUMNS, "vessels", "zone_x", "zone_y", "zone_cells", "zone_vessels"
    )
