"""Port analytics: port calls, passages between ports and the resulting route network."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wakeline.analytics.movement import MIN_STOP_SECONDS
from wakeline.functions import sql_columns
from wakeline.functions.geodesy import is_jump
from wakeline.functions.times import DAY, epoch_seconds, to_time
from wakeline.functions.values import STILL_SOG
from wakeline.operators.areas import AreaIndex
from wakeline.operators.fixes import (
    POSITION_COLUMNS,
    with_adjacent_fixes,
    with_leg,
    with_nearby_fixes,
)
from wakeline.operators.graphs import page_rank, shortest_paths
from wakeline.operators.sequences import lower_median, sessionize, with_lag_lead
from wakeline.storage.workspace import materialize, tidy

ROUTE_COLUMNS = ["from_port", "to_port"]


def fixes_in_port(
    fixes: DataFrame, areas: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``mmsi``, ``m``, ``port`` and the given ``columns`` for each fix inside a port.

    Where ports overlap, the lowest area id is used.
    """
    port_index = AreaIndex(areas.filter("kind = 'port'").select("area_id", "ring"))
    return (
        port_index.locate(
            fixes.select(*dict.fromkeys(["mmsi", *POSITION_COLUMNS, *columns]))
        )
        .groupBy("m", "mmsi")
        .agg(
            *sql_columns(
                "min(area_id) AS port",
                *(f"first({name}) AS {name}" for name in columns),
            )
        )
    )


def draught_changes(fixes: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the arrival and departure draught of each port call; an increase suggests loading.

    A call is a run of consecutive fixes in one port, regardless of reporting gaps. Crews often
    update the draught only on departure, so the first fix after the call is also considered.
    """
    draught_fixes = fixes.selectExpr(
        "mmsi", *POSITION_COLUMNS, "if(draught > 0, struct(m, draught), NULL) drawn"
    )
    fixes_with_adjacent = with_adjacent_fixes(
        draught_fixes, previous=["m"], following=["drawn"]
    )
    port_calls = sessionize(
        fixes_in_port(
            fixes_with_adjacent, areas, ["previous_m", "drawn", "next_drawn"]
        ),
        ["mmsi"],
        ["port"],
        reach="coalesce(previous_m, m)",
        totals={
            "earliest": ("min", "coalesce(drawn, next_drawn)"),
            "latest": ("max", "coalesce(next_drawn, drawn)"),
        },
    )
    return port_calls.filter(f"end_m - start_m >= {MIN_STOP_SECONDS}").select(
        *sql_columns("mmsi", "port AS port_id"),
        *(
            to_time("start_m").alias("arrival_time"),
            to_time("end_m").alias("departure_time"),
        ),
        *sql_columns(
            "if(earliest.m < latest.m, earliest.draught, NULL) AS draught_in",
            "if(earliest.m < latest.m, latest.draught, NULL) AS draught_out",
            "if(earliest.m < latest.m, latest.draught - earliest.draught, NULL) AS change_m",
        ),
    )


@tidy
def waiting_times(fixes: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each port arrival that followed a wait at anchor, with the waiting time.

    The waiting time sums the intervals ending at each stationary fix in an anchorage since the
    vessel was last in a port. Reporting gaps are excluded, and a position inside both a port and
    an anchorage counts as in port.
    """
    harbour_areas = areas.filter("kind IN ('port', 'anchorage')").select(
        "area_id", "kind", "ring"
    )
    fixes_with_previous = with_nearby_fixes(
        fixes.select("mmsi", *POSITION_COLUMNS, "sog"), previous=["m"]
    )
    matches_by_fix = (
        AreaIndex(harbour_areas).locate(fixes_with_previous).groupBy("m", "mmsi")
    )
    harbour_fixes = matches_by_fix.agg(
        expr("min(if(kind = 'port', area_id, NULL)) AS port"),
        expr(f"max(if(sog BETWEEN 0 AND {STILL_SOG}, m - previous_m, NULL)) AS still"),
    )
    aggregations = {"waited": ("sum", "if(port IS NULL, still, NULL)")}
    visits = materialize(
        sessionize(harbour_fixes, ["mmsi"], ["port"], totals=aggregations)
    )
    day_sql = f"floor(start_m / {DAY})"
    arrivals = with_lag_lead(
        visits, ["mmsi"], ["start_m"], day_sql, previous=["waited"]
    )
    return arrivals.filter("previous_waited > 0").select(
        *sql_columns("mmsi", "port AS port_id"),
        to_time("start_m").alias("arrival_time"),
        expr("previous_waited AS waited_seconds"),
    )


def find_passages(
    fixes: DataFrame, areas: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Find plausible passages from a vessel's last fix in one port to its first fix in another.

    Returns ``mmsi``, ``from_port``, ``to_port``, ``departure_m``, ``arrival_m`` and ``seconds``.
    Each of ``extra_columns`` is taken from the arrival fix, and as ``previous_<column>`` from the
    departure fix.
    """
    port_fixes = fixes_in_port(fixes, areas, ["latitude", "longitude", *extra_columns])
    fixes_with_previous = with_adjacent_fixes(
        port_fixes, previous=[*POSITION_COLUMNS, "port", *extra_columns]
    )
    legs = with_leg(fixes_with_previous.filter("port != previous_port"))
    valid_legs = legs.filter(~is_jump("leg_m", "leg_seconds"))
    return materialize(
        valid_legs.selectExpr(
            *("mmsi", "previous_port AS from_port", "port AS to_port"),
            *("previous_m AS departure_m", "m AS arrival_m", "leg_seconds AS seconds"),
            *extra_columns,
            *(f"previous_{name}" for name in extra_columns),
        )
    )


def port_flows(fixes: DataFrame, areas: DataFrame) -> DataFrame:
    """Build the origin-destination matrix: passages, vessels and median sailing time per route."""
    passages = find_passages(fixes, areas)
    counts = passages.groupBy(*ROUTE_COLUMNS).agg(
        *sql_columns("count(*) AS passages", "count(DISTINCT mmsi) AS vessels")
    )
    return counts.join(
        lower_median(passages, ROUTE_COLUMNS, "seconds", "median_seconds"),
        ROUTE_COLUMNS,
    )


def eta_accuracy(
    fixes: DataFrame, areas: DataFrame, on_time_seconds: int = 1_800
) -> DataFrame:
    """Compare actual arrival times with the ETA reported just before arrival, per port."""
    eta_fixes = with_adjacent_fixes(
        fixes.select("mmsi", *POSITION_COLUMNS, "eta"), previous=["eta"]
    )
    passages = find_passages(
        eta_fixes.withColumnRenamed("previous_eta", "declared"), areas, ["declared"]
    )
    error = expr("arrival_m") - epoch_seconds("declared")
    errors = passages.select(expr("to_port AS port_id"), error.alias("error")).dropna()
    counts = errors.groupBy("port_id").agg(
        *sql_columns(
            "count(*) AS arrivals",
            f"count_if(abs(error) <= {on_time_seconds}) AS on_time",
        )
    )
    medians = lower_median(errors, ["port_id"], "error", "median_error_seconds")
    return counts.join(medians, "port_id")


@tidy
def port_importance(fixes: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute each port's departures, arrivals and PageRank ``score`` in the passage graph."""
    passages_by_route = find_passages(fixes, areas).groupBy(
        *sql_columns("from_port AS source", "to_port AS target")
    )
    edges = materialize(passages_by_route.agg(expr("count(*) AS weight")))
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, departures, arrivals)"
    )
    traffic = endpoints.groupBy("node").agg(
        *sql_columns("sum(departures) AS departures", "sum(arrivals) AS arrivals")
    )
    return traffic.join(page_rank(edges), "node").withColumnRenamed("node", "port_id")


@tidy
def fastest_routes(fixes: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths over observed routes, weighted by median sailing time."""
    edges = lower_median(find_passages(fixes, areas), ROUTE_COLUMNS, "seconds", "cost")
    paths = shortest_paths(edges.toDF("source", "target", "cost"))
    return paths.toDF(*ROUTE_COLUMNS, "total_seconds", "links")
