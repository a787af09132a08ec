"""Predict the next port and the passage time from information available at departure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, when

from wakeline.analytics.ports import ROUTE_COLUMNS, find_passages
from wakeline.functions.geodesy import KNOT_M_PER_S, distance_m
from wakeline.functions.times import HOUR, to_time
from wakeline.functions.values import is_under_way, placeholder_to_null
from wakeline.models import HOLDOUT_EXPR
from wakeline.operators.distribution import broadcast_if_small
from wakeline.operators.fixes import (
    VESSEL_DAY_WINDOW,
    POSITION_COLUMNS,
    with_day_overlap,
)
from wakeline.operators.sequences import lower_median, window_clause
from wakeline.storage.workspace import materialize, tidy

# SQL expressions for the features known at departure and their weights, most informative first.
_FEATURE_WEIGHTS = {
    "concat(from_port, '>', declared)": 2.0,
    "declared": 2.0,
    "string(from_port)": 1.0,
    "''": 0.01,
}
_DECLARED_FEATURE_INDEX = list(_FEATURE_WEIGHTS).index("declared")
_PRIOR_FEATURE_INDEX = list(_FEATURE_WEIGHTS).index("''")

# Maximum age of a destination or speed that is forward-filled into later fixes.
_LOOKBACK_SECONDS = 2 * HOUR

_ROUTE_NAME = "concat(from_port, '>', to_port)"
_MIN_EXAMPLES = 3

# Fallback speed for vessels that have not reported one.
_DEFAULT_KNOTS = 10.0


@tidy
def predict_next_port(fixes: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each passage's ``predicted_port``, from its departure port and declared destination.

    Destinations are often abbreviated or misspelled, so the mapping from text to port is learned
    from actual arrivals; each charted port name adds one training example. Each feature scores its
    most frequent ports by their weighted share of its examples, and the top-scoring port is chosen.
    """
    with_destination = _with_forward_fill(
        fixes, "destination", placeholder_to_null("destination")
    )
    passages = find_passages(with_destination, areas, ["destination"]).selectExpr(
        "mmsi",
        "departure_m",
        *ROUTE_COLUMNS,
        HOLDOUT_EXPR,
        f"{_port_name_sql('previous_destination')} AS declared",
    )
    features = passages.selectExpr(
        "*", f"posexplode(array({', '.join(_FEATURE_WEIGHTS)})) AS (clue, value)"
    )

    seed_examples = areas.filter("kind = 'port'").selectExpr(
        f"stack(2, {_DECLARED_FEATURE_INDEX}, {_port_name_sql('name')}, {_PRIOR_FEATURE_INDEX}, '')",
        "area_id",
    )
    examples = (
        features.filter("NOT held_out")
        .select("clue", "value", "to_port")
        .union(seed_examples)
    )
    counts = examples.dropna().groupBy("clue", "value", expr("to_port AS port")).count()
    window_spec = ["clue", "value"], ["count DESC", "port"]
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    weight = f"array({', '.join(f'{weight}D' for weight in _FEATURE_WEIGHTS.values())})[clue]"
    # Keep the top two ports per feature value, in case the first is the departure port.
    top_ports = counts.selectExpr(
        *(
            "clue",
            "value",
            "port",
            f"row_number() {window_clause(*window_spec)} AS place",
        ),
        f"{weight} * count / (1 + sum(count) {window_clause(*window_spec, unbounded_frame)}) AS backing",
    ).filter("place <= 2")

    scored = features.join(
        broadcast_if_small(materialize(top_ports)), ["clue", "value"]
    )
    predictions = (
        scored.filter("port != from_port")
        .groupBy("mmsi", "departure_m", *ROUTE_COLUMNS, "held_out")
        .agg(expr("min_by(port, struct(-backing, port)) AS predicted_port"))
    )
    return _with_departure_time(predictions)


@tidy
def predict_passage_time(fixes: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each passage's ``predicted_seconds``, from its two ports and its departure speed.

    The baseline estimate, distance over speed, is scaled by the median ratio of actual to
    estimated time on the same route, or by the global median if the route has too few examples.
    """
    with_speed = _with_forward_fill(fixes, "knots", when(is_under_way(), col("sog")))
    passages = find_passages(with_speed, areas, ["knots"]).selectExpr("*", HOLDOUT_EXPR)
    port_centres = areas.filter("kind = 'port' AND size(ring) >= 3").selectExpr(
        "area_id",
        *(
            f"(array_min(ring.{axis}) + array_max(ring.{axis})) / 2 AS {axis}"
            for axis in "xy"
        ),
    )
    port_centres = broadcast_if_small(port_centres)
    for end in ("from", "to"):
        passages = passages.join(
            port_centres.toDF(f"{end}_port", f"{end}_x", f"{end}_y"), f"{end}_port"
        )
    distance = greatest(distance_m("from_y", "from_x", "to_y", "to_x"), lit(1.0))
    speed = expr(f"coalesce(previous_knots, {_DEFAULT_KNOTS}D) * {KNOT_M_PER_S}D")
    with_estimate = passages.withColumn("estimate", distance / speed)

    # Each training passage contributes to its own route and to the global fallback, keyed by ''.
    ratios = with_estimate.filter("NOT held_out").selectExpr(
        f"explode(array({_ROUTE_NAME}, '')) AS route",
        "ceil(1000 * seconds / estimate) AS permille",
    )
    ratios = materialize(ratios)
    frequent_routes = (
        ratios.groupBy("route").count().filter(f"count >= {_MIN_EXAMPLES}")
    )
    medians = lower_median(ratios, ["route"], "permille", "permille")
    medians = materialize(medians.join(frequent_routes, "route", "semi"))
    global_median = medians.filter("route = ''").first()
    with_route = with_estimate.selectExpr("*", f"{_ROUTE_NAME} AS route")
    predictions = with_route.join(
        broadcast_if_small(medians), "route", "left"
    ).selectExpr(
        *("mmsi", "departure_m", "to_port", "seconds AS actual_seconds", "held_out"),
        f"estimate * coalesce(permille, {global_median.permille if global_median else 1000}) / 1000"
        " AS predicted_seconds",
    )
    return _with_departure_time(predictions)


def _with_forward_fill(fixes: DataFrame, name: str, value: Column) -> DataFrame:
    """Return positions with ``value`` forward-filled for up to ``_LOOKBACK_SECONDS``."""
    with_overlap = with_day_overlap(
        fixes.select("mmsi", *POSITION_COLUMNS, value.alias(name)),
        before=_LOOKBACK_SECONDS,
    )
    with_latest = with_overlap.selectExpr(
        "*",
        f"last(nvl2({name}, struct(m, {name}), NULL), true) {VESSEL_DAY_WINDOW} AS told",
    )
    return with_latest.filter("own").selectExpr(
        "mmsi",
        *POSITION_COLUMNS,
        f"if(m - told.m <= {_LOOKBACK_SECONDS}, told.{name}, NULL) AS {name}",
    )


def _port_name_sql(column: str) -> str:
    """Return SQL for the upper-case alphanumeric port name in text like ``Origin>Port, pier 4``."""
    port = f"substring_index(substring_index({column}, '>', -1), ',', 1)"
    return rf"nullif(upper(regexp_replace({port}, r'[^\p{{L}}\p{{N}}]', '')), '')"


def _with_departure_time(df: DataFrame) -> DataFrame:
    with_timestamp = df.withColumn("departure_m", to_time("departure_m"))
    return with_timestamp.withColumnRenamed("departure_m", "departure_time")
