"""Short-term vessel position forecasting."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wakeline.functions import sql_columns
from wakeline.functions.geodesy import METRES_PER_DEGREE, KNOT_M_PER_S, wrap_degrees
from wakeline.functions.times import to_time
from wakeline.functions.values import is_under_way
from wakeline.models import HOLDOUT_EXPR
from wakeline.models.features import with_motion_features, with_feature_vector
from wakeline.operators.sequences import window_clause
from wakeline.storage.workspace import materialize

_AXES = {"east": "sin", "north": "cos"}
_BASE_PREDICTORS = ("reported", "tracked", "earlier")
_DEAD_RECKONING_WEIGHTS = (1.0, 0.0, 0.0)

# A dead-reckoning error above this fraction of the predicted distance means the vessel turned or
# stopped. No weighting of velocities can predict that, so such examples are excluded from training.
_STEADY_SHARE = 0.25


def forecast_positions(
    fixes: DataFrame, soonest: int = 600, latest: int = 1_200
) -> DataFrame:
    """For each fix under way, predict the position at the first fix within the forecast horizon.

    The horizon is ``soonest`` to ``latest`` seconds ahead. The reported velocity, the velocity made
    good since the previous fix and the previously reported velocity each have different noise, so
    the forecast uses a weighted sum of them, fitted by linear regression.
    """
    examples = materialize(_build_examples(fixes, soonest, latest))
    weights = _fit_weights(examples.filter("NOT held_out"))
    east_expr, north_expr = (
        " + ".join(
            f"{weight}D * {predictor}_{axis}"
            for weight, predictor in zip(weights, _BASE_PREDICTORS)
        )
        for axis in _AXES
    )
    return examples.select(
        *sql_columns("seq", "mmsi"),
        to_time("target_m").alias("target_time"),
        "held_out",
        expr(
            f"greatest(-90, least(90, latitude + ({north_expr}) / {METRES_PER_DEGREE}D)) AS predicted_latitude"
        ),
        wrap_degrees(f"longitude + ({east_expr}) / east_scale").alias(
            "predicted_longitude"
        ),
    )


def _build_examples(fixes: DataFrame, soonest: int, latest: int) -> DataFrame:
    """Return each origin fix with its base predictions and actual displacement, in metres."""
    # In descending time order the window frame only grows, so the target is found in one pass.
    lookahead_window = window_clause(
        ["mmsi", "day"],
        ["m DESC"],
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {soonest} PRECEDING",
    )
    with_targets = with_motion_features(fixes, after=latest).selectExpr(
        "*",
        *(
            f"last({name}) {lookahead_window} AS target_{name}"
            for name in ("m", "latitude", "longitude")
        ),
        f"{METRES_PER_DEGREE}D * greatest(cos(radians(latitude)), 1e-6) AS east_scale",
    )
    origin_fixes = with_targets.filter(f"own AND target_m - m <= {latest}").filter(
        is_under_way()
    )

    def displacement_expr(axis: str, start_prefix: str, end_prefix: str) -> str:
        if axis == "north":
            return f"({end_prefix}latitude - {start_prefix}latitude) * {METRES_PER_DEGREE}D"
        return f"(pmod({end_prefix}longitude - {start_prefix}longitude + 180, 360) - 180) * east_scale"

    columns = []
    for axis, trig_fn in _AXES.items():
        reported = f"sog * {KNOT_M_PER_S}D * {trig_fn}(radians(cog))"
        tracked = f"nvl2(made_good, {displacement_expr(axis, 'previous_', '')} / leg_seconds, NULL)"
        earlier = f"previous_sog * {KNOT_M_PER_S}D * {trig_fn}(radians(previous_cog))"
        is_steady = "abs(turn) < 15 AND abs(sog - previous_sog) < 0.25 * sog"
        fallback = f"{reported}, {tracked}, 0"
        velocities = (
            reported,
            f"if({is_steady}, {tracked}, NULL)",
            f"if({is_steady}, {earlier}, NULL)",
        )
        for predictor, velocity in zip(_BASE_PREDICTORS, velocities):
            columns.append(
                f"coalesce({velocity}, {fallback}) * (target_m - m) AS {predictor}_{axis}"
            )
        columns.append(f"{displacement_expr(axis, '', 'target_')} AS actual_{axis}")
    return origin_fixes.selectExpr(
        "seq",
        "mmsi",
        HOLDOUT_EXPR,
        "target_m",
        "latitude",
        "longitude",
        "east_scale",
        *columns,
    )


def _fit_weights(train_df: DataFrame) -> tuple[float, ...]:
    """Fit one weight per base predictor, shared across both axes."""
    steady_df = train_df.filter(
        "hypot(actual_east - reported_east, actual_north - reported_north)"
        f" < {_STEADY_SHARE} * hypot(reported_east, reported_north)"
    )
    if steady_df.isEmpty():
        return _DEAD_RECKONING_WEIGHTS
    stack_args = ", ".join(
        f"{name}_{axis}" for axis in _AXES for name in ("actual", *_BASE_PREDICTORS)
    )
    stacked_df = steady_df.selectExpr(
        f"stack(2, {stack_args}) AS (label, {', '.join(_BASE_PREDICTORS)})"
    )
    regression = LinearRegression(fitIntercept=False, regParam=1e-3, solver="normal")
    return tuple(
        map(
            float,
            regression.fit(
                with_feature_vector(stacked_df, _BASE_PREDICTORS)
            ).coefficients,
        )
    )
