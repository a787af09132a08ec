"""Motion features derived only from time, position, speed and course."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from wakeline.functions.geodesy import KNOT_M_PER_S, is_jump, wrap_degrees
from wakeline.functions.values import sog_or_null
from wakeline.operators.fixes import (
    VESSEL_DAY_WINDOW,
    MAX_GAP_SECONDS,
    POSITION_COLUMNS,
    with_leg,
    with_day_overlap,
)

# Outside the range of every real feature, so tree models can isolate nulls with a split.
NULL_SENTINEL = -1_000.0


def with_motion_features(
    fixes: DataFrame, before: int = 0, after: int = 0
) -> DataFrame:
    """Set invalid ``sog`` and ``cog`` to null and add features relative to the previous fix.

    Adds ``previous_<column>``, the leg columns, the speed ``made_good`` in knots and the ``turn``
    in degrees. Windows partitioned by ``mmsi`` and ``day`` can look back ``before`` seconds and
    ahead ``after`` seconds from each ``own`` row; the other rows only provide window context.
    """
    cleaned = fixes.withColumns(
        {"sog": sog_or_null(), "cog": F.expr("if(cog >= 0 AND cog < 360, cog, NULL)")}
    )
    within_max_gap = f"m - lag(m) {VESSEL_DAY_WINDOW} <= {MAX_GAP_SECONDS}"
    lag_exprs = (
        f"if({within_max_gap}, lag({name}) {VESSEL_DAY_WINDOW}, NULL) AS previous_{name}"
        for name in (*POSITION_COLUMNS, "sog", "cog")
    )
    legs = with_leg(
        with_day_overlap(cleaned, before + MAX_GAP_SECONDS, after).selectExpr(
            "*", *lag_exprs
        )
    )
    is_plausible = ~is_jump("leg_m", "leg_seconds")
    return legs.withColumns(
        {
            "made_good": when(
                is_plausible, F.expr(f"leg_m / leg_seconds / {KNOT_M_PER_S}D")
            ),
            "turn": when(is_plausible, wrap_degrees("cog - previous_cog")),
        }
    )


def with_feature_vector(
    df: DataFrame, exprs: Sequence[str], fill_value: float = NULL_SENTINEL
) -> DataFrame:
    """Assemble SQL expressions into a ``features`` vector, replacing nulls with ``fill_value``."""
    filled_exprs = ", ".join(
        f"coalesce(double({expr}), {fill_value}D)" for expr in exprs
    )
    return df.withColumn("features", array_to_vector(F.expr(f"array({filled_exprs})")))
