"""Classify vessel types from motion features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wakeline.functions.values import STILL_SOG, UNDER_WAY_SOG, placeholder_to_null
from wakeline.models import HOLDOUT_EXPR
from wakeline.models.features import with_motion_features, with_feature_vector
from wakeline.models.forest import fit_forest
from wakeline.operators.distribution import broadcast_if_small
from wakeline.operators.sequences import with_sequential_ids
from wakeline.storage.workspace import materialize, tidy

_CRUISE_SPEED = f"if(sog >= {UNDER_WAY_SOG}, sog, NULL)"
_SPEED_BANDS = (0, STILL_SOG, 2, 4, 6, 8, 10, 13, 16, 20, 30, 103)
_PROFILE_FEATURES = (
    f"avg({_CRUISE_SPEED})",
    f"stddev_pop({_CRUISE_SPEED})",
    "max(sog)",
    "avg(sog)",
    "try_divide(sum(sog * sog * sog), sum(sog * sog))",
    *(
        f"avg(int(sog >= {low} AND sog < {high}))"
        for low, high in zip(_SPEED_BANDS, _SPEED_BANDS[1:])
    ),
    "avg(made_good)",
    f"avg(abs(sog - previous_sog)) FILTER (WHERE least(sog, previous_sog) >= {UNDER_WAY_SOG})",
    f"avg(abs(turn)) FILTER (WHERE sog >= {UNDER_WAY_SOG})",
    f"avg(least(abs(turn), 20)) FILTER (WHERE sog >= {UNDER_WAY_SOG} AND turn IS NOT NULL)",
    f"avg(leg_seconds) FILTER (WHERE sog >= {UNDER_WAY_SOG})",
    f"avg(leg_seconds) FILTER (WHERE sog <= {STILL_SOG})",
    "stddev_pop(latitude)",
    "stddev_pop(longitude)",
    "avg(cos(2 * pi() * m / 86400))",
    "count(*)",
)


@tidy
def classify_ship_type(fixes: DataFrame) -> DataFrame:
    """Return each vessel's ``declared_type``, if any, and its motion-based ``predicted_type``."""
    with_motion = with_motion_features(
        fixes.withColumn("ship_type", placeholder_to_null("ship_type"))
    ).filter("own")
    feature_columns = [f"feature_{i}" for i in range(len(_PROFILE_FEATURES))]
    first_type = (
        "min_by(ship_type, struct(batch_id, seq)) FILTER (WHERE ship_type IS NOT NULL)"
    )
    profiles = with_motion.groupBy("mmsi").agg(
        F.expr(f"{first_type} AS declared_type"),
        # Cast to single precision to mask rounding differences caused by summation order.
        *(
            F.expr(f"float({expr}) AS {name}")
            for expr, name in zip(_PROFILE_FEATURES, feature_columns)
        ),
    )
    vessels = with_feature_vector(
        materialize(profiles).selectExpr("*", HOLDOUT_EXPR), feature_columns
    )

    training = vessels.filter("NOT held_out AND declared_type IS NOT NULL")
    type_counts = training.groupBy("declared_type").count()
    type_labels = with_sequential_ids(
        type_counts, "label", ["-count", "declared_type"], above=-1
    )
    type_labels = broadcast_if_small(
        type_labels.selectExpr("declared_type", "double(label) AS label")
    )
    num_classes = type_labels.count()
    if num_classes < 2:
        predictions = vessels.withColumn("prediction", lit(0.0))
    else:
        labelled = training.join(type_labels, "declared_type")
        predictions = fit_forest(
            labelled, ["mmsi"], num_classes, trees=40, depth=8
        ).transform(vessels)
    decoded = predictions.join(
        type_labels.toDF("predicted_type", "prediction"), "prediction", "left"
    )
    return decoded.select("mmsi", "declared_type", "held_out", "predicted_type")
