"""Fishing activity detection from vessel movement."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wakeline.models import HOLDOUT_EXPR
from wakeline.models.features import with_motion_features, with_feature_vector
from wakeline.models.forest import fit_forest
from wakeline.operators.sequences import window_clause
from wakeline.storage.workspace import materialize

# Navigational status values for "fishing" and "not reported".
FISHING_STATUS = "Engaged in fishing"
UNKNOWN_STATUS = "Unknown value"

_CONTEXT_SECONDS = 1_200
_CONTEXT_WINDOW = window_clause(
    ["mmsi", "day"], ["m"], "ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING"
)
_FEATURES = {
    "speed": "coalesce(sog, made_good)",
    "made_good": "made_good",
    "turning": "abs(turn)",
    "slowest": f"min(sog) {_CONTEXT_WINDOW}",
    "fastest": f"max(sog) {_CONTEXT_WINDOW}",
    "winding": f"avg(abs(turn)) {_CONTEXT_WINDOW}",
}


def detect_fishing(fixes: DataFrame) -> DataFrame:
    """Predict a ``fishing_score`` from 0 to 1 for each fix, using crew-reported statuses as labels.

    Fishing involves sustained low speed and frequent turns, so the features include rolling
    aggregates over the three preceding and three following fixes.
    """
    features_df = with_motion_features(
        fixes, _CONTEXT_SECONDS, _CONTEXT_SECONDS
    ).selectExpr(
        *("seq", "mmsi", "own", HOLDOUT_EXPR),
        f"nullif(nav_status, '{UNKNOWN_STATUS}') = '{FISHING_STATUS}' AS declared_fishing",
        *(f"float({expr}) AS {name}" for name, expr in _FEATURES.items()),
    )
    examples = with_feature_vector(
        materialize(features_df.filter("own")), list(_FEATURES)
    )
    train_df = examples.filter("NOT held_out AND declared_fishing IS NOT NULL")
    if train_df.filter("declared_fishing").isEmpty():
        scored_df = examples.withColumn("fishing_score", lit(0.0))
    else:
        labelled_df = train_df.selectExpr("*", "double(declared_fishing) AS label")
        model = fit_forest(labelled_df, ["seq", "mmsi"], classes=2, trees=8, depth=6)
        scored_df = model.transform(examples).withColumn(
            "fishing_score", vector_to_array(col("probability"))[1]
        )
    return scored_df.select(
        "seq", "mmsi", "declared_fishing", "held_out", "fishing_score"
    )
