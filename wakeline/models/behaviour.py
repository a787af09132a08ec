"""Clustering of vessels by movement behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wakeline.functions import sql_columns
from wakeline.functions.values import STILL_SOG, sog_or_null
from wakeline.models import SEED
from wakeline.models.features import with_feature_vector
from wakeline.operators.distribution import run_concurrently
from wakeline.storage.workspace import materialize

FEATURES = ("mean_sog", "sd_sog", "still_share")

# A standard deviation below this is rounding error in a constant feature, which scaling would amplify.
_MIN_SPREAD = 1e-12


def cluster_behaviour(
    fixes: DataFrame, groups: int = 6, min_fixes: int = 10, restarts: int = 4
) -> DataFrame:
    """Return the speed profile and k-means ``cluster_id`` of each vessel with enough valid fixes.

    K-means can converge to a poor local optimum, so the lowest-cost of ``restarts`` runs is used.
    """
    aggregations = sql_columns(
        "avg(sog) AS mean_sog",
        "stddev_pop(sog) AS sd_sog",
        f"avg(int(sog <= {STILL_SOG})) AS still_share",
        "count(*) AS fixes",
    )
    profiles = (
        fixes.filter(sog_or_null().isNotNull()).groupBy("mmsi").agg(*aggregations)
    )
    profiles = materialize(profiles.filter(f"fixes >= {min_fixes}").drop("fixes"))
    feature_stats = profiles.selectExpr(
        *(f"array(avg({f}), stddev_pop({f}))" for f in FEATURES)
    ).first()
    scaled_exprs = [
        f"({name} - {mean}D) / {stddev}D"
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
        if stddev and stddev > _MIN_SPREAD
    ]
    if not scaled_exprs:
        return profiles.withColumn("cluster_id", lit(0))
    features_df = with_feature_vector(profiles, scaled_exprs)
    estimators = (
        KMeans(
            k=groups, seed=SEED + run, maxIter=50, tol=0.005, predictionCol="cluster_id"
        )
        for run in range(restarts)
    )
    models = run_concurrently(
        fixes.sparkSession, *(partial(kmeans.fit, features_df) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
