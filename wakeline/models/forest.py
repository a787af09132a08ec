"""Deterministic random forest training."""

from collections.abc import Sequence

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from wakeline.models import SEED
from wakeline.operators.distribution import repartition_for_parallelism


def fit_forest(
    train_df: DataFrame, key_cols: Sequence[str], classes: int, trees: int, depth: int
) -> RandomForestClassificationModel:
    """Fit a random forest classifier that predicts ``label`` from ``features``.

    Bootstrap sampling depends on row order within each partition, so rows are first repartitioned
    and sorted by the unique key ``key_cols``. Reruns and retried tasks then sample the same rows.
    """
    sorted_df = repartition_for_parallelism(
        train_df.select(*key_cols, "label", "features"), *key_cols
    ).sortWithinPartitions(*key_cols)
    labelled_df = sorted_df.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": classes}}
    )
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=2, seed=SEED
    )
    return classifier.fit(labelled_df)
