"""Vessel behaviour models trained with Spark.

Supervised models hold out 20% of vessels from training, splitting by vessel rather than by row,
and flag them as ``held_out``. Every row gets a prediction, so accuracy can be evaluated directly
from the output.
"""

HOLDOUT_EXPR = "mmsi % 10 IN (1, 6, -1, -6) AS held_out"
SEED = 20240328
