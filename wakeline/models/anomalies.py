"""Anomaly detection that ranks voyages by deviation from normal traffic for their ship type."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from wakeline.analytics.movement import time_span_columns, segment_voyages
from wakeline.functions import sql_columns
from wakeline.functions.values import UNDER_WAY_SOG, placeholder_to_null, sog_or_null
from wakeline.operators.areas import AreaIndex
from wakeline.operators.distribution import broadcast_if_small
from wakeline.operators.fixes import DAY_OF_FIX, POSITION_COLUMNS
from wakeline.operators.sequences import with_running_total
from wakeline.storage.workspace import materialize, tidy

_VOYAGE_KEYS = ["mmsi", "voyage_no"]
_GRID_CELL_EXPR = "floor(longitude * 10), floor(latitude * 10)"

# A fix is scored by the fraction of vessels in the same context that share its behaviour.
# Each aspect is a tuple of SQL expressions: (filter condition, context, behaviour).
_OPEN_WATER_ASPECTS = {
    "route": ("true", "ship_type", _GRID_CELL_EXPR),
    "course": (
        f"sog >= {UNDER_WAY_SOG} AND cog >= 0 AND cog < 360",
        _GRID_CELL_EXPR,
        "floor(cog / 45)",
    ),
}
_AREA_ASPECTS = {
    "area": ("true", "ship_type", "area_id"),
    "speed": ("sog IS NOT NULL", "ship_type, area_id", "floor(3 * ln(1 + sog))"),
}
ASPECTS = (*_OPEN_WATER_ASPECTS, *_AREA_ASPECTS)

# Pseudo-count that shrinks a voyage's score toward normal, as if it had this many extra typical fixes.
_PRIOR_FIXES = 5


@tidy
def score_voyages(fixes: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each voyage with its anomaly ``score``, rank (``place``) and main ``reason``.

    A fix's surprisal is the negative log of the fraction of vessels that share its behaviour.
    Counting distinct vessels rather than fixes stops one vessel from dominating the baseline.
    ``<aspect>_score`` is the z-score of a voyage's mean surprisal within its ship type. ``score``
    sums the positive z-scores, smoothed with a softplus so that normal voyages do not all tie.
    """
    fixes = materialize(
        fixes.select(
            *sql_columns("mmsi", *POSITION_COLUMNS, "cog", "destination"),
            sog_or_null().alias("sog"),
            placeholder_to_null("ship_type").alias("ship_type"),
        )
    )
    ship_types = fixes.groupBy("mmsi").agg(
        expr("min_by(ship_type, nvl2(ship_type, m, NULL)) AS ship_type")
    )
    voyages = materialize(segment_voyages(fixes).join(ship_types, "mmsi"))
    voyage_fixes = materialize(
        _with_voyage(fixes.drop("ship_type", "destination"), voyages)
    )
    area_fixes = AreaIndex(areas.select("area_id", "ring")).locate(voyage_fixes)
    counts = _count_behaviours(voyage_fixes, _OPEN_WATER_ASPECTS).union(
        _count_behaviours(area_fixes, _AREA_ASPECTS)
    )

    deviations = (
        _compute_deviation_scores(materialize(counts))
        .groupBy(*_VOYAGE_KEYS)
        .agg(
            *sql_columns(
                "sum(greatest(deviation, 0) + log1p(exp(-4 * abs(deviation))) / 4) AS score",
                "if(max(deviation) > 0, max(struct(deviation, aspect)).aspect, NULL) AS reason",
                *(
                    f"max(if(aspect = '{name}', deviation, NULL)) AS {name}_score"
                    for name in ASPECTS
                ),
            )
        )
    )
    scored = materialize(
        voyages.join(deviations, _VOYAGE_KEYS).withColumn("fleet", lit(0))
    )
    ranked = with_running_total(
        scored,
        "place",
        ["fleet"],
        ["score DESC", *_VOYAGE_KEYS],
        "floor(-1000 * score)",
    )
    return ranked.select(
        *(
            "place",
            *_VOYAGE_KEYS,
            "ship_type",
            *time_span_columns(),
            "fixes",
            "score",
            "reason",
        ),
        *(f"{name}_score" for name in ASPECTS),
    )


def _with_voyage(fixes: DataFrame, voyages: DataFrame) -> DataFrame:
    """Return the fixes that belong to a voyage, with its voyage number and ship type added."""
    # Assign voyages with a running total: add the voyage number at the start, subtract it after the end.
    boundaries = voyages.selectExpr(
        "mmsi", "stack(2, start_m, voyage_no, end_m + 1, -voyage_no) AS (m, step)"
    )
    events = fixes.selectExpr("*", "0L AS step").unionByName(
        boundaries, allowMissingColumns=True
    )
    numbered = with_running_total(
        events, "voyage_no", ["mmsi"], ["m", "step = 0"], DAY_OF_FIX, "step"
    )
    return numbered.filter("step = 0").join(
        voyages.select(*_VOYAGE_KEYS, "ship_type"), _VOYAGE_KEYS
    )


def _count_behaviours(
    fixes: DataFrame, aspects: dict[str, tuple[str, str, str]]
) -> DataFrame:
    """Count fixes per voyage, aspect, context (``setting``) and behaviour."""
    stack_args = ", ".join(
        f"'{name}', {condition}, xxhash64({context}), xxhash64({behaviour})"
        for name, (condition, context, behaviour) in aspects.items()
    )
    stacked = fixes.selectExpr(
        *_VOYAGE_KEYS,
        "ship_type",
        f"stack({len(aspects)}, {stack_args}) AS (aspect, applies, setting, behaviour)",
    )
    applicable = stacked.filter("applies").drop("applies")
    return applicable.groupBy(*applicable.columns).agg(expr("count(*) AS fixes"))


def _compute_deviation_scores(behaviour_counts: DataFrame) -> DataFrame:
    """Standardise mean surprisal per voyage and aspect against voyages of the same ship type."""
    context_keys = ["aspect", "setting"]
    behaviour_keys = ["aspect", "setting", "behaviour"]
    context_totals = behaviour_counts.groupBy(*context_keys).agg(
        expr("count(DISTINCT mmsi) AS present")
    )
    behaviour_totals = behaviour_counts.groupBy(*behaviour_keys).agg(
        expr("count(DISTINCT mmsi) AS alike")
    )
    surprisals = behaviour_totals.join(context_totals, context_keys).selectExpr(
        *behaviour_keys, "ln(present / alike) AS surprise"
    )
    per_voyage = materialize(
        behaviour_counts.join(
            broadcast_if_small(materialize(surprisals)), behaviour_keys
        )
        .groupBy(*_VOYAGE_KEYS, "aspect", expr("coalesce(ship_type, '') AS peers"))
        .agg(
            *sql_columns(
                "sum(surprise * fixes) / sum(fixes) AS surprise", "sum(fixes) AS fixes"
            )
        )
    )
    peer_stats = per_voyage.groupBy("aspect", "peers").agg(
        *sql_columns("avg(surprise) AS mean", "stddev_pop(surprise) AS spread")
    )
    shrinkage_factor = f"fixes / (fixes + {_PRIOR_FIXES})"
    return per_voyage.join(
        broadcast_if_small(peer_stats), ["aspect", "peers"]
    ).selectExpr(
        *_VOYAGE_KEYS,
        "aspect",
        f"(surprise - mean) / greatest(spread, 0.1) * {shrinkage_factor} AS deviation",
    )
