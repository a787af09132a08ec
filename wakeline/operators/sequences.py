"""Skew-resistant window operations on sequences too large for a single task.

A window partitioned only by vessel would send a shared MMSI, which can account for a third of a
feed, to a single task. These operators split each sequence into blocks, such as days, and process
them independently. Only one or two rows per block are combined to carry state across boundaries.

Keys must not be null, and a ``block_expr`` must be non-decreasing in the sort order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import sql_columns
from wakeline.functions.times import DAY
from wakeline.storage.workspace import materialize


def window_clause(keys: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    """Build a SQL ``OVER`` clause."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)} {frame})"


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block_expr: str,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous_<column>`` and ``next_<column>``: lag and lead over the whole sequence."""
    block_window = window_clause([*keys, "_block"], order)
    key_window = window_clause(keys, order)
    shifts = [("lag", name, f"previous_{name}", "_first") for name in previous]
    shifts += [("lead", name, f"next_{name}", "_last") for name in following]
    flagged = df.selectExpr("*", f"{block_expr} AS _block").selectExpr(
        "*",
        f"lag(false, 1, true) {block_window} AS _first",
        f"lead(false, 1, true) {block_window} AS _last",
        *(
            f"{func}({name}) {block_window} AS {alias}"
            for func, name, alias, _ in shifts
        ),
    )
    interior_rows = flagged.filter("NOT (_first OR _last)").drop(
        "_block", "_first", "_last"
    )
    boundary_rows = flagged.filter("_first OR _last").selectExpr(
        *df.columns,
        *(
            f"if({boundary_flag}, {func}({name}) {key_window}, {alias}) AS {alias}"
            for func, name, alias, boundary_flag in shifts
        ),
    )
    return interior_rows.unionByName(boundary_rows)


def with_running_total(
    df: DataFrame,
    output_column: str,
    keys: Sequence[str],
    order: Sequence[str],
    block_expr: str,
    value_expr: str = "1",
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value_expr``; by default, the row number."""
    with_block = df.selectExpr("*", f"{block_expr} AS _block")
    block_keys = [*keys, "_block"]
    block_totals = with_block.groupBy(*block_keys).agg(
        F.expr(f"sum({value_expr}) AS _total")
    )
    offsets = block_totals.selectExpr(
        *block_keys,
        f"sum(_total) {window_clause(keys, ['_block'])} - _total AS _offset",
    )
    cumulative_window = window_clause(block_keys, order, "ROWS UNBOUNDED PRECEDING")
    return with_block.join(offsets, block_keys).selectExpr(
        *df.columns,
        f"_offset + sum({value_expr}) {cumulative_window} AS {output_column}",
    )


def with_sequential_ids(
    df: DataFrame, output_column: str, order: Sequence[str], above: int
) -> DataFrame:
    """Add consecutive ids starting at ``above + 1``, sorted by the SQL expressions in ``order``.

    Rows are numbered within range partitions and shifted by a per-partition offset, so the ids
    do not depend on partition boundaries. Only one summary row per partition is collected.
    """
    indexed = materialize(
        df.orderBy(*sql_columns(*order)).selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _place",
        )
    )
    partition_stats = (
        indexed.groupBy("_part").agg(*sql_columns("min(_place)", "count(*)")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    for partition_id, first_index, count in sorted(partition_stats):
        offsets[partition_id] = above + 1 - first_index
        above += count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    return indexed.selectExpr(*df.columns, f"_place + {offset_expr} AS {output_column}")


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    labels: Sequence[str] = (),
    *,
    reach: str | None = None,
    ties: Sequence[str] = (),
    block_seconds: int = DAY,
    totals: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Group consecutive rows into sessions, ordered by epoch seconds ``m`` and then ``ties``.

    A row continues the previous row's session if their ``labels`` are equal and the previous
    ``m`` is at least the current row's ``reach``, a SQL cutoff expression such as ``m - 1800``.

    Returns one row per session with the keys, the labels, ``start_m``, ``end_m``, ``rows`` and
    ``run_no``, which orders sessions that start in the same second. ``totals`` maps additional
    output columns to ``(function, expression)``, where the function is ``sum``, ``min`` or ``max``.
    """
    totals = {
        "start_m": ("min", "m"),
        "end_m": ("max", "m"),
        "rows": ("sum", "1"),
        **(totals or {}),
    }
    same_labels = [f"_before.{label} <=> {label}" for label in labels]

    with_block = df.selectExpr(
        "*", f"floor(m / {block_seconds}) AS _block", f"{reach or -(2**62)} AS _reach"
    )
    numbered_rows = _with_run_number(
        with_block,
        partition=[*keys, "_block"],
        order=["m", *ties],
        compared=["m", *labels],
        goes_on=["_before.m >= _reach", *same_labels],
    )
    # Only sessions at a block boundary can merge, so they share a window partition (null `_lane`).
    # The rest stay partitioned by block.
    partial_sessions = numbered_rows.groupBy(
        *keys, "_block", F.expr("_run AS run_no"), *labels
    ).agg(
        *sql_columns("if(max(_rim), NULL, _block) AS _lane", "min(_reach) AS _reach"),
        *(
            F.expr(f"{agg_func}({expr}) AS {name}")
            for name, (agg_func, expr) in totals.items()
        ),
    )
    numbered_partials = _with_run_number(
        partial_sessions,
        partition=[*keys, "_lane"],
        order=["_block", "run_no"],
        compared=["_block", "end_m", *labels],
        goes_on=["_before._block < _block", "_before.end_m >= _reach", *same_labels],
    )
    sessions = numbered_partials.groupBy(*keys, "_lane", "_run", *labels).agg(
        F.expr("min_by(run_no, _block) AS run_no"),
        *(
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, (agg_func, _) in totals.items()
        ),
    )
    return sessions.drop("_lane", "_run")


def lower_median(
    df: DataFrame, keys: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Compute the exact median of ``column`` per key, using the lower middle for even counts."""
    counts = df.groupBy(*keys, column).agg(F.expr("count(*) AS _count"))
    ranked = with_running_total(
        counts, "_rank", keys, [column], f"floor({column} / 4096)", "_count"
    )
    group_sizes = counts.groupBy(*keys).agg(F.expr("sum(_count) AS _size"))
    medians = ranked.join(group_sizes, list(keys)).filter(
        "2 * (_rank - _count) < _size AND _size <= 2 * _rank"
    )
    return medians.selectExpr(*keys, f"{column} AS {output_column}")


def _with_run_number(
    df: DataFrame,
    partition: list[str],
    order: list[str],
    compared: list[str],
    goes_on: list[str],
) -> DataFrame:
    """Add the run number ``_run``, and ``_rim`` to flag each partition's first and last rows.

    A new run starts at each row that fails any ``goes_on`` condition. The conditions can read the
    previous row's ``compared`` columns from the ``_before`` struct.
    """
    window = window_clause(partition, order)
    lagged = df.selectExpr(
        "*",
        f"lag(struct({', '.join(compared)})) {window} AS _before",
        f"lead(false, 1, true) {window} AS _last",
    )
    cumulative_window = window_clause(partition, order, "ROWS UNBOUNDED PRECEDING")
    return lagged.selectExpr(
        *df.columns,
        "_before IS NULL OR _last AS _rim",
        f"sum(if({' AND '.join(goes_on)}, 0, 1)) {cumulative_window} AS _run",
    )
