"""Jobs that rewrite a store. Each commits atomically, so an interrupted job changes nothing."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from wakeline.functions import sql_columns
from wakeline.operators import lookups, trajectories, vessels
from wakeline.operators.cleaning import (
    clean_reports,
    get_removed_reports,
    get_valid_reports,
)
from wakeline.operators.distribution import broadcast_if_small, run_concurrently
from wakeline.plans.ingest import DEFAULT_FEED, feed_batches
from wakeline.plans.loading import load_dimension, load_trajectories, load_vessels
from wakeline.storage import tables
from wakeline.storage.store import Store, Table, Transaction
from wakeline.storage.workspace import Scratch, materialize


def compact_messages(store: Store) -> DataFrame:
    """Remove the duplicates that rerun loads left in the message table.

    Only day partitions that contain duplicates are rewritten. Returns every distinct message with
    its original number of ``copies``.
    """
    dedup_columns = [name for name in tables.MESSAGE.columns if name != "batch_id"]
    with store.transaction() as change:
        grouped = change.read(tables.MESSAGE).groupBy(*dedup_columns)
        deduplicated = materialize(
            grouped.agg(*sql_columns("min(batch_id) AS batch_id", "count(*) AS copies"))
        )
        affected_days = tables.MESSAGE.days_of(deduplicated.filter("copies > 1"))
        if affected_days:
            replacement_rows = deduplicated.filter(
                tables.MESSAGE.day.isin(affected_days)
            )
            change.replace(
                tables.MESSAGE, tables.MESSAGE.laid_out(replacement_rows), affected_days
            )
    return deduplicated.drop("batch_id")


def repair_trajectories(store: Store) -> DataFrame:
    """Rewrite trajectories in time order, dropping invalid coordinates and duplicate timestamps.

    Returns the remaining vertices with their previous number as ``old_vertex_no``, and a row with
    ``vertex_no`` 0 for each trajectory left empty.
    """
    with store.transaction() as change:
        repaired = materialize(
            trajectories.repair_lines(change.read(tables.TRAJECTORY))
        )
        _replace_lines(change, repaired)
    return trajectories.list_vertices(
        repaired, change.read(tables.TRAJECTORY_END)
    ).select("mmsi", "vertex_no", "old_vertex_no", "x", "y", "m")


def expire_history(store: Store, cutoff: datetime) -> DataFrame:
    """Delete messages and vertices older than a timezone-naive ``cutoff``.

    Earlier day partitions are dropped, later ones are untouched, and only the cutoff day's is
    rewritten. Returns the kept and deleted counts per ``mmsi``, and the ``first_m`` of its
    remaining trajectory.
    """
    cutoff_day = cutoff.date().isoformat()

    def delete_expired_rows(change: Transaction, table: Table) -> DataFrame:
        is_expired = expr(f"{table.dated_by} < TIMESTAMP_NTZ '{cutoff.isoformat()}'")
        affected_days = {
            day for day in change.days(table) if f"{day}T00:00:00" < cutoff.isoformat()
        }
        deleted = change.read(table, affected_days).filter(is_expired)
        if affected_days:
            change.replace(
                table,
                change.read(table, affected_days & {cutoff_day}).filter(~is_expired),
                affected_days,
            )
        return deleted

    partitioned_tables = (tables.MESSAGE, tables.TRAJECTORY)
    with store.transaction() as change:
        deleted_messages, deleted_vertices = run_concurrently(
            store.spark,
            *(partial(delete_expired_rows, change, t) for t in partitioned_tables),
        )
        stale_ends = change.read(tables.TRAJECTORY_END).join(
            deleted_vertices, ["mmsi", "vertex_no"], "semi"
        )
        _recompute_line_ends(change, materialize(stale_ends.select("mmsi")))
    aggregations = sql_columns(
        "count_if(is_message AND kept) AS messages_kept",
        "count_if(is_message AND NOT kept) AS messages_deleted",
        "count_if(is_vertex AND kept) AS vertices_kept",
        "count_if(is_vertex AND NOT kept) AS vertices_deleted",
        "min_by(m, vertex_no) FILTER (WHERE is_vertex AND kept) AS first_m",
    )
    combined = _union_message_and_vertex_rows(
        deleted_messages, deleted_vertices, False
    ).union(_union_message_and_vertex_rows(*map(change.read, partitioned_tables), True))
    return combined.groupBy("mmsi").agg(*aggregations)


def rollback_batch(
    store: Store,
    batch_id: int,
    reports: DataFrame,
    country_sheet: DataFrame,
    feed: str = DEFAULT_FEED,
) -> None:
    """Roll back vessels, messages and trajectories as if a feed's batch had never been loaded.

    Deletes the batch's messages, the registry rows it inserted, and the vertices that it and later
    batches appended for its vessels. Those vessels' later ``reports`` are then replayed, so the raw
    feed must still contain this batch and all later ones, none of them part of a backfill.
    Dimension rows and other vessels are unchanged. The rollback is idempotent.
    """
    with store.transaction() as change, Scratch(store.spark) as scratch:
        withdrawn_batches = change.read(tables.WITHDRAWN_BATCH)
        active_batches = feed_batches(change, feed).join(
            withdrawn_batches, "batch_id", "anti"
        )
        target_batch = active_batches.filter(col("feed_batch_id") == batch_id).select(
            "batch_id"
        )
        if (target_row := target_batch.first()) is None:
            return
        is_target = expr(f"batch_id <=> {target_row[0]}")
        is_target_or_later = expr(f"batch_id >= {target_row[0]}")

        raw_reports = reports.withColumnRenamed("batch_id", "feed_batch_id")
        raw_reports = raw_reports.join(
            broadcast_if_small(active_batches.filter(is_target_or_later)),
            "feed_batch_id",
        )
        required_batches = (
            change.read(tables.BATCH_LOG)
            .filter(is_target_or_later)
            .join(withdrawn_batches, "batch_id", "anti")
        )
        if not required_batches.join(
            raw_reports.select("batch_id").distinct(), "batch_id", "anti"
        ).isEmpty():
            raise ValueError(
                f"The reports must hold batch {batch_id} and all loaded after it."
            )
        affected_mmsis = (
            get_valid_reports(raw_reports.filter(is_target).drop("feed_batch_id"))
            .select("mmsi")
            .distinct()
        )
        affected_mmsis = broadcast_if_small(scratch.materialize(affected_mmsis))
        replay_reports = (
            raw_reports.filter(~is_target)
            .drop("feed_batch_id")
            .join(affected_mmsis, "mmsi", "semi")
        )
        replay_reports = scratch.materialize(clean_reports(replay_reports))

        def rebuild_vessels() -> None:
            change.replace(tables.VESSEL, change.read(tables.VESSEL).filter(~is_target))
            load_vessels(change, replay_reports, country_sheet)

        def rebuild_trajectories() -> None:
            _delete_rows(change, tables.TRAJECTORY, is_target_or_later, affected_mmsis)
            _recompute_line_ends(change, affected_mmsis)
            load_trajectories(change, replay_reports)

        delete_messages = partial(
            _delete_rows,
            change,
            tables.MESSAGE,
            is_target,
            affected_mmsis.toDF("vessel_mmsi"),
        )
        run_concurrently(
            store.spark, rebuild_vessels, rebuild_trajectories, delete_messages
        )
        change.append(tables.WITHDRAWN_BATCH, target_batch)


def upsert_vessels(
    store: Store, reports: DataFrame, country_sheet: DataFrame | None = None
) -> DataFrame:
    """Update missing or outdated registry attributes with the latest known values in ``reports``.

    Unregistered vessels are inserted, with a flag country if ``country_sheet`` is given. Returns
    the resulting attributes of every vessel and its ``outcome``: inserted, updated or unchanged.
    """
    updates = vessels.get_latest_vessel_attributes(
        clean_reports(reports, vessels.UPSERT_COLUMNS)
    )
    if country_sheet is not None:
        updates = lookups.with_flag_country(updates, country_sheet).drop(
            "prefix", "country"
        )
    with store.transaction() as change:
        existing_vessels = lookups.with_dimension_name(
            change.read(tables.VESSEL), "ship_type", change.read(tables.SHIP_TYPE)
        )
        merged = materialize(vessels.merge_vessel_attributes(existing_vessels, updates))
        type_changed = merged.filter("retyped").drop("ship_type_id")
        load_dimension(change, tables.SHIP_TYPE, type_changed)
        type_changed = lookups.with_dimension_id(
            type_changed, "ship_type", change.read(tables.SHIP_TYPE)
        )
        type_unchanged = merged.filter("NOT retyped").drop("ship_type")
        change.replace(tables.VESSEL, type_unchanged.unionByName(type_changed))
    return merged.select("mmsi", *vessels.UPSERT_COLUMNS, "outcome")


def quarantine_removed(store: Store, reports: DataFrame) -> None:
    """Idempotently quarantine every raw report that cleaning removes, including duplicates."""
    with store.transaction() as change:
        quarantined = change.read(tables.QUARANTINE)
        new_rejects = get_removed_reports(reports).join(
            quarantined, ["batch_id", "seq"], "anti"
        )
        change.append(tables.QUARANTINE, new_rejects)


def compact_tables(store: Store, *target_tables: Table) -> None:
    """Compact the small files left by many incremental loads into appropriately sized files."""

    def compact_table(change: Transaction, table: Table) -> None:
        change.replace(table, table.laid_out(change.read(table)))

    with store.transaction() as change:
        run_concurrently(
            store.spark,
            *(partial(compact_table, change, table) for table in target_tables),
        )


def _replace_lines(change: Transaction, vertices: DataFrame) -> None:
    run_concurrently(
        change.spark,
        lambda: change.replace(tables.TRAJECTORY, vertices),
        lambda: change.replace(
            tables.TRAJECTORY_END, trajectories.get_line_ends(vertices)
        ),
    )


def _delete_rows(
    change: Transaction, table: Table, condition: Column, senders: DataFrame
) -> None:
    """Delete rows that match ``condition`` and whose MMSI is in ``senders``.

    Only the affected day partitions are rewritten.
    """
    (join_key,) = senders.columns
    senders = senders.toDF("_mmsi")
    delete_condition = condition & expr(f"{join_key} = _mmsi")
    affected_days = table.days_of(
        change.read(table).join(senders, delete_condition, "semi")
    )
    change.replace(
        table,
        change.read(table, affected_days).join(senders, delete_condition, "anti"),
        affected_days,
    )


def _recompute_line_ends(change: Transaction, affected_mmsis: DataFrame) -> None:
    """Recompute the trajectory endpoints of the given vessels."""
    if not affected_mmsis.isEmpty():
        vertices = change.read(tables.TRAJECTORY).join(affected_mmsis, "mmsi", "semi")
        unaffected_ends = change.read(tables.TRAJECTORY_END).join(
            affected_mmsis, "mmsi", "anti"
        )
        change.replace(
            tables.TRAJECTORY_END,
            unaffected_ends.unionByName(trajectories.get_line_ends(vertices)),
        )


def _union_message_and_vertex_rows(
    messages: DataFrame, vertices: DataFrame, is_kept: bool
) -> DataFrame:
    """Union message and trajectory rows into one narrow schema with a ``kept`` flag."""
    messages = messages.selectExpr("vessel_mmsi AS mmsi", "true AS is_message")
    vertices = vertices.selectExpr(
        "mmsi", "vertex_no > 0 AS is_vertex", "vertex_no", "m"
    )
    combined = messages.unionByName(vertices, allowMissingColumns=True)
    return combined.withColumn("kept", lit(is_kept))
