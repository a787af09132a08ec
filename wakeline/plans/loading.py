"""Load steps, each appending to one table within a transaction.

A step processes any number of batches at once, with the same result as loading them sequentially
in ascending ``batch_id``, so the number of Spark jobs does not grow with the number of batches.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from wakeline.operators import lookups, messages, trajectories, vessels
from wakeline.operators.distribution import run_concurrently
from wakeline.storage import tables
from wakeline.storage.store import Store, Table, Transaction
from wakeline.storage.workspace import Scratch


def import_tables(store: Store, exported_tables: Mapping[str, DataFrame]) -> None:
    """Initialize an empty store from an earlier database's tables, keyed by table name."""
    tables_by_name = {table.name: table for table in tables.CORE_TABLES}
    table_dfs = {tables_by_name[name]: df for name, df in exported_tables.items()}
    if tables.TRAJECTORY in table_dfs:
        table_dfs[tables.NULL_TRAJECTORY] = table_dfs[tables.TRAJECTORY].filter(
            "trajectory IS NULL"
        )
        table_dfs[tables.TRAJECTORY] = trajectories.explode_lines(
            table_dfs[tables.TRAJECTORY]
        )
        table_dfs[tables.TRAJECTORY_END] = trajectories.get_line_ends(
            table_dfs[tables.TRAJECTORY]
        )

    def import_table(change: Transaction, table: Table) -> None:
        df = table_dfs[table].selectExpr("*", "bigint(NULL) AS batch_id")
        # A write partitioned by day sorts each task's rows, and one file split can hold millions.
        change.append(table, table.laid_out(df) if table.dated_by else df)

    with store.transaction() as change:
        if change.folders:
            raise ValueError(f"{store.root} already holds tables.")
        run_concurrently(
            store.spark, *(partial(import_table, change, table) for table in table_dfs)
        )


def load_dimension(change: Transaction, table: Table, reports: DataFrame) -> DataFrame:
    """Append the new values of one report field to its dimension table; return the new rows."""
    return change.append(
        table, lookups.build_new_dimension_rows(reports, table.name, change.read(table))
    )


def load_dimensions(
    change: Transaction, reports: DataFrame, *dimensions: Table
) -> list[DataFrame]:
    """Load several dimension tables from one scan of ``reports``; return the new rows of each."""
    grouped = reports.groupBy(*(table.name for table in dimensions))
    with Scratch(change.spark) as scratch:
        distinct_values = scratch.materialize(
            grouped.agg(expr("min(batch_id) AS batch_id"))
        )
        steps = (
            partial(load_dimension, change, table, distinct_values)
            for table in dimensions
        )
        return run_concurrently(change.spark, *steps)


def load_countries(
    change: Transaction, country_sheet: DataFrame, batch_id: int
) -> DataFrame:
    """Append new codes from ``country_sheet`` to the country table; return the new rows."""
    new_countries = lookups.build_new_country_rows(
        country_sheet, change.read(tables.MID)
    )
    return change.append(
        tables.MID, new_countries.withColumn("batch_id", lit(batch_id).cast("bigint"))
    )


def load_vessels(
    change: Transaction, reports: DataFrame, country_sheet: DataFrame
) -> DataFrame:
    """Insert unregistered vessels and return the new rows. Ship types must be loaded first."""
    existing_vessels = change.read(tables.VESSEL)
    ship_types = change.read(tables.SHIP_TYPE)
    return change.append(
        tables.VESSEL,
        vessels.build_new_vessel_rows(
            reports, existing_vessels, ship_types, country_sheet
        ),
    )


def load_messages(change: Transaction, reports: DataFrame) -> DataFrame:
    """Append and return each batch's distinct messages. Dimensions must be loaded first."""
    mobile_types = change.read(tables.MOBILE_TYPE)
    nav_statuses = change.read(tables.NAV_STATUS)
    new_messages = messages.build_messages(reports, mobile_types, nav_statuses)
    return change.append(tables.MESSAGE, new_messages)


def load_trajectories(change: Transaction, clean_df: DataFrame) -> DataFrame:
    """Extend each reporting vessel's trajectory and return the new rows.

    Only the endpoints of the stored trajectories are read.
    """
    points = trajectories.extract_track_points(clean_df)
    with Scratch(change.spark) as scratch:
        plan = trajectories.plan_extension(points, change.read(tables.TRAJECTORY_END))
        plan = scratch.materialize(plan)
        vertices = tables.TRAJECTORY.laid_out(
            trajectories.build_planned_vertices(points, plan)
        )
        new_vertices, _ = run_concurrently(
            change.spark,
            lambda: change.append(tables.TRAJECTORY, vertices),
            lambda: change.replace(
                tables.TRAJECTORY_END, trajectories.build_planned_ends(plan)
            ),
        )
    return new_vertices


def load_batches(
    change: Transaction,
    clean_df: DataFrame,
    batches: DataFrame,
    country_sheet: DataFrame,
) -> None:
    """Load cleaned reports into all seven tables and log ``batches`` as complete.

    ``clean_df`` is scanned once per table, so it should be materialized. ``batches`` lists the
    ``batch_id``, ``feed`` and ``feed_batch_id`` of every batch, even one with no cleaned reports.
    """
    first_batch_id = batches.selectExpr("min(batch_id)").first()[0]
    if first_batch_id is None:
        return

    def load_dimensions_and_dependents() -> list:
        dimension_dfs = load_dimensions(change, clean_df, *tables.DIMENSION_TABLES)
        dependent_dfs = run_concurrently(
            change.spark,
            lambda: load_vessels(change, clean_df, country_sheet),
            lambda: load_messages(change, clean_df),
        )
        return [dimension_dfs, *dependent_dfs]

    # Trajectories need no dimension ids, so they keep cores busy during the small dimension jobs.
    (new_dimension_rows, new_vessels, new_messages), new_countries, new_vertices = (
        run_concurrently(
            change.spark,
            load_dimensions_and_dependents,
            lambda: load_countries(change, country_sheet, first_batch_id),
            lambda: load_trajectories(change, clean_df),
        )
    )
    inserted_dfs = {
        table.name: df for table, df in zip(tables.DIMENSION_TABLES, new_dimension_rows)
    } | {
        tables.MID.name: new_countries,
        tables.VESSEL.name: new_vessels,
        tables.MESSAGE.name: new_messages,
        tables.TRAJECTORY.name: new_vertices.filter("vertex_no = 0"),
        "vertices": new_vertices.filter("vertex_no > 0"),
    }
    change.append(
        tables.BATCH_LOG,
        count_by_batch(inserted_dfs, batches).join(batches, "batch_id"),
    )


def count_by_batch(
    dfs_by_name: Mapping[str, DataFrame], batches: DataFrame
) -> DataFrame:
    """Return one row per batch, with a row count column for each entry of ``dfs_by_name``."""
    tagged_dfs = [
        df.selectExpr("batch_id", f"'{name}' AS source")
        for name, df in dfs_by_name.items()
    ]
    combined = reduce(
        DataFrame.union, tagged_dfs, batches.selectExpr("batch_id", "'' AS source")
    )
    return combined.groupBy("batch_id").agg(
        *(expr(f"count_if(source = '{name}') AS {name}") for name in dfs_by_name)
    )
