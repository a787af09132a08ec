"""Read and setup helpers shared by several queries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import cleaning
from wakeline.operators.fixes import extract_fixes
from wakeline.plans import loading
from wakeline.sources.dataset import Dataset
from wakeline.storage import tables
from wakeline.storage.store import Store, Table
from wakeline.storage.workspace import Scratch, new_temp_path


def create_working_store(dataset: Dataset, *seed_tables: Table) -> Store:
    """Create a store seeded with a copy of the given stored tables from the dataset."""
    store = Store(dataset.spark, new_temp_path(dataset.spark, "store"))
    loading.import_tables(
        store, {table.name: dataset.stored(table.name) for table in seed_tables}
    )
    return store


def read_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the position fixes from the dataset's feed."""
    return extract_fixes(Dataset(spark, folder).reports())


def read_clean_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the time and position of every cleaned report."""
    return cleaning.clean_reports(
        Dataset(spark, folder).reports(), ["latitude", "longitude"]
    )


def create_store_with_extended_lines(dataset: Dataset) -> Store:
    """Create a store from the stored trajectories and extend them with every feed batch."""
    store = create_working_store(dataset, tables.TRAJECTORY)
    with store.transaction() as change, Scratch(dataset.spark) as scratch:
        clean_df = scratch.materialize(
            read_clean_positions(dataset.spark, dataset.folder).drop("eta")
        )
        loading.load_trajectories(change, clean_df)
    return store


def get_lookups_after_load(dataset: Dataset, *dimensions: Table) -> DataFrame:
    """Load the feed's new values into the given dimension tables and return all their rows."""
    store = create_working_store(dataset, *dimensions)
    with store.transaction() as change:
        loading.load_dimensions(
            change, cleaning.get_valid_reports(dataset.reports()), *dimensions
        )
    dimension_dfs = (
        store.read(table).selectExpr(
            f"'{table.name}' AS dimension",
            "name",
            "if(batch_id IS NULL, id, NULL) AS stored_id",
            "batch_id AS added_in_batch",
            "id",
        )
        for table in dimensions
    )
    return reduce(DataFrame.union, dimension_dfs)
