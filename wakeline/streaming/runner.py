"""Read reports as a stream and apply each micro-batch to a store exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from wakeline.schema import REPORT_SCHEMA
from wakeline.storage.store import Store, Table, Transaction
from wakeline.storage.workspace import Scratch

MicroBatchHandler = Callable[[Transaction, DataFrame, Scratch], None]


def read_report_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream raw reports from the Parquet files under ``input_dir``, in arrival order."""
    return spark.readStream.schema(REPORT_SCHEMA).parquet(
        input_dir, recursiveFileLookup=True
    )


def start_transactional_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    handler: MicroBatchHandler,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` for each micro-batch of ``stream_df``, in a transaction on ``store``.

    The transaction also records the micro-batch id, so a micro-batch that Spark replays after a
    failure is not applied twice. The query runs every ``trigger_interval``, such as
    ``"1 minute"``, or by default until all available data is processed. Its checkpoint is saved
    in the store.
    """

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        with store.transaction() as txn, Scratch(store.spark) as scratch:
            if micro_batch_id > txn.progress.get(name, -1):
                handler(txn, batch_df, scratch)
                txn.progress[name] = micro_batch_id
            else:
                # Spark's state store only advances if the micro-batch is evaluated.
                batch_df.write.format("noop").mode("append").save()

    return start(stream_df, store, name, process_batch, trigger_interval, output_mode)


def start(
    stream_df: DataFrame,
    store: Store,
    name: str,
    handler: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` at least once for each micro-batch, checkpointing in ``store``."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .foreachBatch(handler)
        .trigger(**trigger)
        .start()
    )


def append_if_absent(
    txn: Transaction, table: Table, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append and return the rows of ``df`` whose key is not already in the table.

    For a partitioned table, the key must determine the day partition.
    """
    days = table.days_of(df) if table.dated_by else None
    return txn.append(table, _null_safe_anti_join(df, txn.read(table, days), keys))


def upsert(
    txn: Transaction,
    table: Table,
    updates_df: DataFrame,
    keys: Sequence[str],
    deletes_df: DataFrame | None = None,
) -> None:
    """Upsert ``updates_df`` by ``keys`` and delete the existing rows that match ``deletes_df``.

    For a partitioned table, only the affected day partitions are rewritten.
    """
    updates_df = changes_df = updates_df.select(*table.columns)
    if deletes_df is not None:
        changes_df = updates_df.union(deletes_df.select(*table.columns))
    days = table.days_of(changes_df) if table.dated_by else None
    unchanged_df = _null_safe_anti_join(txn.read(table, days), changes_df, keys)
    txn.replace(table, table.laid_out(unchanged_df.union(updates_df)), days)


def _null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose key is not in ``right_df``, treating nulls as equal."""
    keys_df = right_df.selectExpr(*(f"{key} AS _{key}" for key in keys))
    return left_df.join(
        keys_df, expr(" AND ".join(f"{key} <=> _{key}" for key in keys)), "anti"
    )
