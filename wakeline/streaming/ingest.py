"""Streaming ingestion of archives from a landing directory."""

from pyspark.sql.streaming import StreamingQuery

from wakeline.plans.ingest import ingest_archives
from wakeline.storage.store import Store
from wakeline.streaming.runner import start


def stream_archives(
    store: Store,
    input_dir: str,
    country_sheet_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest ZIP files into all seven core tables as they are moved into ``input_dir``.

    Files that arrive together are loaded in name order, one batch per file. An invalid file is
    recorded in the archive log with its verdict.

    Spark's file source would miss deliveries: it never reprocesses a path and it skips zero-byte
    files. Each micro-batch therefore compares the directory with the archive log, which is
    committed with the data and so also serves as the checkpoint for restarts.
    """
    ticks_df = store.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return start(
        ticks_df,
        store,
        "deliveries",
        lambda *_: ingest_archives(store, input_dir, country_sheet_path),
        trigger_interval,
    )
