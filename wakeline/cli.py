"""The command line: ``python -m wakeline``, or ``spark-submit`` with ``wakeline/__main__.py``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from wakeline.analytics.stored import store_integrity
from wakeline.plans import ingest, loading, maintenance, publish, summaries
from wakeline.queries.catalog import discover_queries
from wakeline.schema import REPORT_SCHEMA
from wakeline.session import build_session
from wakeline.sinks.jdbc import (
    COLUMNS_CONF_KEY,
    URL_CONF_KEY,
    Database,
    parse_column_mapping,
)
from wakeline.sources.countries import read_country_sheet
from wakeline.sources.dataset import Dataset
from wakeline.storage import tables
from wakeline.storage.store import Store
from wakeline.streaming.ingest import stream_archives


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wakeline").setLevel(logging.INFO)
    options.command(SparkSession.getActiveSession() or build_session(), options)


def _adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start a store from the seven tables of a database, or from their export as Parquet."""
    store = Store(spark, options.store)
    if options.dataset:
        data = Dataset(spark, options.dataset)
        loading.import_tables(
            store, {t.name: data.stored(t.name) for t in tables.CORE_TABLES}
        )
    else:
        publish.adopt_database(store, _build_database(spark, options))


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a ZIP file of CSV reports, or a folder of them, into a store."""
    store = Store(spark, options.store)
    ingest.ingest_archives(
        store,
        options.archives,
        options.countries,
        options.strict,
        options.batches_per_commit,
    )


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep loading the ZIP files that arrive in a folder."""
    store = Store(spark, options.store)
    stream_archives(
        store, options.archives, options.countries, options.every
    ).awaitTermination()


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a Parquet table of raw reports into a store, batch by batch."""
    store = Store(spark, options.store)
    sheet = read_country_sheet(spark, options.countries)
    reports = spark.read.schema(REPORT_SCHEMA).parquet(options.reports)
    if options.as_one_batch:
        ingest.backfill(store, reports, sheet, options.feed)
    else:
        ingest.ingest_reports(
            store, reports, sheet, options.batches_per_commit, options.feed
        )


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take a batch of a Parquet feed out of a store again."""
    store = Store(spark, options.store)
    sheet = read_country_sheet(spark, options.countries)
    reports = spark.read.schema(REPORT_SCHEMA).parquet(options.reports)
    maintenance.rollback_batch(store, options.batch, reports, sheet, options.feed)


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print a store's consistency checks and the verdicts on its archives."""
    snapshot = Store(spark, options.store).snapshot()
    store_integrity({t.name: snapshot.read(t) for t in tables.CORE_TABLES}).show(
        truncate=False
    )
    summaries.archive_summary(snapshot).groupBy("verdict").count().show()


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove repeated messages, and gather the small tables into few files."""
    store = Store(spark, options.store)
    maintenance.compact_messages(store)
    small = (
        *tables.DIMENSION_TABLES,
        tables.MID,
        tables.VESSEL,
        tables.BATCH_LOG,
        tables.ARCHIVE_LOG,
    )
    maintenance.compact_tables(store, *small)


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite the trajectories in time order, without impossible or doubled vertices."""
    maintenance.repair_trajectories(Store(spark, options.store))


def _expire(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete the messages and vertices from before a cutoff."""
    maintenance.expire_history(Store(spark, options.store), options.before)


def _obsolete(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders that a store no longer needs. Nothing is deleted."""
    for folder in Store(spark, options.store).obsolete_folders():
        print(folder)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Deliver to a relational database what it does not have yet."""
    snapshot = Store(spark, options.store).snapshot()
    database = _build_database(spark, options)
    publish.publish_increments(
        snapshot, database, options.batches_per_commit, options.join_lines
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named job or analysis on a dataset folder, and write its result as Parquet."""
    discover_queries()[options.name](spark, options.dataset).write.parquet(
        options.output
    )


def _build_database(spark: SparkSession, options: argparse.Namespace) -> Database:
    columns = parse_column_mapping(
        options.columns or spark.conf.get(COLUMNS_CONF_KEY, "")
    )
    url = options.url or spark.conf.get(URL_CONF_KEY)
    return Database(url, connections=options.connections, columns=columns)


def _add_database_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--url", help=f"a JDBC URL; by default the setting {URL_CONF_KEY}"
    )
    parser.add_argument(
        "--columns", help="other names, as in ais_message.report_time=timestamp"
    )
    parser.add_argument(
        "--connections", type=int, default=8, help="per table being copied"
    )
    return parser


def _add_feed_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument("reports", help="the Parquet table")
    parser.add_argument(
        "--feed", default=ingest.DEFAULT_FEED, help="whose batch ids these are"
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wakeline", description="Ship-tracking reports on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run, store: bool = True, countries: bool = False, **more
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__, **more
        )
        added.set_defaults(command=run)
        if store:
            added.add_argument("--store", required=True, help="the folder of the store")
        if countries:
            added.add_argument(
                "--countries", required=True, help="the sheet of country codes"
            )
        return added

    added = _add_database_options(command(_adopt))
    added.add_argument(
        "dataset", nargs="?", help="a folder with the stored_*.parquet files"
    )

    added = command(_ingest, countries=True)
    added.add_argument("archives", help="a ZIP file, a folder or a glob")
    added.add_argument("--strict", action="store_true", help="stop at a faulty archive")
    added.add_argument(
        "--batches-per-commit", type=int, help="by default, all in one commit"
    )

    added = command(_follow, countries=True)
    added.add_argument("archives", help="the folder to follow")
    added.add_argument(
        "--every", help="such as '5 minutes'; without it, stop once caught up"
    )

    added = _add_feed_options(command(_withdraw, countries=True))
    added.add_argument(
        "--batch", required=True, type=int, help="its batch_id in the feed"
    )

    added = _add_feed_options(command(_load, countries=True))
    batching = added.add_mutually_exclusive_group()
    batching.add_argument(
        "--batches-per-commit", type=int, help="by default, all in one commit"
    )
    batching.add_argument(
        "--as-one-batch", action="store_true", help="ignore batch boundaries"
    )

    for run in (_check, _compact, _repair, _obsolete):
        command(run)
    command(_expire).add_argument(
        "--before",
        required=True,
        type=datetime.fromisoformat,
        help="such as 2024-03-27",
    )

    added = _add_database_options(command(_publish))
    added.add_argument(
        "--batches-per-commit", type=int, default=1, help="per transaction"
    )
    added.add_argument(
        "--join-lines",
        default=publish.JOIN_TEXT_LINES,
        help="SQL that joins {held} and {new}",
    )

    queries = discover_queries()
    listing = "\n".join(
        f"  {name:30}{run.__doc__}" for name, run in sorted(queries.items())
    )
    added = command(
        _query,
        store=False,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    added.add_argument("name", choices=queries, metavar="name")
    added.add_argument("dataset", help="the folder of Parquet inputs")
    added.add_argument("output", help="a new folder for the result")
    return parser
