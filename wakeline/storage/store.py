"""A directory of Parquet tables with atomic multi-table transactions.

Every write goes to a new subdirectory. A transaction becomes visible only in its final step, which
writes a small commit file listing each table's active subdirectories. Nothing is overwritten or
deleted, so a job that fails at any point leaves the last committed state intact.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr

from wakeline.schema import column_names
from wakeline.storage.files import FileSystem

_DAY_PARTITION_MARKER = "/day="
# Partition value for rows with a null date. It sorts after every ISO date.
UNDATED_PARTITION = "undated"

# Maximum write tasks per day partition, unless it is so large that Spark splits it further.
_SPLITS_PER_DAY = 8


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits to the store first. The failed transaction has no effect."""


@dataclass(frozen=True)
class Table:
    """A table's name and schema, partitioned by day if the SQL expression ``dated_by`` is set."""

    name: str
    schema: str
    dated_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return column_names(self.schema)

    @property
    def day(self) -> Column:
        """The partition value of a row, as an ISO date string."""
        return expr(f"coalesce(string(date({self.dated_by})), '{UNDATED_PARTITION}')")

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so that it is written as a small number of well-sized files.

        Without this, every task of a job that spans many days writes one file per day partition.
        """
        df = df.selectExpr(*self.columns)
        if not self.dated_by:
            return df.hint("rebalance")
        salt = expr(f"pmod(xxhash64({', '.join(self.columns)}), {_SPLITS_PER_DAY})")
        salted_df = df.withColumns({"_day": self.day, "_share": salt})
        return salted_df.hint("rebalance", "_day", "_share").drop("_day", "_share")

    def days_of(self, df: DataFrame) -> set[str]:
        """Return the day partitions that the rows of ``df`` belong to."""
        return set(df.agg(collect_set(self.day)).first()[0])


class Snapshot:
    """A view of a store's tables as of one commit."""

    def __init__(self, spark: SparkSession, root: str, version: int, state: dict):
        self.spark = spark
        self.root = root
        self.version = version
        self.folders: dict[str, list[str]] = state.get("folders", {})
        self.progress: dict[str, int] = state.get("progress", {})

    def read(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        """Read a table, or only the given day partitions. A table never written reads as empty."""
        folders = self.folders.get(table.name, [])
        if days is not None:
            folders = [
                folder for folder in folders if _parse_partition_day(folder) in days
            ]
        return self._scan(table, folders)

    def read_period(self, table: Table, start: datetime, end: datetime) -> DataFrame:
        """Read the rows in ``[start, end)``, pruning other day partitions before listing files."""
        first_day = start.date().isoformat()
        last_day = end.date().isoformat()
        df = self.read(
            table, {day for day in self.days(table) if first_day <= day <= last_day}
        )
        start_sql, end_sql = (
            f"TIMESTAMP_NTZ '{ts.isoformat()}'" for ts in (start, end)
        )
        return df.filter(
            f"{table.dated_by} >= {start_sql} AND {table.dated_by} < {end_sql}"
        )

    def days(self, table: Table) -> set[str]:
        """Return the non-empty day partitions of a partitioned table."""
        return {
            _parse_partition_day(folder) for folder in self.folders.get(table.name, [])
        }

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            empty_sql = f"inline(cast(array() AS array<struct<{table.schema}>>))"
            return (
                self.spark.range(0, numPartitions=1)
                .selectExpr(empty_sql)
                .filter("false")
            )
        paths = [f"{self.root}/{table.name}/{folder}" for folder in folders]
        return self.spark.read.schema(table.schema).parquet(*paths)


class Transaction(Snapshot):
    """Uncommitted changes to a store. Reads see the transaction's own writes.

    Different tables may be written concurrently from different threads.
    """

    def __init__(self, base: Snapshot, filesystem: FileSystem):
        state = {"folders": dict(base.folders), "progress": dict(base.progress)}
        super().__init__(base.spark, base.root, base.version + 1, state)
        self._files = filesystem

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        return self._write(table, df, kept=self.folders.get(table.name, []))

    def replace(
        self, table: Table, df: DataFrame, days: Collection[str] | None = None
    ) -> DataFrame:
        """Overwrite the table, or only the given day partitions, and return the written rows."""
        existing = self.folders.get(table.name, [])
        kept = (
            []
            if days is None
            else [
                folder
                for folder in existing
                if _parse_partition_day(folder) not in days
            ]
        )
        return self._write(table, df, kept)

    def _write(self, table: Table, df: DataFrame, kept: list[str]) -> DataFrame:
        folder = f"{self.version:08d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{table.name}/{folder}"
        df = df.selectExpr(*table.columns)
        if table.dated_by:
            df.withColumn("day", table.day).write.partitionBy("day").parquet(path)
            new_folders = [f"{folder}/{name}" for name in self._files.names(path)]
            new_folders = [
                name for name in new_folders if _DAY_PARTITION_MARKER in name
            ]
        else:
            df.write.parquet(path)
            new_folders = [folder]
        self.folders[table.name] = kept + new_folders
        return self._scan(table, new_folders)


class Store:
    """The tables under ``root``. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._commits = f"{self.root}/_commits"

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, for consistent reads across tables."""
        version = self._latest_version()
        state = (
            json.loads(self._files.read_text(self._commit_file(version)))
            if version
            else {}
        )
        return Snapshot(self.spark, self.root, version, state)

    def read(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        """Read one table from the latest committed snapshot."""
        return self.snapshot().read(table, days)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits if the ``with`` block exits without an exception."""
        base = self.snapshot()
        txn = Transaction(base, self._files)
        yield txn
        if (txn.folders, txn.progress) != (base.folders, base.progress):
            self._commit(txn)

    def obsolete_folders(self) -> list[str]:
        """List superseded or never-committed directories for the platform's cleanup to delete."""
        snapshot = self.snapshot()
        obsolete = []
        for table, active in snapshot.folders.items():
            for folder in self._files.names(f"{self.root}/{table}"):
                if folder in active or int(folder.split("-")[0]) > snapshot.version:
                    continue
                names = self._files.names(f"{self.root}/{table}/{folder}")
                partitions = {
                    f"{folder}/{name}" for name in names if name.startswith("day=")
                }
                unreferenced = (
                    partitions - set(active) if partitions & set(active) else {folder}
                )
                obsolete += [f"{self.root}/{table}/{name}" for name in unreferenced]
        return sorted(obsolete)

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, since commit numbers have no gaps."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _commit_file(self, version: int) -> str:
        return f"{self._commits}/{version:08d}.json"

    def _commit(self, txn: Transaction) -> None:
        temp_path = f"{self._commits}/{uuid.uuid4().hex}.draft"
        state = {"folders": txn.folders, "progress": txn.progress}
        self._files.write_text(temp_path, json.dumps(state, indent=1, sort_keys=True))
        if not self._files.rename_if_absent(temp_path, self._commit_file(txn.version)):
            raise ConcurrentWriteError(
                f"{self.root} has changed since this transaction began."
            )


def _parse_partition_day(folder: str) -> str:
    return folder.partition(_DAY_PARTITION_MARKER)[2]
