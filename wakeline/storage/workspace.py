"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, and unlike an RDD checkpoint it is compressed and lets
each reader scan only the columns it needs. As a join side it has a known size, and adaptive
execution can split the join's hot keys, which it cannot do right on top of an aggregation.
"""

import functools
import re
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wakeline.storage.files import FileSystem

_current_scratch: ContextVar["Scratch | None"] = ContextVar("enclosing", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{_get_shared_dir(spark).rstrip('/')}/wakeline/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, truncating their lineage.

    The files are deleted when the enclosing :func:`tidy` job ends, or otherwise when the
    application exits.
    """
    if scratch := _current_scratch.get():
        return scratch.materialize(rows)
    path = new_temp_path(rows.sparkSession, "scratch")
    materialized_df = _materialize_to_parquet(rows.sparkSession, rows, path)
    FileSystem(rows.sparkSession, path).remove_at_exit(path)
    return materialized_df


def tidy(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame job to materialize its result and then delete its intermediate files."""

    @functools.wraps(job)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        with Scratch(rows.sparkSession) as scratch:
            token = _current_scratch.set(scratch)
            try:
                result_df = job(rows, *args, **kwargs)
            finally:
                _current_scratch.reset(token)
            return materialize(result_df)

    return wrapper


class Scratch:
    """A temporary directory for intermediate results, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_temp_path(spark, "scratch")
        self._files = FileSystem(spark, self._folder)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._files.remove(self._folder)

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and read them back, truncating their lineage."""
        return _materialize_to_parquet(
            self._spark, rows, f"{self._folder}/{uuid.uuid4().hex}"
        )


def _materialize_to_parquet(
    spark: SparkSession, rows: DataFrame, path: str
) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_shared_dir(spark: SparkSession) -> str:
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_temp_dir()


@functools.cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="wakeline-")
