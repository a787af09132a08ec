"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct

from wakeline.storage.workspace import Scratch

# Spark regular expressions matching a word separator and a word, respectively.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def deduplicate_by_id(df: DataFrame, id_column: str, *text_columns: str) -> DataFrame:
    """Return one row per ID, with ``id_column`` cast to long and ``text_columns`` to string.

    Rows with a null ID cannot be referenced and are dropped. Among rows with the same ID, the one
    whose ``text_columns`` sort last is kept. The check for duplicates shuffles only the IDs.
    """
    df = df.select(
        col(id_column).cast("long"),
        *(col(name).cast("string") for name in text_columns)
    )
    df = df.filter(col(id_column).isNotNull())
    if df.groupBy(id_column).count().filter("count > 1").count() == 0:
        return df
    return (
        df.groupBy(id_column)
        .agg(F.max(struct(*text_columns)).alias("row"))
        .select(id_column, "row.*")
    )


def total_bytes(df: DataFrame, column: str) -> int:
    """Return the total uncompressed size of a string or binary column, in bytes."""
    return df.select(F.sum(octet_length(column))).first()[0] or 0


@contextmanager
def lean_scratch(spark: SparkSession) -> Iterator[Scratch]:
    """Provide scratch space with eager shuffle file cleanup enabled.

    Within the context, Spark deletes a job's shuffle files as soon as the job has written its
    table, so a sequence of large jobs needs shuffle disk space for only one job at a time.
    """
    with ExitStack() as stack:
        if spark.conf.get(_SHUFFLE_CLEANUP_SETTING) != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
            stack.callback(spark.conf.set, _SHUFFLE_CLEANUP_SETTING, "false")
        yield stack.enter_context(Scratch(spark))
