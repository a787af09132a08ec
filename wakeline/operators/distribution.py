"""Helpers for broadcast joins, Bloom filters, repartitioning and concurrent jobs."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from wakeline.storage.workspace import is_local

BROADCAST_SETTING = "spark.wakeline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
TASK_ROWS_SETTING = "spark.wakeline.rowsPerTask"
DEFAULT_TASK_ROWS = 250_000

# The Bloom filter is a table of 64-bit words. This load gives about 1 false positive in 200.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_BYTES_PER_WORD = 32


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the uncompressed size of ``df`` fits in ``spark.wakeline.broadcastBytes``."""
    row_size_sql = " + ".join(
        _size_in_bytes_sql(field.name, field.dataType) for field in df.schema
    )
    total_bytes = df.selectExpr(f"coalesce(sum(16 + {row_size_sql}), 0)").collect()[0][
        0
    ]
    return total_bytes <= _get_broadcast_threshold(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured size is within the broadcast threshold.

    Larger inputs fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    return broadcast(df) if is_broadcastable(df) else df


def with_bloom_filter_match(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``may_match``: true if a row's ``keys`` occur in ``build_df``, with few false positives.

    ``probe_df`` is not shuffled, so filtering on the flag cheaply drops most unmatched rows before
    an exact join. The filter is capped at the broadcast threshold; at that cap, additional keys
    raise the false positive rate.
    """
    max_words = max(
        _get_broadcast_threshold(probe_df.sparkSession) // _BYTES_PER_WORD, 1
    )
    num_words = min(build_df.count() // _KEYS_PER_WORD + 1, max_words)
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod(shiftright({key_hash}, {6 * _BITS_PER_KEY}), {num_words})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * bit}) & 63))"
        for bit in range(_BITS_PER_KEY)
    )
    bloom = build_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    probed = probe_df.join(broadcast(bloom), F.expr(f"{word_index} = _word"), "left")
    return probed.selectExpr(
        *probe_df.columns, f"(~_bits & ({mask})) <=> 0 AS may_match"
    )


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would otherwise run in few tasks."""
    spark = df.sparkSession
    num_partitions = spark.sparkContext.defaultParallelism
    if not is_local(spark):
        # The cluster may still be scaling up.
        num_partitions = max(
            num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    return df.repartition(num_partitions, *keys)


def repartition_by_row_count(
    df: DataFrame, *keys: str, by_range: bool = False, count: int | None = None
) -> DataFrame:
    """Repartition ``df`` by ``keys``, targeting ``spark.wakeline.rowsPerTask`` rows per partition.

    Spark sizes tasks by compressed bytes, which greatly understates the memory needed for a hash
    table or sort, and never creates more tasks than shuffle partitions. Pass a known ``count``, or
    an upper bound, to avoid counting the rows.
    """
    spark = df.sparkSession
    repartition = df.repartitionByRange if by_range else df.repartition
    count = df.count() if count is None else count
    num_partitions = math.ceil(
        count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    if num_partitions <= 1:
        return repartition(*keys)
    return repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def run_concurrently(spark: SparkSession, *jobs: Callable) -> list:
    """Run independent Spark jobs concurrently. Wait for all before raising the first error."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _size_in_bytes_sql(expr: str, data_type: DataType) -> str:
    """Return a SQL expression for the size in bytes of ``expr`` in Spark's row format."""
    if isinstance(data_type, StringType | BinaryType):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        field_sizes = (
            _size_in_bytes_sql(f"{expr}.{field.name}", field.dataType)
            for field in data_type
        )
        return f"16L + {' + '.join(field_sizes)}"
    if isinstance(data_type, ArrayType):
        element_size = _size_in_bytes_sql("element", data_type.elementType)
        if "element" not in element_size:
            return f"24L + coalesce(size({expr}), 0) * ({element_size})"
        return f"coalesce(aggregate({expr}, 24L, (total, element) -> total + {element_size}), 8)"
    return "8L"
