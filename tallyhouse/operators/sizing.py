"""Input size estimates for broadcast decisions and partition sizing."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tallyhouse.session import overridden

# Compressed rows expand roughly 20x once loaded into a hash table or sorter.
TARGET_PARTITION_BYTES = 2**23

# Approximate ratio of shuffle size to Parquet size.
_SHUFFLE_EXPANSION_FACTOR = 4
_UNKNOWN_SIZE = 2**63 - 1
_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def source_bytes(rows: DataFrame) -> int:
    """Return the total source size of `rows`. A materialized cache counts as a source; unknown sizes count as huge.

    Uses the plan's leaf statistics because the output estimate after a join is the product of both sides.
    """
    sources = rows._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether a frame that is no larger than its sources fits under `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        source_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def bounded_tasks(
    *inputs: DataFrame, task_bytes: int = TARGET_PARTITION_BYTES
) -> Iterator[None]:
    """Temporarily cap partition sizes so that larger `inputs` produce more tasks instead of larger ones.

    Each task reads about `task_bytes` of file or shuffle data, or less if the session has a lower limit. Row groups
    are never split.
    """
    spark = inputs[0].sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        name: str(min(task_bytes, parse_bytes(spark.conf.get(name))))
        for name in _PARTITION_SIZE_SETTINGS
    }
    known_bytes = sum(
        size for size in map(source_bytes, inputs) if size < _UNKNOWN_SIZE
    )
    num_partitions = max(
        get_shuffle_partitions(inputs[0]),
        known_bytes * _SHUFFLE_EXPANSION_FACTOR // task_bytes,
    )
    with overridden(
        spark, settings | {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        yield
