"""Session settings that the library needs for the duration of a write."""

from __future__ import annotations

import math
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Target task size for narrow rows, as a row count and as bytes of file or shuffle data.
_ROWS_PER_TASK = 250_000
_BYTES_PER_TASK = "8m"


class TemporarySettings:
    """A callable that takes a session and returns a context manager overriding its settings.

    The previous values are restored only when the last concurrent context exits, so the settings
    never change during a running write.
    """

    def __init__(self, settings: Mapping[str, str]):
        self._settings = settings
        self._lock = threading.Lock()
        self._users: Counter[SparkSession] = Counter()
        self._earlier: dict[SparkSession, dict[str, str | None]] = {}

    @contextmanager
    def __call__(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            if not self._users[spark]:
                self._earlier[spark] = {
                    key: spark.conf.get(key, None) for key in self._settings
                }
                _apply_settings(spark, self._settings)
            self._users[spark] += 1
        try:
            yield
        finally:
            with self._lock:
                self._users[spark] -= 1
                if not self._users[spark]:
                    del self._users[spark]
                    _apply_settings(spark, self._earlier.pop(spark))


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def tune_for_narrow_rows(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Return a context manager that scales parallelism with ``row_count`` for narrow rows.

    Spark sizes tasks by compressed bytes and never raises the session's shuffle partition count.
    Rows of a few numeric columns grow to tens of times that size when sorted and grouped.
    """
    partition_count_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    partition_size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    current_counts = (int(spark.conf.get(key) or 1) for key in partition_count_keys)
    num_partitions = str(max(math.ceil(row_count / _ROWS_PER_TASK), *current_counts))
    settings = dict.fromkeys(partition_count_keys, num_partitions) | dict.fromkeys(
        partition_size_keys, _BYTES_PER_TASK
    )
    return TemporarySettings(settings)(spark)


# Overwrite only the partitions being written, instead of truncating the whole table.
# ``insertInto`` reads this setting only from the session.
dynamic_partition_overwrite = TemporarySettings(
    {
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "hive.exec.dynamic.partition.mode": "nonstrict",
    }
)

# Delete a query's shuffle files when it finishes, instead of waiting for garbage collection.
eager_shuffle_cleanup = TemporarySettings(
    {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
)
