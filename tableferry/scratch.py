"""Intermediate results, staged as Parquet in the cluster's shared checkpoint directory.

Unlike cached blocks, files survive executor loss and are never recomputed from a source that has
since changed. They also give the optimizer accurate sizes, so it only broadcasts small results.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from dataclasses import dataclass
from typing import Any, Self

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tableferry.errors import InvalidArgument
from tableferry.session import runs_in_one_process
from tableferry.settings import eager_shuffle_cleanup


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. The session itself is left as it is.

    Only a session that runs on one machine may leave it unset, and gets that machine's own folder
    for temporary files.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not runs_in_one_process(spark):
        raise InvalidArgument(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    return _resolve_hadoop_path(spark, path)[1].toString()


def to_local_path(path: str) -> str:
    """Convert a path to a local OS path. Schemes other than ``file:`` are rejected."""
    local_path = re.sub(r"\Afile:(//)?", "", path)
    if re.match(r"\w\w+:/", local_path):
        raise InvalidArgument(f"{path} does not lie on a mounted file system")
    return local_path


def observe_row_count(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Collect ``count`` and ``metrics`` during the next action on ``rows``, with no extra scan."""
    observation = Observation()
    aggregates = {"count": F.count(lit(1)), **metrics}
    return (
        rows.observe(observation, *(v.alias(k) for k, v in aggregates.items())),
        observation,
    )


@dataclass(frozen=True)
class StagedResult:
    """A materialized DataFrame and the metrics collected while writing it."""

    rows: DataFrame
    path: str
    metrics: dict[str, Any]

    @property
    def count(self) -> int:
        return self.metrics["count"]


class ScratchDirectory:
    """A new temporary directory under the shared checkpoint directory.

    It is deleted on exit from a ``with`` block, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        scratch_dir = f"{get_checkpoint_dir(spark)}/tableferry-{uuid.uuid4().hex}"
        self._files, self._path = _resolve_hadoop_path(spark, scratch_dir)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
        self.folder: str = self._path.toString()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def stage(
        self, rows: DataFrame, max_rows_per_file: int = 0, **metrics: Column
    ) -> StagedResult:
        """Materialize ``rows`` in a new subdirectory, truncating the lineage.

        The shuffle files are no longer needed afterwards, so they are deleted immediately to free
        executor disk space. ``max_rows_per_file`` of 0 means no limit.
        """
        path = f"{self.folder}/{uuid.uuid4().hex}"
        observed_df, observation = observe_row_count(rows, **metrics)
        with eager_shuffle_cleanup(rows.sparkSession):
            observed_df.write.option("maxRecordsPerFile", max_rows_per_file).parquet(
                path
            )
        return StagedResult(
            self._spark.read.schema(rows.schema).parquet(path), path, observation.get
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate ``rows`` eagerly. The result stays readable until the application ends."""
    return ScratchDirectory(rows.sparkSession).stage(rows).rows


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)
