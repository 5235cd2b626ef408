"""Schemas and readers for the tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.frames import fits_single_partition
from tableferry.jobs.tables import table_path

# The columns to read. Explicit schemas avoid a Spark job for schema inference.
TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Quality labels for a subset of documents: 1 for good, 0 for bad.
    "labels": "doc_id bigint, quality int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned for compute-heavy processing.

    Spark sizes partitions by scan cost and cannot split a small file, which would leave most cores
    idle. The table is therefore repartitioned across all cores if it has fewer files than cores
    and fits in a single input partition. Otherwise it is not shuffled.
    """
    docs = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    if fits_single_partition(docs) and len(docs.inputFiles()) < num_cores:
        return docs.repartition(num_cores, "doc_id")
    return docs
