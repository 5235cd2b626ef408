"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last return only the columns of ``documents``. See each stage's operator for how it handles nulls,
long texts, duplicate rows and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tableferry.llm import jobs
from tableferry.llm.mixing import Mixture, sample_mixture
from tableferry.llm.near_duplicates import drop_near_duplicates
from tableferry.llm.packing import pack
from tableferry.llm.substrings import remove_repeated_passages

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Downsample by 20% to meet the weights, since upsampling would reintroduce duplicates.
TRAINING_MIXTURE = Mixture(jobs.MIXTURE_LEVELS, share=0.8, max_epochs=1)


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop the documents that the line classifier rejects."""
    score = jobs.train_quality_classifier(spark, docs, data_dir).score(col("text"))
    return docs.select(*DOCUMENT_COLUMNS).filter(score >= jobs.MIN_QUALITY_SCORE)


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near-duplicates."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop fully duplicated documents."""
    return (
        remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS))
        .filter((col("n_removed") < col("n_words")) | (col("n_words") == 0))
        .withColumn("n_chars", length("text").cast("bigint"))
        .select(*DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents to meet the target weights of domains, languages and sources."""
    return sample_mixture(jobs.with_domain(docs), TRAINING_MIXTURE).select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack(jobs.tokenize_documents(docs), jobs.SEQUENCE_TOKENS)
