"""Jobs that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    when,
    xxhash64,
)

from tableferry.errors import InvalidArgument
from tableferry.llm.line_quality import QualityClassifier, train_classifier
from tableferry.llm.mixing import MixtureLevel, Mixture, sample_mixture
from tableferry.llm.near_duplicates import cluster_near_duplicates
from tableferry.llm.neighbours import NeighbourIndex
from tableferry.llm.packing import tokenize_and_chunk, pack
from tableferry.llm.quality_rules import evaluate_quality
from tableferry.llm.sharding import assign_shards
from tableferry.llm.substrings import remove_repeated_passages
from tableferry.llm.tables import read_documents, read_table
from tableferry.llm.text_stats import word_count, split_words
from tableferry.scratch import materialize

MIN_QUALITY_SCORE = 0.3
NUM_SHARDS = 24
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0

# Sources by domain; unlisted sources are web text. Sources within a language have equal weight.
DOMAIN_SOURCES = {
    "books": ("src10", "src11", "src12", "src13", "src14"),
    "science": ("src15", "src16", "src17", "src18", "src19"),
}
MIXTURE_LEVELS = (
    MixtureLevel("domain", {"web": 0.5, "books": 0.3, "science": 0.2}),
    MixtureLevel("lang", {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}, other=0.02),
    MixtureLevel("source"),
)


def quality_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the weighted quality rules."""
    evaluated_df = evaluate_quality(read_documents(spark, data_dir))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "probability"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and Jaccard similarity >= 0.75."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE words AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS w
  FROM documents
), placed AS (
  SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM words
), shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
    PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
  FROM placed QUALIFY i <= greatest(n - 4, 1)
), sizes AS (
  SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), common AS (
  SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
  FROM shingles x JOIN shingles y USING (shingle) GROUP BY 1, 2
), links AS (
  SELECT a, b FROM common c JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
  WHERE 100 * c.n >= 75 * (x.n + y.n - c.n)
), reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY 1, 2
"""


def quality_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs_df = read_documents(spark, data_dir)
    score = train_quality_classifier(spark, docs_df, data_dir).score(col("text"))
    scored_df = docs_df.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus a size and checksum for verifying shard files.

    The balancing strategy (``law``) is ``rows``: shard sizes differ by at most one row. Rows are
    keyed by text digest, so duplicates are adjacent. ``grown_shard`` is null because a row's
    assignment after adding a shard also depends on the other rows.
    """
    text = coalesce("text", lit(""))
    digests_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("digest"),
    )
    return assign_shards(digests_df, NUM_SHARDS, "digest").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in the packed training sequences and its token id checksum."""
    chunks_df = tokenize_documents(read_documents(spark, data_dir))
    return pack(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents; return word counts and a digest of the rest."""
    cleaned_df = remove_repeated_passages(read_documents(spark, data_dir))
    digest = sha2(concat_ws(" ", split_words(col("text"))), 256)
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


REMAINING_WORDS_SQL = r"""
WITH words AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents
), placed AS (
  SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM words
), passages AS (
  SELECT *, string_agg(word, ' ') OVER (
    PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
  FROM placed
), judged AS (
  SELECT doc_id, i, word, i + 49 <= n AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS late
  FROM passages
), covered AS (
  SELECT *, bool_or(late) OVER (PARTITION BY doc_id ORDER BY i ROWS 49 PRECEDING) AS removed
  FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
  sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY 1
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(vectors_df).search(
        vectors_df.filter(col("vec_id") % 50 == 0)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the target weights, returning one row per document and epoch.

    The budget is the corpus word count. Underrepresented sources are upsampled for up to two
    epochs, and overrepresented ones are downsampled.
    """
    docs_df = with_domain(read_documents(spark, data_dir))
    counted_df = docs_df.withColumn("n_tokens", word_count(col("text")))
    token_counts_df = materialize(
        counted_df.select("doc_id", "domain", "lang", "source", "n_tokens")
    )
    return sample_mixture(
        token_counts_df, Mixture(MIXTURE_LEVELS, max_epochs=2), col("n_tokens")
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% split held out for testing."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_classifier(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> QualityClassifier:
    """Train a classifier on ``docs_df`` using the labels in ``data_dir`` that are not held out."""
    return train_classifier(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def with_domain(docs_df: DataFrame) -> DataFrame:
    """Add a ``domain`` column derived from each document's source."""
    domain_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return docs_df.withColumn("domain", coalesce(*domain_cases, lit("web")))


def tokenize_documents(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks of token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise InvalidArgument(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return tokenize_and_chunk(
        docs_df, os.path.join(resolved_dir, TOKENIZER_FILE), SEQUENCE_TOKENS, END_ID
    )
