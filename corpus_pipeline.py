"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the input table directory.
See :mod:`tableferry.llm.stages` for details of each stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.llm import stages
from tableferry.llm.tables import read_documents
from tableferry.scratch import materialize

STAGES = [
    ("quality_classifier", stages.keep_good_documents),
    ("minhash_near_dedup", stages.keep_one_of_each_copy),
    ("substring_dedup", stages.cut_repeated_passages),
    ("source_mixing", stages.mix_sources),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage's output is materialized as Parquet in the cluster's shared directory, so losing an
    executor never triggers recomputation of an earlier stage.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
