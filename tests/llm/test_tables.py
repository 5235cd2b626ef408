from __future__ import annotations

import pytest

from tableferry.llm.tables import TABLE_SCHEMAS, read_documents
from tests.llm.support import get_executed_plan
from tests.support import to_multiset

ROWS = [(n, f"text {n}", None, None, None) for n in (None, 1, *range(200))]


@pytest.fixture
def corpus(frame, tmp_path):
    def write_corpus(files):
        df = frame(TABLE_SCHEMAS["documents"], *ROWS)
        df.repartition(files).write.parquet(str(tmp_path / "documents.parquet"))
        return str(tmp_path)

    return write_corpus


def test_single_small_file_is_repartitioned_to_default_parallelism(spark, corpus):
    docs_df = read_documents(spark, corpus(files=1))
    assert docs_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert to_multiset(docs_df) == to_multiset(ROWS)


def test_no_shuffle_when_file_count_matches_parallelism(spark, corpus):
    docs_df = read_documents(spark, corpus(files=spark.sparkContext.defaultParallelism))
    assert "Exchange" not in get_executed_plan(docs_df)


def test_no_shuffle_when_input_exceeds_max_partition_bytes(spark, corpus, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    assert "Exchange" not in get_executed_plan(read_documents(spark, corpus(files=1)))
