"""Tests for the jobs and the pipeline, using the sample corpus and small synthetic corpora."""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from tableferry.llm import jobs
from tableferry.llm.neighbours import find_exact_neighbours, compute_recall
from tableferry.llm.stages import DOCUMENT_COLUMNS
from tableferry.llm.tables import TABLE_SCHEMAS, read_table
from tableferry.scratch import materialize
from tests.llm import test_packing, test_quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    junk,
    prose,
    with_colliding_columns,
    words,
)
from tests.support import assert_matches_sql, to_multiset, data_folder, read_table_rows

REFERENCE_SQL = {
    jobs.near_duplicates: jobs.NEAR_DUPLICATE_CLASSES_SQL,
    jobs.repeated_passages: jobs.REMAINING_WORDS_SQL,
}


@pytest.fixture(scope="module")
def corpus():
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def texts(corpus):
    return {doc.doc_id: doc.text for doc in read_table_rows(corpus, "documents")}


@pytest.fixture(scope="module")
def quality(corpus):
    return {label.doc_id: label.quality for label in read_table_rows(corpus, "labels")}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, corpus, job):
    assert_matches_sql(job(spark, corpus), REFERENCE_SQL[job], corpus)


def test_quality_by_rules(spark, corpus, texts, quality):
    actual = jobs.quality_by_rules(spark, corpus).collect()
    expected = (
        (doc_id, *test_quality_rules.brute_force(text))
        for doc_id, text in texts.items()
    )
    assert to_multiset(row[:7] for row in actual) == to_multiset(expected)
    eval_rows = [row for row in actual if row.doc_id in quality and not row.base_failed]
    assert np.mean([row.kept == quality[row.doc_id] for row in eval_rows]) >= 0.99


def test_quality_by_lines(spark, corpus, texts, quality):
    actual = jobs.quality_by_lines(spark, corpus).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (doc_id, crc32(b"%d" % doc_id) % 5 == 0) for doc_id in texts
    )
    assert all(row.predicted == (row.score >= 0.3) for row in actual)
    holdout_rows = [row for row in actual if row.held_out and row.doc_id in quality]
    assert (
        np.mean([row.predicted == quality[row.doc_id] for row in holdout_rows]) >= 0.98
    )


def test_document_shards(spark, corpus, texts):
    actual = jobs.document_shards(spark, corpus).collect()
    assert to_multiset(row[:4] for row in actual) == to_multiset(
        (doc_id, len(text.encode()) + 8, crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    )
    shard_sizes = [len(texts) // 24 + (shard < len(texts) % 24) for shard in range(24)]
    expected = (
        (shard, slot, None)
        for shard, size in enumerate(shard_sizes)
        for slot in range(size)
    )
    assert to_multiset(row[4:] for row in actual) == to_multiset(expected)


def test_packed_documents(spark, corpus, texts):
    expected = []
    actual = jobs.packed_documents(spark, corpus).collect()
    for doc_id, text in texts.items():
        token_ids = np.array([*test_packing.reference_token_ids(text), 0], "<u4")
        chunks = enumerate(np.split(token_ids, range(2048, len(token_ids), 2048)))
        expected += [
            (doc_id, n, 2048 * n, len(chunk), crc32(chunk)) for n, chunk in chunks
        ]
    assert to_multiset(row[:5] for row in actual) == to_multiset(expected)
    sequence_lengths = Counter()
    for row in sorted(actual, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= 2048 - row.length
        sequence_lengths[row.sequence_id] += row.length
    assert len(sequence_lengths) <= 1.015 * sequence_lengths.total() / 2048


def test_nearest_embeddings(spark):
    data_dir = data_folder("sf0.1")
    vectors_df = read_table(spark, data_dir, "embeddings")
    exact_df = find_exact_neighbours(vectors_df, vectors_df.filter("vec_id % 50 = 0"))
    assert compute_recall(jobs.nearest_embeddings(spark, data_dir), exact_df) >= 0.9


def test_source_mixture(spark, corpus, texts):
    sampled_df = jobs.source_mixture(spark, corpus)
    total_tokens = sum(len(words(text)) for text in texts.values())
    shares = {
        domain: n / total_tokens
        for domain, n in sampled_df.groupBy("domain").sum("n_tokens").collect()
    }
    assert shares == pytest.approx(jobs.MIXTURE_LEVELS[0].weights, abs=0.02)
    assert max(to_multiset(sampled_df.select("doc_id", "epoch")).values()) == 1


def write_corpus(frame, data_dir, docs, labels):
    for name, rows in (("documents", docs), ("labels", labels)):
        frame(TABLE_SCHEMAS[name], *rows).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, frame, tmp_path):
    clean = {n: prose(n, 120) for n in range(100)} | {100: prose(100, 30_000)}
    low_quality = {n: junk(n, 120) for n in range(200, 240)} | {
        240: None,
        241: "",
        242: " \n",
    }
    duplicates = {300: clean[1], 301: replace_random_words(clean[2], 1, 1)}
    overlapping = {400: f"{prose(400, 120)}\n{clean[3]}", 401: prose(100, 60)}
    docs = [
        (
            doc_id,
            text,
            [None, "en", "de"][doc_id % 3],
            [None, "src10"][doc_id % 2],
            None,
        )
        for doc_id, text in (clean | low_quality | duplicates | overlapping).items()
    ]
    docs += [docs[0], (None, prose(500, 120), None, None, None)]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality]
    data_dir = write_corpus(frame, tmp_path, docs, labels)

    results = []
    df = read_table(spark, data_dir, "documents")
    for _, stage in corpus_pipeline.STAGES:
        assert tuple(df.columns) == DOCUMENT_COLUMNS
        df = materialize(stage(spark, with_colliding_columns(df), data_dir))
        results.append(df.collect())
    filtered_ids, deduped_ids, trimmed_ids, sampled_ids, packed_ids = (
        {row.doc_id for row in rows} for rows in results
    )
    assert filtered_ids == {None, *clean, *duplicates, *overlapping}
    assert deduped_ids == filtered_ids - duplicates.keys() and len(results[1]) == len(
        deduped_ids
    )
    assert trimmed_ids == deduped_ids - {401}
    expected_texts = clean | {400: f"{prose(400, 120)}\n", None: prose(500, 120)}
    assert all(
        row.text == expected_texts[row.doc_id] and row.n_chars == len(row.text)
        for row in results[2]
    )
    assert packed_ids == sampled_ids <= trimmed_ids


@pytest.mark.parametrize("odd_texts", [[], EDGE_CASE_TEXTS])
def test_pipeline_runs_without_labels_on_empty_or_edge_case_input(
    spark, frame, tmp_path, odd_texts
):
    docs = [(doc_id, text, None, None, None) for doc_id, text in enumerate(odd_texts)]
    packed_df = corpus_pipeline.run(spark, write_corpus(frame, tmp_path, docs, []))
    assert packed_df.isEmpty() == (not docs)
