from __future__ import annotations

import random

import pytest

from tableferry.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    COLLIDING_COLUMNS,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    get_preserved_columns,
    prose,
    with_colliding_columns,
    words,
)
from tests.support import to_multiset


def brute_force(rows, width):
    def get_windows(doc_id, doc_words):
        starts = range(len(doc_words) - width + 1) if doc_id is not None else ()
        return [(i, tuple(doc_words[i : i + width])) for i in starts]

    min_doc_ids, results = {}, []
    for doc_id, text in rows:
        for _, window in get_windows(doc_id, words(text)):
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text in rows:
        doc_words = words(text)
        duplicate_starts = [
            i
            for i, window in get_windows(doc_id, doc_words)
            if min_doc_ids[window] < doc_id
        ]
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(width)
        }
        remaining_words = [
            word for i, word in enumerate(doc_words) if i not in removed_positions
        ]
        results.append(
            (doc_id, len(doc_words), len(removed_positions), remaining_words)
        )
    return to_multiset(results)


def summarize_cleaned_docs(cleaned_df):
    return to_multiset(
        (r.doc_id, r.n_words, r.n_removed, words(r.text)) for r in cleaned_df.collect()
    )


@pytest.mark.parametrize("width", [1, 6])
def test_random_texts_match_brute_force_in_many_small_batches(frame, configure, width):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(width)
    texts = ("".join(rng.choices("aé  \n", k=rng.randrange(200))) for _ in range(300))
    rows = [(rng.randrange(-(2**63), 2**63), text) for text in texts]
    cleaned_df = remove_repeated_passages(
        frame(DOCS_SCHEMA, *rows), width, bucket_bytes=3_000
    )
    assert summarize_cleaned_docs(cleaned_df) == brute_force(rows, width)


def test_multi_stage_shuffle_matches_brute_force(frame):
    rows = [
        (n, f"{prose(n, 60)} {prose(n % 7, 55)} {prose(0, 70 * (n % 3))}")
        for n in range(90)
    ]
    cleaned_df = remove_repeated_passages(
        frame(DOCS_SCHEMA, *rows), bucket_bytes=2_000, fan_out=5
    )
    assert summarize_cleaned_docs(cleaned_df) == brute_force(rows, 50)


def test_merges_windows_into_intervals_and_preserves_remaining_whitespace(frame):
    rows = [(2, " x\na b  c d e f\n\ny a b c"), (1, "a b c . d e f"), (3, "f y a b")]
    cleaned_df = remove_repeated_passages(frame(DOCS_SCHEMA, *rows), 3).select(
        "doc_id", "text", "removed"
    )
    assert to_multiset(cleaned_df) == to_multiset(
        [(1, "a b c . d e f", []), (2, " x\ny ", [(1, 7), (8, 11)]), (3, "", [(0, 4)])]
    )


def test_edge_case_rows(frame):
    passage = prose(1, 50)
    long_text = prose(2, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{passage} {passage}",
        long_text,
        f"new {long_text[1_000:]} {passage}",
    ]
    texts += [f"{prose(n, 9)} {passage} {prose(-n, 9)}" for n in range(10, 60)]
    rows = [
        *enumerate(texts),
        (None, passage),
        (20, passage),
        (70, passage),
        (70, prose(7, 60)),
    ]
    rows += [(200, " ".join(words(passage)[:49])), rows[30]]
    cleaned_df = remove_repeated_passages(
        with_colliding_columns(frame(DOCS_SCHEMA, *rows))
    )
    assert summarize_cleaned_docs(cleaned_df) == brute_force(rows, 50)
    assert to_multiset(cleaned_df.filter("doc_id < 10").select("text")) == to_multiset(
        zip(EDGE_CASE_TEXTS)
    )
    assert get_preserved_columns(cleaned_df) == set(COLLIDING_COLUMNS)


def test_empty_input(frame):
    assert (
        remove_repeated_passages(frame(f"{DOCS_SCHEMA}, n_words string")).collect()
        == []
    )
