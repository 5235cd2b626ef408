from __future__ import annotations

import random
from collections import Counter

import pytest

from tableferry import InvalidArgument
from tableferry.llm.label_model import LabelModel
from tableferry.llm.quality_rules import evaluate_quality
from tableferry.llm.text_stats import compute_text_statistics
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    get_executed_plan,
    junk,
    prose,
    with_colliding_columns,
    words,
)
from tests.support import to_multiset

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force(text):
    doc_words = words(text)
    lines = list(filter(words, (text or "").split("\n")))
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return *counts, len(doc_words) < 50 or 2 * len(repeated) > len(doc_words)


def test_counts_match_brute_force_on_edge_cases(frame):
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices("ab#  \n\t", k=rng.randrange(400))) for _ in range(200)
    ]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *random_texts, prose(1, 150_000), "the " * 150_000]
        )
    )
    rows += [(None, "no id"), rows[-3], rows[-3]]
    scored_df = evaluate_quality(with_colliding_columns(frame(DOCS_SCHEMA, *rows)))
    actual_df = scored_df.select("doc_id", *COUNT_COLUMNS, "base_failed")
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, *brute_force(text)) for doc_id, text in rows
    )
    assert scored_df.filter("base_failed AND kept OR probability IS NULL").isEmpty()


def test_keeps_document_with_one_negative_vote_and_rejects_junk(frame):
    no_periods = prose(0, 120).replace(".", "")
    texts = [
        no_periods,
        *(prose(n, 120) for n in range(1, 200)),
        *(junk(n, 120) for n in range(30)),
    ]
    scored_rows = (
        evaluate_quality(frame(DOCS_SCHEMA, *enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in scored_rows] == [True] * 200 + [False] * 30
    assert scored_rows[0].votes.unfinished_lines == -1


@pytest.mark.parametrize("count", [0, 1, 300])
def test_keeps_all_documents_in_clean_corpus(frame, count):
    scored_df = evaluate_quality(
        frame(DOCS_SCHEMA, *((n, prose(n, 60)) for n in range(count)))
    )
    assert scored_df.filter("kept").count() == count


def test_accuracies_are_recovered_without_labels():
    rng = random.Random(1)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.6]

    def sample_votes():
        true_label = 1 if rng.random() < 0.7 else -1
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        return tuple(vote * (rng.random() < 0.8) for vote in votes)

    model = LabelModel.fit(
        Counter(sample_votes() for _ in range(40_000)), len(accuracies)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)
    assert model.posterior([1, 0, 0, -1, -1]) > 0.5


def test_statistics_plan_has_no_python_udf_or_shuffle(spark):
    docs_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_executed_plan(compute_text_statistics(docs_df))
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert plan.count("array_remove(split(") == plan.count("xxhash64(") == 1
    with pytest.raises(InvalidArgument, match="rules"):
        evaluate_quality(docs_df, rules=[])
