from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tableferry.frames import from_tuples
from tableferry.llm.crf import LinearChainCRF
from tableferry.llm.line_quality import train_classifier
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    junk,
    prose,
    with_colliding_columns,
    words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def classifier(spark):
    docs = [(n, junk(n, 90) if n % 4 == 0 else prose(n, 90)) for n in range(200)]
    docs += [
        (200, None),
        (201, prose(1, 3_000)),
        (None, "no id"),
        docs[1],
        (202, "torn"),
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(202)]
    labels += [(None, 1), (7, None), (8, 5), (999, 1), labels[1], (202, 0), (202, 1)]
    return train_classifier(
        with_colliding_columns(from_tuples(spark, docs, DOCS_SCHEMA)),
        from_tuples(spark, labels, LABELS_SCHEMA),
    )


def score_texts(frame, classifier, texts):
    text_col = col("text")
    docs_df = frame(DOCS_SCHEMA, *enumerate(texts)).orderBy("doc_id")
    return docs_df.select(
        classifier.score(text_col), classifier.line_scores(text_col)
    ).collect()


def test_marginals_match_brute_force_enumeration():
    features = np.random.default_rng(0).normal(size=(9, 2))
    bounds = np.array([0, 0, 1, 6, 9])
    model = LinearChainCRF(np.array([1.5, -0.7]), cohesion=1.2)
    expected = []
    for start, end in pairwise(bounds[1:]):
        labellings = np.array(list(product((0, 1), repeat=end - start)))
        self_transitions = (np.diff(labellings) == 0).sum(axis=1)
        weights = np.exp(
            labellings @ features[start:end] @ model.weights
            + model.cohesion * self_transitions
        )
        expected += list(weights @ labellings / weights.sum())
    assert model.marginals(features, bounds) == pytest.approx(expected)


def test_fit_recovers_transition_weight():
    label_flips = np.random.default_rng(0).random(20_000) < 0.1
    labels = np.cumsum(label_flips) % 2.0
    bounds = np.arange(0, 20_001, 50)
    model = LinearChainCRF.fit(np.ones((len(labels), 1)), bounds, labels, penalty=0.1)
    assert model.cohesion == pytest.approx(np.log(9), abs=0.1)


def test_classifies_unseen_documents(frame, classifier):
    texts = [
        generate_text(n, 70) for n in range(500, 530) for generate_text in (prose, junk)
    ]
    assert [score >= 0.3 for score, _ in score_texts(frame, classifier, texts)] == [
        True,
        False,
    ] * 30


def test_score_is_length_weighted_mean_of_line_scores(frame, classifier):
    text = f"{prose(1, 120)}\n\n{junk(1, 72)}\n"
    ((score, line_scores),) = score_texts(frame, classifier, [text])
    assert min(line_scores[:8]) > 0.5 > max(line_scores[-5:])
    lengths = [len("".join(words(line))) for line in text.split("\n") if line]
    assert score == pytest.approx(np.average(line_scores, weights=lengths))


def test_scores_edge_case_and_long_texts(frame, classifier):
    actual = score_texts(frame, classifier, [*EDGE_CASE_TEXTS, prose(2, 120_000)])
    assert [tuple(row) for row in actual[:3]] == [(0.0, [])] * 3
    assert all(0 <= score <= 1 for score, _ in actual)
    assert actual[-1][0] > 0.9 and len(actual[-1][1]) == 10_000


@pytest.mark.parametrize("docs", [[], [(1, "unlabelled")]])
def test_training_without_labels_gives_neutral_scores(frame, docs):
    untrained = train_classifier(frame(DOCS_SCHEMA, *docs), frame(LABELS_SCHEMA))
    assert score_texts(frame, untrained, ["any text"])[0][0] == pytest.approx(0.5)
    assert score_texts(frame, untrained, []) == []
