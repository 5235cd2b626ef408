"""Test the executor-side NumPy helpers against plain Python reference implementations."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm.batches import slice_by_text_size
from tableferry.llm.optimize import minimize
from tableferry.llm.words import WordSpans, rabin_karp
from tests.llm.support import words

TEXTS = st.lists(
    st.none() | st.text(" \t\n\r\v\f\x1c\x85\0abé😀", max_size=30), max_size=6
)


def has_same_grouping(left, right) -> bool:
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@given(TEXTS)
@settings(deadline=None)
def test_word_spans_and_hashes_match_reference_words(texts):
    spans = WordSpans.of(pa.array(["skipped", *texts], pa.string())[1:])
    decoded = [
        spans.data[a:b].tobytes().decode() for a, b in zip(spans.starts, spans.ends)
    ]
    assert [decoded[a:b] for a, b in pairwise(spans.bounds)] == list(map(words, texts))
    assert has_same_grouping(decoded, spans.hashes())


@given(TEXTS)
@settings(deadline=None)
def test_only_equal_windows_share_a_hash(texts):
    spans = WordSpans.of(pa.array(texts, pa.string()))
    _, starts = spans.windows(2)
    bigrams = [pair for text in texts for pair in pairwise(words(text))]
    assert has_same_grouping(bigrams, rabin_karp(spans.hashes(), starts, starts + 2))


def test_slices_cover_every_text_once():
    texts = pa.array(["abc", None, "x" * 50, "", "de", "fgh"])
    batches = [texts[batch_slice] for batch_slice in slice_by_text_size(texts, 4)]
    assert list(map(len, batches)) == [3, 3] and pa.concat_arrays(batches) == texts


def test_minimize_converges_on_ill_conditioned_quadratic():
    curvature = np.logspace(0, 3, 8)
    optimum = np.arange(8.0)

    def loss_and_gradient(point):
        return curvature @ (point - optimum) ** 2, 2 * curvature * (point - optimum)

    assert minimize(loss_and_gradient, 8) == pytest.approx(optimum, abs=1e-4)
