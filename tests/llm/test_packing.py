from __future__ import annotations

import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from tableferry import InvalidArgument
from tableferry.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    tokenize_and_chunk,
    pack,
)
from tableferry.llm.tokens import Encoder
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    junk,
    prose,
    get_tokenizer_file,
    with_colliding_columns,
)
from tests.support import to_multiset

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"
PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
FRAGMENTS = [
    *"aIJsT.,!'1 \n\t\x85\0éΣİ😀",
    "\N{COMBINING DOT ABOVE}",
    "\N{COMBINING CARON}",
]
FRAGMENTS += ["'ll", "<|endoftext|>", "<|ENDOFTEXT|>", " The"]


@cache
def coders(name):
    tokenizer_json = Path(get_tokenizer_file(name)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json, cache_words=50), Tokenizer.from_str(tokenizer_json)


def reference_token_ids(text, name=BY_WORD):
    return coders(name)[1].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BY_WORD, BY_BYTE])
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5
    )
)
@settings(deadline=None, max_examples=300)
def test_cached_encoding_matches_reference_tokenizer(name, texts):
    texts = [*texts, "I\N{COMBINING DOT ABOVE} J\N{COMBINING CARON}"]
    ids, bounds = coders(name)[0].encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in pairwise(bounds)] == [
        reference_token_ids(t, name) for t in texts
    ]


def test_each_placement_minimizes_sum_of_squares():
    def placement_cost(sequence, length):
        remaining = [
            gap - length * (i == sequence) for i, gap in enumerate([*gaps, 20])
        ]
        return sum(n * n for gap, n in Counter(remaining).items() if 0 < gap < 20)

    rng, packer, gaps = random.Random(1), SumOfSquaresPacker(20), []
    for length in rng.choices(range(1, 21), k=300):
        min_cost = min(
            placement_cost(i, length)
            for i, gap in enumerate([*gaps, 20])
            if gap >= length
        )
        sequence, offset = packer.place(length)
        assert placement_cost(sequence, length) == min_cost
        gaps += [20] * (sequence == len(gaps))
        assert offset == 20 - gaps[sequence] <= 20 - length
        gaps[sequence] -= length


def test_sequences_contain_every_document_chunk(frame):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        prose(1, 20_000),
        *(junk(n, n) for n in range(60)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    chunks_df = tokenize_and_chunk(
        with_colliding_columns(frame(DOCS_SCHEMA, *rows)),
        get_tokenizer_file(BY_WORD),
        64,
        0,
    )
    packed_df = pack(with_colliding_columns(chunks_df), 64, pool_size=500)
    expected = []
    for doc_id, text in rows:
        ids = [*reference_token_ids(text), 0]
        expected += [
            (doc_id, i // 64, i, ids[i : i + 64]) for i in range(0, len(ids), 64)
        ]
    actual = packed_df.select(
        "doc_id", "piece", "start", "ids", "sequence_id", "offset"
    ).collect()
    assert to_multiset(
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == to_multiset(expected)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        len(row.ids) == 4 * sum(row.lengths) <= 4 * 64 for row in sequences.values()
    )
    for row in actual:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert row.offset in accumulate(sequence.lengths, initial=0)


def test_pools_in_same_partition_are_packed_independently(frame, configure):
    chunks_df = frame(PIECES_SCHEMA, *((n, 0, n % 60 + 1) for n in range(600)))
    expected = to_multiset(pack(chunks_df, 64, pool_size=100))
    configure({"spark.sql.shuffle.partitions": "2"})
    packed_df = pack(chunks_df, 64, pool_size=100)
    assert packed_df.select(spark_partition_id()).distinct().count() <= 2
    assert to_multiset(packed_df) == expected


def test_packing_is_near_optimal_and_independent_of_input_partitioning(frame):
    rng = random.Random(2)
    rows = [(n, 0, min(int(rng.lognormvariate(4, 1)) + 1, 256)) for n in range(6_000)]
    packed_df, repacked_df = (
        pack(frame(PIECES_SCHEMA, *rows).repartition(n), 256, 2_000) for n in (2, 7)
    )
    assert to_multiset(packed_df) == to_multiset(repacked_df)
    min_sequences = sum(length for *_, length in rows) / 256
    assert packed_df.select("sequence_id").distinct().count() <= 1.01 * min_sequences


def test_empty_input_and_invalid_lengths(frame):
    assert (
        pack(
            tokenize_and_chunk(frame(DOCS_SCHEMA), get_tokenizer_file(BY_WORD), 8, 0), 8
        ).collect()
        == []
    )
    edge_cases_df = frame(PIECES_SCHEMA, (2, 0, 0), (3, None, None), (None, None, 8))
    assert to_multiset(
        pack(edge_cases_df, 8).select("length", "offset")
    ) == to_multiset([(0, None), (None, None), (8, 0)])
    with pytest.raises(InvalidArgument, match="more than 7 tokens"):
        pack(edge_cases_df, 7)
