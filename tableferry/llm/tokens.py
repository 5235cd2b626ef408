"""Token ids for a batch of texts, from a ``tokenizers`` vocabulary."""

from __future__ import annotations

import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tableferry.llm.ragged import to_binary_column, get_bytes_and_offsets
from tableferry.llm.words import is_space

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# The library's results are bulky, so it gets this many texts at a time.
_ENCODE_BATCH_SIZE = 512
_PROBE_TEXT = "The cat's hat, IT'S\t 42.5%  off!\nÉtés (naïve)... Yes; no: e.g. x86_64? \r\n漢字。 End."


class Encoder:
    """Gives the ids that the tokenizer gives without special tokens, but asks it less often.

    A tokenizer that drops white space, ignores case and parts letters from punctuation encodes a
    word alike wherever it stands. Its ids are then remembered, for up to about ``cache_words``
    words, which is several times as fast. A probe text tells whether the tokenizer is of that
    kind; any other gets the whole texts.
    """

    def __init__(self, definition: str, cache_words: int = 1_500_000):
        self._definition = definition
        self._cache_words = cache_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the bounds of the texts among them. Null counts as empty."""
        # The remembered arrays grow with each batch, so Arrow never finds a use for the old ones.
        pa.default_memory_pool().release_unused()
        return self._by_word(texts) if self._words_stand_alone else self._whole(texts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core. Further threads would each keep a cache of their own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words_stand_alone(self) -> bool:
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_PROBE_TEXT, *added, *map(str.capitalize, added)])
        return np.array_equal(self._by_word(probe)[0], self._whole(probe)[0])

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lists = self._ask(texts.fill_null(""))
        return lists.values.to_numpy(), lists.offsets.to_numpy().astype(np.int64)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, bounds = _pretokenize(texts)
        coded = words.dictionary_encode()
        lists = self._recall(coded.dictionary).take(coded.indices)
        return lists.values.to_numpy(), lists.offsets.to_numpy()[bounds].astype(
            np.int64
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """The ids of distinct words. Those that were not known are remembered."""
        if len(self._words) > self._cache_words:
            # The words that came first are, by and large, the frequent ones.
            half = self._cache_words // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        wanted_at = pc.index_in(self._words, words)
        entries = np.full(len(words), -1)
        entries[wanted_at.drop_null().to_numpy()] = pc.indices_nonzero(
            wanted_at.is_valid()
        )
        unknown = np.flatnonzero(entries < 0)
        entries[unknown] = len(self._words) + np.arange(len(unknown))
        new_words = words.take(unknown)
        self._words, self._ids = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._ids, self._ask(new_words)]),
        )
        return self._ids.take(entries)

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        parts = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            some = (
                texts[start : start + _ENCODE_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(parts)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut into words, and the bounds of the texts among them.

    So that fewer words differ, a period or comma after a letter begins a word of its own, and a
    first capital is lowered, unless an accent may follow that would then combine differently.
    """
    data, text_bounds = get_bytes_and_offsets(texts)
    space = is_space(data)
    stop = (data == ord(".")) | (data == ord(","))
    letter = (data >= ord("a")) & (data <= ord("z"))
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = (space[:-1] & ~space[1:]) | (letter[:-1] & stop[1:])
    is_cut[text_bounds] = True
    first_capital = is_cut[:-1] & (data >= ord("A")) & (data <= ord("Z"))
    first_capital[:-1] &= data[1:] < 0x80
    cuts = np.flatnonzero(is_cut)
    words = to_binary_column(data + first_capital * np.uint8(32), cuts).view(
        pa.string()
    )
    return pc.ascii_rtrim_whitespace(words), np.searchsorted(cuts, text_bounds)
