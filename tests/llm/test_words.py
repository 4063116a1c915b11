from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.tasks import slice_by_budget
from tallyhouse.llm.words import WordCache, split_words

from .samples import generate_text, edge_case_text_strategy


@given(st.lists(edge_case_text_strategy, min_size=2, max_size=5))
def test_splits_words_on_ascii_whitespace(texts):
    words, offsets = split_words(pa.array(texts)[1:])
    actual = [words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        re.findall(rb"[^\x20\x09-\x0d]+", text.encode()) for text in texts[1:]
    ]


def test_slices_fit_budget_unless_single_item_exceeds_it():
    slices = slice_by_budget(np.array([3, 2, 9, 0, 5, 0, 1]), 5)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_full_cache_evicts_rare_words_and_encodes_correctly():
    cache_misses = []

    def encode_as_bytes(words):
        cache_misses.extend(words)
        return [list(word) for word in words]

    cache = WordCache(encode_as_bytes, most_bytes=4000)
    for seed in range(30):
        text = "often " + generate_text(seed, 100)
        ids, offsets = cache.encode(*split_words(pa.array([text, ""])))
        assert bytes(ids.tolist()) == text.replace(" ", "").encode()
        assert offsets.tolist() == [0, len(ids), len(ids)]
    assert cache_misses.count(b"often") == 1
    assert len(cache_misses) > len(set(cache_misses))
