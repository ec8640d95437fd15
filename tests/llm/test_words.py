"""Tests for word tokenization, hashing and text batch slicing."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldledger.llm.words import (
    normalize_ascii,
    split_words,
    get_text_buffers,
    slice_text_batches,
)
from tests.llm.corpora import words_of

TEXTS = st.lists(
    st.lists(st.sampled_from([*"aAéÉ\0 \t\n\x1c\xa0", "a" * 7, "a" * 30])).map("".join),
    min_size=1,
)


@given(TEXTS)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    data, offsets = get_text_buffers(pa.array(["left out", *texts]).slice(1))
    words = split_words(normalize_ascii(data), offsets)
    expected = [words_of(text) for text in texts]
    assert (words.bounds[1:] - words.bounds[:-1]).tolist() == list(map(len, expected))
    tokens = sum(expected, [])
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


@given(TEXTS, st.integers(1, 50))
@settings(deadline=None)
def test_slices_preserve_rows_and_respect_byte_limit(texts, limit):
    batch = pa.record_batch({"text": texts})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_text_batches([batch.slice(0, 0), batch], limit)
    ]
    assert sum(slices, []) == texts
    assert all(
        len("".join(batch_slice[:-1]).encode()) < limit for batch_slice in slices
    )
