"""Tests for tokenization, chunking and sequence packing."""

import random
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fieldledger.errors import SettingsError
from fieldledger.llm.bin_completion import best_fit_decreasing, complete_bins
from fieldledger.llm.packing import (
    tokenize_into_pieces,
    assemble_sequences,
    pack_pieces,
    resolve_tokenizer_path,
)
from fieldledger.llm.queries import TOKENIZER, packing_report
from fieldledger.llm.tokenizing import TextEncoder
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def reference_token_ids(tokenizer_name: str, texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    """Return the optimal bin count via bitmask DP, minimizing bins and then the last bin's load per subset."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(lengths)):
        transitions = [
            (best[subset ^ 1 << n], length)
            for n, length in enumerate(lengths)
            if subset >> n & 1
        ]
        best.append(
            min(
                (bins, used + n) if used + n <= capacity else (bins + 1, n)
                for (bins, used), n in transitions
            )
        )
    return best[-1][0]


@given(
    st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=11),
    st.sampled_from([0, 7, 10**6]),
)
@settings(deadline=None, max_examples=300)
def test_bin_completion_is_optimal_and_packs_all_items_when_stopped_early(
    lengths, max_steps
):
    bins = complete_bins(lengths, 30, max_steps)
    assert sorted(length for bin_lengths in bins for length in bin_lengths) == sorted(
        lengths
    )
    assert all(sum(bin_lengths) <= 30 for bin_lengths in bins)
    assert len(bins) <= (
        optimal_bin_count(lengths, 30)
        if max_steps > 7
        else len(best_fit_decreasing(lengths, 30))
    )


def test_bin_completion_finds_optimum_when_best_fit_does_not():
    rng, num_improved = random.Random(8), 0
    for _ in range(300):
        lengths = [rng.randint(15, 55) for _ in range(10)]
        assert len(complete_bins(lengths, 100, 10**6)) == (
            min_bins := optimal_bin_count(lengths, 100)
        )
        num_improved += min_bins < len(best_fit_decreasing(lengths, 100))
    assert num_improved > 10


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_batch_encoding_matches_reference_tokenizer(name):
    rng = random.Random(9)
    fragments = [
        *"   \n\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\0a1.é中😀’",
        "'s",
        "'",
        "ll",
    ]
    fragments += ["word", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    encoder = TextEncoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    for batch in (texts, [""]):
        ids, offsets = encoder.encode(pa.array(batch))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(name, batch)


def test_edge_case_documents_round_trip_through_packing(
    awkward_docs, awkward_rows, as_if_large
):
    expected = []
    for (doc_id, _), ids in zip(
        awkward_rows,
        reference_token_ids(TOKENIZER, [text or "" for _, text in awkward_rows]),
    ):
        ids = np.array([*ids, 2], "<u4")
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -256))):
            start = max(end - 256, 0)
            expected.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )

    pieces_df = tokenize_into_pieces(
        add_conflicting_columns(awkward_docs, "ids"),
        resolve_tokenizer_path(TOKENIZER),
        2,
        256,
    )
    packed_df = pack_pieces(
        add_conflicting_columns(pieces_df, "sequence_id"), 256, pool_pieces=50
    )
    rows = check_and_drop_conflicting_columns(packed_df)
    pieces_by_sequence = defaultdict(list)
    assert_same_rows([row[:5] for row in rows], expected)
    for doc_id, *_, ids, sequence_id, offset in sorted(rows, key=lambda row: row[-1]):
        pieces_by_sequence[sequence_id].append((doc_id, offset, ids))
    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == len(pieces_by_sequence)
    for sequence in sequences:
        doc_ids, offsets, ids = map(
            list, zip(*pieces_by_sequence[sequence.sequence_id])
        )
        assert (sequence.doc_ids, sequence.offsets, sequence.ids) == (
            doc_ids,
            offsets,
            b"".join(ids),
        )
        assert [4 * offset for offset in offsets] == list(
            accumulate(map(len, ids[:-1]), initial=0)
        )
        assert len(sequence.ids) <= 4 * 256


def test_sample_corpus_packs_with_minimal_padding(spark, medium_tables):
    pieces = packing_report(spark, medium_tables).collect()
    assert (
        len({piece.sequence_id for piece in pieces})
        <= sum(piece.length for piece in pieces) / 1024 * 1.005
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_piece_with_invalid_length(spark, length):
    with pytest.raises(SettingsError):
        pack_pieces(spark.createDataFrame([(8,), (length,)], "length long"), 8)


def test_empty_corpus(spark, empty_corpus):
    assert packing_report(spark, empty_corpus).isEmpty()
