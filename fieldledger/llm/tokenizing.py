"""Batch encoding of texts to token ids with the ``tokenizers`` library."""

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fieldledger.llm.words import get_text_buffers
from fieldledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

_WORDS_PER_CALL = 128


class TextEncoder:
    """Encodes texts without special tokens; special token strings in the input are treated as ordinary text.

    A plain byte-level BPE tokenizer never merges a word with the whitespace after it. For such tokenizers,
    each distinct word in a batch is encoded only once, which gives the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null ``texts``, and each text's start offset plus the end offset."""
        return next(self.encode_slices([texts]))

    def encode_slices(
        self, slices: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ``encode`` result for each slice.

        Words are deduplicated across all slices, but only one slice's ids are in memory at a time.
        """
        if self._token_bytes is None:
            for texts in slices:
                encoded = [self._ids(text.as_py()) for text in texts]
                yield np.concatenate(encoded), np.cumsum([0, *map(len, encoded)])
            return

        words, bounds_by_slice = zip(*map(_pretokenize, slices))
        # Arrow drops empty chunks, so there are no chunks if every text is empty.
        words = pa.concat_arrays(
            pa.chunked_array(words).dictionary_encode().chunks
            or [words[0].dictionary_encode()]
        )
        encoded = self._encode_words(words.dictionary)
        word_offset = 0
        for bounds in bounds_by_slice:
            ids_by_word = encoded.take(words.indices.slice(word_offset, bounds[-1]))
            word_offset += bounds[-1]
            yield ids_by_word.flatten().to_numpy(), ids_by_word.offsets.to_numpy()[
                bounds
            ]

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode ``words`` as concatenated text, splitting it wherever the tokenizer could merge adjacent words."""
        data, offsets = get_text_buffers(words)
        split_points = np.union1d(
            offsets[~_word_end_mask(data)[offsets]], offsets[::_WORDS_PER_CALL]
        )
        ids = np.concatenate(
            [
                self._ids(text.tobytes().decode())
                for text in np.split(data, split_points)
            ]
        )
        token_offsets = np.cumulative_sum(self._token_bytes[ids], include_initial=True)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_offsets, offsets), ids
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token, indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_plain_bpe = (
        (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"), model.get("type"))
        == ("ByteLevel", True, "BPE")
        and not (
            pre_tokenizer["add_prefix_space"]
            or config.get("normalizer")
            or model.get("dropout")
        )
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(token["special"] for token in config.get("added_tokens", ()))
    )
    if not is_plain_bpe:
        return None
    return np.bincount(
        list(model["vocab"].values()), list(map(len, model["vocab"]))
    ).astype(np.int64)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of ``texts``, with their leading whitespace, and the text boundaries as word indices."""
    data, offsets = get_text_buffers(texts)
    is_boundary = _word_end_mask(data)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, offsets)


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over all offsets, including the end, that is true where ASCII whitespace follows non-whitespace."""
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = is_space[1:] & (data[:-1] > ord(" "))
    # In UTF-8, all non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    is_word_end[2:-1] &= data[:-2] != 0xC2
    is_word_end[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_word_end
