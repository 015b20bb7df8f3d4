"""Batch encoding of texts to token ids using a ``tokenizers`` file."""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from spanloom.llm.arrays import (
    to_binary_array,
    from_binary_array,
    to_list_array,
    lengths_to_offsets,
)

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Bytes that can begin a whitespace character in UTF-8.
_MAYBE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_FIRST_THREE_BYTE_LEAD = 0xE0
_LONGEST_PLAIN_WORD = 100

_ID_LISTS = pa.list_(pa.uint32())


class BatchTokenizer:
    """A faster, batched way to get the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level BPE tokenizer never merges across the space before a word, so each distinct
    word of a batch is encoded once. Short words in alphabetic scripts go through ``tiktoken``,
    loaded with the same file's vocabulary, which merges several times faster. Other words, and all
    texts for any other kind of tokenizer, fall back to ``tokenizers``.

    The file is read on the driver, so executors need no copy of it.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._merger is None:
            id_lists = self._encode_each(texts.fill_null(""))
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy().astype(
                np.int64
            )
        data, text_offsets = from_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces[~_MAYBE_WHITESPACE[data[spaces + 1]]]] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        id_lists = self._encode_words(words.dictionary).take(words.indices)
        offsets = id_lists.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return id_lists.values.to_numpy(), offsets.astype(np.int64)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if not len(words):
            return self._encode_each(words)
        data, offsets = from_binary_array(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_plain = (
            (lengths > 1)
            & (lengths <= _LONGEST_PLAIN_WORD)
            & (data[starts] == ord(" "))
        )
        is_plain &= ~_MAYBE_WHITESPACE[data.take(starts + 1, mode="clip")]
        is_plain &= np.maximum.reduceat(data, starts) < _FIRST_THREE_BYTE_LEAD
        for added_token in self._tokenizer.get_added_tokens_decoder().values():
            is_plain &= ~pc.match_substring(words, added_token.content).to_numpy(
                zero_copy_only=False
            )
        encoded = [
            self._merge_plain(words.filter(is_plain)),
            self._encode_each(words.filter(~is_plain)),
        ]
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(indices)

    def _merge_plain(self, words: pa.Array) -> pa.Array:
        """Encode the words as a single text, then split the ids at the words' byte offsets."""
        encoding, token_lengths = self._merger
        data, offsets = from_binary_array(words)
        ids = encoding.encode_to_numpy(data.tobytes().decode(), disallowed_special=())
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string()).to_pylist()
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return pa.array(ids, _ID_LISTS)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tuple[tiktoken.Encoding, np.ndarray] | None:
        """The ``tiktoken`` encoding and token byte lengths, or None if not plain byte-level BPE."""
        tokens = _tokens_in_merge_order(json.loads(self._definition))
        if tokens is None:
            return None
        ranks = {token: rank for rank, token in enumerate(tokens)}
        encoding = tiktoken.Encoding(
            "merger", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return encoding, np.fromiter(map(len, tokens), np.int64)


def _tokens_in_merge_order(definition: dict) -> list[bytes] | None:
    """Return token bytes by id for plain byte-level BPE with ids in merge order, otherwise None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain = (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            definition["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or model.get("dropout")
        )
        and not any(
            " " in added_token["content"]
            or added_token["lstrip"]
            or added_token["rstrip"]
            for added_token in definition["added_tokens"]
        )
    )
    if not is_plain:
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    id_to_token = {token_id: token for token, token_id in model["vocab"].items()}
    tokens = [
        id_to_token.get(token_id, "") for token_id in range(256 + len(merged_tokens))
    ]
    if tokens[256:] != merged_tokens or any(len(token) != 1 for token in tokens[:256]):
        return None
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100)
    )
    return [token.translate(codepoint_to_byte).encode("latin-1") for token in tokens]
