"""Encode texts as token ids, packed as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.buffers import to_flat_bytes, from_flat_bytes

ID_TYPE = np.dtype("<u4")
_CACHE_BYTES = 32 * 2**20
_WORDS_PER_CALL = 128


def supports_per_word_encoding(definition: str) -> bool:
    """Return whether encoding each word with its leading whitespace is known to match encoding the full text.

    This holds for plain byte-level BPE, whose pre-tokenizer regex never joins a visible character to the whitespace
    after it.
    """
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["rstrip"]
            or token["single_word"]
            or set(" \n.,") & set(token["content"])
            for token in added_tokens
        )
    )


class Encoder:
    """A tokenizer wrapper for use within a single Spark task."""

    def __init__(self, definition: str):
        # Avoid oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text without adding special tokens. Texts must not be null."""
        return pa.array(
            [self._ids([text]).tobytes() for text in texts.to_pylist()],
            pa.large_binary(),
        )

    def _ids(self, texts: Iterable[str]) -> np.ndarray:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )


class WordEncoder(Encoder):
    """An encoder that produces the same ids several times faster by encoding each distinct word once.

    See ``supports_per_word_encoding`` for compatible tokenizers.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        # A byte-level vocabulary represents each byte as one character.
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        sizes |= {
            key: len(token.content.encode())
            for key, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_flat_bytes(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        # Put cached words first so they keep their dictionary indices and new words are appended after them.
        n_cached = len(self._known_words)
        words = pa.concat_arrays(
            [self._known_words, from_flat_bytes(data, word_offsets)]
        ).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self._known_ids, self._ids_of(words.dictionary[n_cached:])]
        )
        ids, id_offsets = to_flat_bytes(word_ids.take(words.indices[n_cached:]))
        # Stop growing the cache at its size limit. Common words appear early, so this costs little.
        if words.dictionary.nbytes + word_ids.nbytes <= _CACHE_BYTES:
            self._known_words, self._known_ids = words.dictionary, word_ids
        return from_flat_bytes(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word.

        Words are encoded in concatenated chunks, with a break wherever adjacent words could merge. The ids are then
        split back into words using the token byte lengths.
        """
        data, offsets = to_flat_bytes(words)
        is_break = ~_find_word_boundaries(data)[offsets]
        is_break[::_WORDS_PER_CALL] = True
        ids = self._ids(
            data[start:end].tobytes().decode()
            for start, end in pairwise(offsets[is_break].tolist())
        )
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return from_flat_bytes(ids.view(np.uint8), token_offsets * ID_TYPE.itemsize)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over all byte offsets, including the end offset, marking those that no token can span.

    An offset is marked where a space or line feed follows visible ASCII or a character in U+00C0 to U+07FF, or where
    a full stop or comma follows a lowercase ASCII letter.
    """
    prev2 = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    is_visible = ((prev > 0x20) & (prev < 0x7F)) | ((prev2 >= 0xC3) & (prev2 <= 0xDF))
    is_letter = (prev >= ord("a")) & (prev <= ord("z"))
    is_whitespace, is_punctuation = (
        (current == ord(a)) | (current == ord(b)) for a, b in (" \n", ".,")
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (is_visible & is_whitespace) | (is_letter & is_punctuation)
    return is_boundary
