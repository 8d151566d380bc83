"""Weighted word shingles and sliding-window SimHash for a batch of texts.

Words are lowercased runs of characters other than whitespace and punctuation. Each shingle occurrence is weighted by
the byte length of its words, so short function words contribute less than long, rare words.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.buffers import expand_counts, to_flat_bytes

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """A batch of texts split into consecutively indexed words. ``text_starts`` holds each text's first word index."""

    def __init__(self, texts: pa.Array):
        casefolded = pc.replace_substring(
            pc.utf8_lower(texts.cast(pa.string())), "ß", "ss"
        )
        data, text_offsets = to_flat_bytes(
            pc.binary_join_element_wise("", casefolded, " ")
        )
        self._data = np.concatenate([data, np.zeros(8, np.uint8)])
        in_word = _is_word_byte(self._data)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self._hashes = _hash_words(self._data, self._starts, self._ends - self._starts)
        self.text_starts = np.searchsorted(self._starts, text_offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the batch index of the text that contains each word."""
        return np.searchsorted(self.text_starts, word_indices, side="right") - 1

    def shingle_hashes(self, width: int) -> np.ndarray:
        """Hash every shingle of ``width`` words, including those that cross text boundaries."""
        n_shingles = max(len(self._hashes) - width + 1, 0)
        hashes = np.zeros(n_shingles, np.uint64)
        for offset in range(width):
            hashes *= _GOLDEN
            hashes += self._hashes[offset : offset + n_shingles]
        return _mix_bits(hashes)

    def shingle_weights(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return the weights of the shingles that start at the given word indices."""
        return sum(
            self._ends[starts + offset] - self._starts[starts + offset]
            for offset in range(width)
        )

    def spelled(self, start_index: int, count: int) -> list[bytes]:
        """Return ``count`` words as bytes, starting at ``start_index``."""
        data = self._data.data
        span = slice(start_index, start_index + count)
        return [
            bytes(data[start:end])
            for start, end in zip(
                self._starts[span].tolist(), self._ends[span].tolist()
            )
        ]


def cumulative_bit_votes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute prefix sums of the weighted SimHash bit votes.

    Row ``i`` sums the first ``i`` shingles, adding a shingle's weight where its bit is set and subtracting it
    otherwise. The sums may overflow, but differences between rows remain correct.
    """
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).view(np.int8)
    votes = np.zeros((len(hashes) + 1, 64), np.int32)
    np.multiply(2 * bits - 1, weights.astype(np.int32)[:, None], out=votes[1:])
    return np.cumsum(votes, axis=0, dtype=np.int32, out=votes)


def window_fingerprints(
    votes: np.ndarray, starts: np.ndarray, n_shingles: int | np.ndarray
) -> np.ndarray:
    """Compute the SimHash of the ``n_shingles`` shingles from each start index, in constant time per window."""
    return (
        np.packbits(votes[starts + n_shingles] - votes[starts] > 0, axis=1)
        .view(np.uint64)
        .ravel()
    )


def weighted_jaccard(left: list[bytes], right: list[bytes], width: int) -> float:
    """Compute the exact weighted Jaccard similarity of two word sequences, comparing shingles rather than hashes."""
    left_counts, right_counts = (
        Counter(zip(*(words[offset:] for offset in range(width))))
        for words in (left, right)
    )

    def sum_weights(shingles: Counter) -> int:
        return sum(
            len(b"".join(shingle)) * count for shingle, count in shingles.items()
        )

    return sum_weights(left_counts & right_counts) / sum_weights(
        left_counts | right_counts
    )


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Flag the lowercase UTF-8 bytes of letters, digits and non-ASCII characters outside the punctuation blocks."""
    in_word = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    # The punctuation blocks are U+0080 to U+00BF, U+2000 to U+207F and U+3000 to U+303F.
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero(data | 1 == 0xE3)
    three_byte = three_byte[
        (data[three_byte + 1] == 0x80)
        | ((data[three_byte] == 0xE2) & (data[three_byte + 1] == 0x81))
    ]
    in_word[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = False
    return in_word


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash all words in vectorized 8-byte chunks. ``data`` must end with eight bytes of padding."""
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = _mix_bits(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    parent_indices, chunk_indices = expand_counts((lengths[long_words] - 1) // 8)
    word_indices = long_words[parent_indices]
    offsets = 8 * chunk_indices + 8
    tail_chunks = (
        chunks[starts[word_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
    )
    np.add.at(
        hashes,
        word_indices,
        _mix_bits(tail_chunks + offsets.astype(np.uint64) * _GOLDEN),
    )
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place."""
    values ^= values >> 30
    values *= _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values
