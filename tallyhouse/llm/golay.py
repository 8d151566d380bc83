"""Fuzzy hashing with the Golay code: 64-bit fingerprints within Hamming distance 3 share at least one key.

The (23, 12) code is perfect: every 23-bit word is within three bits of exactly one codeword and decodes to its 12-bit
index. Decoding a word and all its one-bit neighbours gives either one or six indices, called its *nearby* codewords.

- Words two bits apart have a common neighbour, so they share a nearby codeword.
- For words one bit apart, one has odd parity. If it emits all its nearby codewords, the other only needs its own.

A fingerprint is split into two 23-bit words and a tail. Three bit errors can be distributed across these segments in
only a few ways, each covered by a key table that combines the raw bits of error-free segments with the codewords of
others. These keys have at least 30 bits, whereas a single 12-bit codeword index would put 1/4096 of the corpus in each
bucket. A fingerprint has 37 keys on average, and two unrelated ones collide with probability about 1 in 20 million.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 3
WORD_BITS = 23
INDEX_BITS = 12
_CHECK_BITS = WORD_BITS - INDEX_BITS
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
# (bit offset, width) of each segment: the two words and the two halves of the tail.
_SEGMENTS = {"a": (0, 23), "b": (23, 23), "c": (46, 9), "d": (55, 9)}
# Each key table maps the segments it uses to the number of bit errors it tolerates in them.
_TABLES = (
    # One word has no errors, and the other has at most two.
    {"a": 0, "b": 2},
    {"b": 0, "a": 2},
    # The tail has no errors, and the first word has either at most two or all three.
    {"c": 0, "d": 0, "a": 2},
    {"c": 0, "d": 0, "b": 0},
    # Remaining case: one error in each word and one in the tail, leaving one half of the tail error-free.
    {"c": 0, "a": 1, "b": 1},
    {"d": 0, "a": 1, "b": 1},
)
_TABLES_FOR_TWO_ERRORS = _TABLES[:3]
_ABSENT = -1


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each 23-bit word modulo the generator polynomial, which is 0 for codewords."""
    for bit in reversed(range(INDEX_BITS)):
        words = words ^ ((words >> (bit + _CHECK_BITS)) & 1) * (
            _GENERATOR_POLYNOMIAL << bit
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the index bits of its error patterns of up to four bits, by ascending Hamming weight."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(WORD_BITS), weight)
    ]
    table = [[] for _ in range(1 << _CHECK_BITS)]
    for pattern, syndrome in zip(patterns, syndromes(np.array(patterns)).tolist()):
        table[syndrome].append(pattern >> _CHECK_BITS)
    return np.array([row + [_ABSENT] * (6 - len(row)) for row in table], np.int16)


_CORRECTIONS = _build_correction_table()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six entries per word: its decoded index, then its neighbours' indices, or -1 if they are the same."""
    corrections = _CORRECTIONS[syndromes(words)]
    return np.where(
        corrections == _ABSENT, _ABSENT, (words >> _CHECK_BITS)[:, None] ^ corrections
    )


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int = MAX_DISTANCE
) -> tuple[np.ndarray, np.ndarray]:
    """Generate keys for signed 64-bit fingerprints, returning parallel arrays of keys and source fingerprints."""
    segments = {
        name: (fingerprints >> shift) & ((1 << width) - 1)
        for name, (shift, width) in _SEGMENTS.items()
    }
    all_keys, all_source_indices = [], []
    for table_idx, table in enumerate(
        _TABLES if max_distance == MAX_DISTANCE else _TABLES_FOR_TWO_ERRORS
    ):
        source_indices = np.arange(len(fingerprints))
        keys = np.zeros(len(fingerprints), np.int64)
        for segment, max_errors in table.items():
            parts = _key_parts(segments[segment], max_errors)[source_indices]
            rows, cols = np.nonzero(parts != _ABSENT)
            source_indices = source_indices[rows]
            keys = (
                keys[rows] << (INDEX_BITS if max_errors else WORD_BITS)
                | parts[rows, cols]
            )
        all_keys.append(keys * len(_TABLES) + table_idx)
        all_source_indices.append(source_indices)
    return np.concatenate(all_keys), fingerprints[np.concatenate(all_source_indices)]


def _key_parts(words: np.ndarray, max_errors: int) -> np.ndarray:
    if max_errors == 0:
        return words[:, None]
    nearby = nearby_codewords(words)
    if max_errors == 1:
        nearby[np.bitwise_count(words) % 2 == 0, 1:] = _ABSENT
    return nearby
