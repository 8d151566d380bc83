"""Multi-index hashing (Norouzi et al., 2012): find every stored 64-bit fingerprint within a Hamming radius.

Fingerprints are split into blocks whose distance thresholds sum to ``radius + 1``. By the pigeonhole principle, a pair
within the radius must be below the threshold in at least one block. Each block's hash table stores a fingerprint under
every value closer to its own than that threshold, so a query needs only one lookup per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.buffers import expand_counts

# (bit offset, width) of each block.
_BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
_CELLS_PER_BLOCK = 1 << 11
_PAIRS_PER_STEP = 2**20


class HammingIndex:
    """Multi-index hash tables for Hamming radius search over an array of unsigned fingerprints."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        exact_buckets = _bucket_indices(fingerprints)
        neighbour_buckets = []
        for block, (_, width) in enumerate(_BLOCKS):
            threshold = len(range(block, radius + 1, len(_BLOCKS)))
            flip_masks = np.flatnonzero(
                np.bitwise_count(np.arange(1 << width)) < threshold
            )
            neighbour_buckets.append(
                exact_buckets[:, block, None] ^ flip_masks.astype(np.int16)
            )
        buckets = np.hstack(neighbour_buckets)
        self._entries = (
            np.argsort(buckets, axis=None, kind="stable") // buckets.shape[1]
        ).astype(np.int32)
        bucket_sizes = np.bincount(
            buckets.ravel(), minlength=len(_BLOCKS) * _CELLS_PER_BLOCK
        )
        self._bounds = np.concatenate([[0], np.cumsum(bucket_sizes)]).astype(np.int32)

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (query index, stored index, distance) for each pair within the radius, sorted and deduplicated."""
        n_stored = len(self._fingerprints)
        batch_size = max(_PAIRS_PER_STEP // n_stored, 1)
        for start in range(0, len(queries), batch_size):
            buckets = _bucket_indices(queries[start : start + batch_size]).ravel()
            lookup_idx, offsets = expand_counts(
                self._bounds[buckets + 1] - self._bounds[buckets]
            )
            query_idx = start + lookup_idx // len(_BLOCKS)
            stored_idx = self._entries[self._bounds[buckets[lookup_idx]] + offsets]
            distances = np.bitwise_count(
                queries[query_idx] ^ self._fingerprints[stored_idx]
            )
            matches = np.flatnonzero(distances <= self._radius)
            deduped = matches[
                np.unique(
                    query_idx[matches] * n_stored + stored_idx[matches],
                    return_index=True,
                )[1]
            ]
            yield from zip(
                query_idx[deduped].tolist(),
                stored_idx[deduped].tolist(),
                distances[deduped].tolist(),
            )


def _bucket_indices(fingerprints: np.ndarray) -> np.ndarray:
    """Return each fingerprint's bucket for every block, as indices into the concatenated hash tables."""
    values = [(fingerprints >> shift) & ((1 << width) - 1) for shift, width in _BLOCKS]
    return np.stack(
        [
            value.astype(np.int16) + block * _CELLS_PER_BLOCK
            for block, value in enumerate(values)
        ],
        axis=1,
    )
