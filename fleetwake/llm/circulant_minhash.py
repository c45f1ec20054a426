"""Circulant MinHash (Li and Li, 2022), which computes a full signature from two permutations.

The first permutation maps the shingles to positions on a ring. The second ranks those positions
and is circularly shifted by one for each coordinate. A shingle's values for all coordinates are
therefore one contiguous slice of the second permutation and can be fetched in a single read.
"""

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_SHINGLE_BATCH_SIZE = 1024


class CirculantMinHash:
    """Computes signatures of ``length`` coordinates over a ring of ``2**ring_bits`` positions."""

    def __init__(self, length: int, ring_bits: int = 21, seed: int = 0):
        rng = np.random.default_rng(seed)
        positions = np.arange(2**ring_bits, dtype=np.int32)
        self.scatter = rng.permutation(positions)
        self.ranking = rng.permutation(positions)
        self._spare_bits = np.uint64(64 - ring_bits)
        self._turned = sliding_window_view(
            np.pad(self.ranking, (0, length - 1), "wrap"), length
        )

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature row for each set of 64-bit ``hashes`` delimited by ``offsets``.

        Coordinate ``k`` is the minimum of ``ranking[scatter[x] + k]`` over the set, with indices
        taken modulo the ring size. The probability that two sets match in a coordinate equals
        their Jaccard similarity.
        """
        positions = self.scatter[hashes >> self._spare_bits]
        ring_size, length = self._turned.shape
        signatures = np.full((len(offsets) - 1, length), ring_size, np.int32)
        for signature, (start, end) in zip(signatures, pairwise(offsets.tolist())):
            for batch_start in range(start, end, _SHINGLE_BATCH_SIZE):
                ranks = self._turned[
                    positions[batch_start : min(batch_start + _SHINGLE_BATCH_SIZE, end)]
                ]
                np.minimum(signature, ranks.min(axis=0), out=signature)
        return signatures
