"""One-permutation MinHash with optimal densification (Shrivastava, ICML 2017).

Each shingle is hashed once. The upper bits of the hash select a signature bin, and each bin keeps
its minimum hash. An empty bin probes the others and copies the value of the first non-empty one.
The probe order is specific to the bin and identical across documents. Two signatures then match in
any given bin with probability equal to the Jaccard similarity of their sets.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from rollbook.llm.blocks import Words, hash_pairs

# Size of a set's parity bitmap, in 64-bit words.
PARITY_WORDS = 32


class MinHasher:
    """Computes MinHash signatures of ``bands * rows_per_band`` bins and their LSH buckets."""

    def __init__(self, bands: int, rows_per_band: int) -> None:
        self.bands = bands
        self.bins = bands * rows_per_band
        bin_ids = np.arange(self.bins, dtype=np.uint64)
        probes = np.argsort(hash_pairs(bin_ids[:, None] + 1, bin_ids), axis=1)
        # _probes[attempt, i] is the bin that bin i probes on that attempt.
        self._probes = probes.T.astype(np.uint16, order="C")
        # _attempts[j, i] is the attempt on which bin i probes bin j.
        self._attempts = np.argsort(probes, axis=1).T.astype(np.uint16, order="C")

    def signature(self, *hash_sets: np.ndarray) -> np.ndarray:
        """Return the concatenated signatures of non-empty sets, each given as sorted hashes."""
        hashes, offsets = _flatten_sets(hash_sets, self.bins)
        slots = offsets + ((hashes >> 32) * self.bins >> 32).astype(np.intp)
        min_indices = np.flatnonzero(np.diff(slots, prepend=-1))
        minima = np.empty(len(hash_sets) * self.bins, np.uint64)
        filled = np.zeros(len(minima), bool)
        minima[slots[min_indices]], filled[slots[min_indices]] = (
            hashes[min_indices],
            True,
        )
        self._borrow(minima.reshape(-1, self.bins), filled.reshape(-1, self.bins))
        return minima

    def _borrow(self, minima: np.ndarray, filled: np.ndarray) -> None:
        """Densify in place: each empty bin copies the hash of the first filled bin it probes.

        Each row is one set's signature. Dense rows need only a few probes. For sparse rows it is
        cheaper to look up the attempt on which each filled bin would be probed.
        """
        is_sparse = 4 * np.count_nonzero(filled, axis=1) < self.bins
        bin_ids = np.arange(self.bins)
        for row in np.flatnonzero(is_sparse):
            source_indices = self._probes[
                self._attempts[filled[row]].min(axis=0), bin_ids
            ]
            minima[row] = np.where(
                filled[row], minima[row], minima[row][source_indices]
            )

        empty_slots = np.flatnonzero(~filled & ~is_sparse[:, None])
        empty_bins = empty_slots % self.bins
        for probe_targets in self._probes:
            if not len(empty_slots):
                break
            source_indices = empty_slots - empty_bins + probe_targets[empty_bins]
            minima.put(empty_slots, minima.take(source_indices))
            misses = np.flatnonzero(~filled.take(source_indices))
            empty_slots = empty_slots[misses]
            empty_bins = empty_bins[misses]

    def buckets(self, hash_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one LSH bucket per set and band, hashed from the band's index and bin values."""
        signatures = self.signature(*hash_sets)
        banded = signatures.reshape(len(hash_sets), self.bands, self.bins // self.bands)
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in np.moveaxis(banded, 2, 0):
            buckets = hash_pairs(buckets, row)
        return buckets.view(np.int64)


def shingle_hashes(words: Words, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    ngram_hashes = [words.hashes()]
    for offset in range(1, shingle_size):
        ngram_hashes.append(hash_pairs(ngram_hashes[-1][:-1], ngram_hashes[0][offset:]))
    hash_sets = []
    for start, stop in zip(words.bounds[:-1], words.bounds[1:]):
        extra_words = max(0, min(shingle_size, stop - start) - 1)
        hashes = np.sort(ngram_hashes[extra_words][start : stop - extra_words])
        hash_sets.append(np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
    return hash_sets


def build_parity_bitmaps(*hash_sets: np.ndarray) -> np.ndarray:
    """Return the sets' concatenated parity bitmaps, in which each element toggles one bit.

    Shared elements cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference. This prunes dissimilar pairs with no false negatives.
    """
    n_bits = 64 * PARITY_WORDS
    hashes, offsets = _flatten_sets(hash_sets, n_bits)
    counts = np.zeros(len(hash_sets) * n_bits, np.uint8)
    np.add.at(counts, offsets + (hashes & (n_bits - 1)).astype(np.intp), np.uint8(1))
    return np.packbits(counts & 1).view(np.int64)


def _flatten_sets(
    hash_sets: Sequence[np.ndarray], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all hashes and, for each, its set's output offset given ``width`` slots per set."""
    offsets = np.repeat(np.arange(len(hash_sets)) * width, [*map(len, hash_sets)])
    return np.concatenate([np.empty(0, np.uint64), *hash_sets]), offsets
