"""Recompression (Jeż, JACM 2016): locally consistent parsing for duplicate substring detection.

Each round replaces every run of one symbol with a new symbol, then does the same for every pair of
a "left" symbol followed by a "right" one. A symbol's name is a hash of its parts, and its side is a
hash of its name and the round index. Names are therefore global: all tasks assign the same name to
the same run or pair without sharing a dictionary.

Whether a symbol forms depends only on its context, the few words around it. A window's interior
symbols are those whose context lies entirely inside it, so equal windows have equal interior
symbols. Each window selects one from the highest level as its anchor, so equal windows share one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rollbook.llm.blocks import hash_pairs

# Sentinel for a position beyond either end of the text, outside every window.
_OUTSIDE = 1 << 30


class Symbols(NamedTuple):
    """A text represented as a sequence of symbols.

    Attributes:
        name: Hash of each symbol's content.
        signature: Hash of its name and context.
        first: Index of the first word of its context.
        stop: Exclusive end index of its context.
    """

    name: np.ndarray
    signature: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def rounds_for_window(window: int) -> int:
    """Return the number of rounds after which a context spans about two fifths of a window.

    Each round shortens the text by a quarter. With fewer rounds, unrelated passages would share
    anchors; with more, each anchor would cover only a few windows.
    """
    return round(math.log(1 + window / 25, 4 / 3))


def parse(word_hashes: np.ndarray, num_rounds: int) -> Iterator[Symbols]:
    """Yield the initial symbols of a non-empty text, then the symbols after each round."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, word_hashes, positions, positions + 1)
    yield symbols
    for round_idx in range(num_rounds):
        symbols = _compress_pairs(_compress_runs(symbols), round_idx)
        yield symbols


def find_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor signature and occurrence id for the window at each start position."""
    signatures = np.empty(len(starts), np.uint64)
    occurrence_ids = np.empty(len(starts), np.int64)
    pending = np.arange(len(starts))
    levels = [*parse(word_hashes, rounds_for_window(window))] if len(starts) else []
    while len(pending):
        symbols = levels.pop()
        low = np.searchsorted(symbols.first, starts[pending])
        high = np.searchsorted(symbols.stop, starts[pending] + window, side="right")
        has_anchor = low < high
        anchor_idx = _range_argmin(symbols.signature, low[has_anchor], high[has_anchor])
        signatures[pending[has_anchor]] = symbols.signature[anchor_idx]
        occurrence_ids[pending[has_anchor]] = len(levels) << 32 | anchor_idx
        pending = pending[~has_anchor]
    return signatures, occurrence_ids


def _compress_runs(symbols: Symbols) -> Symbols:
    """Merge runs of equal symbols. A run's boundaries depend on the symbols on both sides."""
    run_starts = np.flatnonzero(np.append(True, symbols.name[1:] != symbols.name[:-1]))
    run_stops = np.append(run_starts[1:], len(symbols.name))
    names = symbols.name[run_starts]
    run_lengths = (run_stops - run_starts).astype(np.uint64)
    run_idx = np.flatnonzero(run_lengths > 1)
    names[run_idx] = hash_pairs(names[run_idx], run_lengths[run_idx])
    return _build_symbols_with_context(names, symbols, run_starts - 1, run_stops)


def _compress_pairs(symbols: Symbols, round_idx: int) -> Symbols:
    """Merge left-right pairs. Left symbols depend on the next symbol, right ones on the previous."""
    is_left = hash_pairs(symbols.name, round_idx) >> 63 == 1
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    starts = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
    names = symbols.name[starts]
    pair_idx = np.flatnonzero(is_pair_start[starts])
    names[pair_idx] = hash_pairs(names[pair_idx], symbols.name[starts[pair_idx] + 1])
    last = starts + is_left[starts]
    return _build_symbols_with_context(names, symbols, last - 1, last)


def _build_symbols_with_context(
    names: np.ndarray, prev_level: Symbols, first: np.ndarray, last: np.ndarray
) -> Symbols:
    """Build symbols whose contexts span ``first`` through ``last`` in the previous level."""
    signatures = np.append(prev_level.signature, np.uint64(0))
    return Symbols(
        names,
        hash_pairs(hash_pairs(signatures[first], names), signatures[last]),
        np.append(prev_level.first, np.int32(-_OUTSIDE))[first],
        np.append(prev_level.stop, np.int32(_OUTSIDE))[last],
    )


def _range_argmin(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum in each range, comparing only the upper 32 bits."""
    range_minima = np.empty(len(low), np.uint64)
    pending, width = np.arange(len(low)), 1
    minima = values >> 32 << 32 | np.arange(len(values), dtype=np.uint64)
    while len(pending):
        is_covered = high[pending] - low[pending] <= 2 * width
        ready = pending[is_covered]
        pending = pending[~is_covered]
        range_minima[ready] = np.minimum(
            minima[low[ready]], minima[high[ready] - width]
        )
        minima = np.minimum(minima[:-width], minima[width:])
        width = 2 * width
    return range_minima.astype(np.uint32).astype(np.int64)
