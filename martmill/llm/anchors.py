"""Sliding-window hashes and anchors (minimizers) for texts encoded as bytes or word hashes.

A window's anchor is the minimum hash of its k-grams, so identical windows have the same anchor and
adjacent windows usually share one.
"""

import numpy as np

from martmill.llm.arrays import run_start_mask

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_windows(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `window_size` symbols."""
    return (
        _sliding_reduce(symbols.astype(np.uint64), window_size, _combine_hashes)
        * _HASH_MULTIPLIER
    )


def find_anchor_runs(
    symbols: np.ndarray, offsets: np.ndarray, window_size: int, kgrams_per_window: int
) -> tuple[np.ndarray, ...]:
    """Group each text's consecutive windows into runs that share an anchor.

    Every text must have at least `window_size` symbols. An anchor starts within the first
    `kgrams_per_window` symbols of its window, and a run has fewer than twice that many windows.

    Returns each run's text index, first window offset, window count, anchor hash and number of
    anchor occurrences.
    """
    hashes = hash_windows(symbols, window_size - kgrams_per_window + 1)
    index_bits = np.uint64(len(hashes).bit_length())
    packed_hashes = hashes >> index_bits << index_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = _sliding_reduce(packed_hashes, kgrams_per_window, np.minimum)

    text_ends = offsets[1:] - (window_size - 1)
    is_new_minimizer = run_start_mask(minimizers)
    is_new_minimizer[offsets[:-1]] = True
    starts = np.flatnonzero(is_new_minimizer)
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    within_text = starts < text_ends[text_ids]
    starts = starts[within_text]
    text_ids = text_ids[within_text]
    anchors = hashes[minimizers[starts] % (np.uint64(1) << index_bits)].view(np.int64)

    # Periodic text has the same anchor throughout. Splitting it into short, phase-aligned runs
    # produces identical segments, which can then be merged.
    is_new_anchor = run_start_mask(anchors) | run_start_mask(text_ids)
    relative_starts = starts - np.maximum.accumulate(starts * is_new_anchor)
    run_indices = np.flatnonzero(
        is_new_anchor | run_start_mask(relative_starts // kgrams_per_window)
    )
    occurrences = np.diff(run_indices, append=len(starts))
    starts = starts[run_indices]
    text_ids = text_ids[run_indices]
    ends = np.minimum(np.append(starts[1:], len(minimizers)), text_ends[text_ids])
    return (
        text_ids,
        starts - offsets[text_ids],
        ends - starts,
        anchors[run_indices],
        occurrences,
    )


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of `width` values in O(log width) overlapping steps."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed
