"""Find repeated substrings within one shard of text using its Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array follows Beller, Gog, Ohlebusch and Schnattinger, "Computing
the longest common prefix array based on the Burrows-Wheeler transform" (2013), capped at the
requested length. Each string has its own terminator, so common prefixes never span two strings.
"""

import numpy as np

from martmill.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

# Two ranks and a position are packed into one 64-bit sort key.
_RANK_BITS = 21
MAX_SYMBOLS = 1 << _RANK_BITS

TERMINATOR = -1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    `symbols` is an int16 array of bytes with a terminator after each string. Earlier terminators
    sort first.
    """
    if len(symbols) > MAX_SYMBOLS:
        raise ValueError(
            f"A shard holds at most {MAX_SYMBOLS} symbols, not {len(symbols)}"
        )
    order = np.argsort(symbols, kind="stable")
    rank = np.empty(len(symbols), np.int32)
    positions = np.arange(len(symbols), dtype=np.int32)
    suffixes = order.copy()
    is_group_start = run_start_mask(symbols[order]) | (symbols[order] == TERMINATOR)
    prefix_length = 1
    while len(positions):
        group_ranks = np.maximum.accumulate(positions * is_group_start)
        rank[suffixes] = group_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = group_ranks[tied].astype(np.int64)
        for key_part in (rank[prefix_length:][suffixes], suffixes):
            keys <<= _RANK_BITS
            keys |= key_part
        keys.sort()
        suffixes = keys & (MAX_SYMBOLS - 1)
        is_group_start = run_start_mask(keys >> _RANK_BITS)
        prefix_length *= 2
    order[rank] = np.arange(len(symbols))
    return order


class RunLengthBWT:
    """A run-length encoded Burrows-Wheeler transform."""

    def __init__(self, symbols: np.ndarray, order: np.ndarray):
        bwt = symbols[order - 1]
        is_run_start = run_start_mask(bwt)
        self.size = len(order)
        self._run_at = np.cumsum(is_run_start, dtype=np.int32) - 1
        self._bounds = np.append(np.flatnonzero(is_run_start), self.size)
        run_symbols = bwt[self._bounds[:-1]]
        run_lengths = np.diff(self._bounds)

        # The LF mapping shifts all rows of a run by the same offset.
        by_symbol = np.argsort(run_symbols, kind="stable")
        lf_offsets = lengths_to_offsets(run_lengths[by_symbol])
        self._step = np.empty(len(run_symbols), np.int64)
        self._step[by_symbol] = lf_offsets[:-1] - self._bounds[by_symbol]

        # Link each run to the previous and next run of the same symbol. Terminator runs link to
        # themselves, so they are never extended.
        is_first = run_start_mask(run_symbols[by_symbol])
        self._earlier, self._later = np.empty((2, len(run_symbols)), np.int32)
        self._earlier[by_symbol] = np.where(is_first, -1, np.roll(by_symbol, 1))
        self._later[by_symbol] = np.where(
            np.roll(is_first, -1), len(run_symbols), np.roll(by_symbol, -1)
        )
        terminator_runs = np.flatnonzero(run_symbols == TERMINATOR)
        self._earlier[terminator_runs] = self._later[terminator_runs] = terminator_runs

        starts = np.union1d(
            np.arange(run_lengths[terminator_runs].sum()), lf_offsets[:-1][is_first]
        )
        self.symbol_intervals = starts, np.append(starts[1:], self.size)

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one backward search step: map the disjoint row intervals of a set of strings to the
        intervals of all their one-symbol left extensions."""
        first = self._run_at[starts]
        last = self._run_at[ends - 1]
        runs = concat_ranges(first, last - first + 1)
        interval_ids = lengths_to_segment_ids(last - first + 1)
        start_idx = np.flatnonzero(self._earlier[runs] < first[interval_ids])
        end_idx = np.flatnonzero(self._later[runs] > last[interval_ids])
        start_runs = runs[start_idx]
        end_runs = runs[end_idx]
        starts = (
            np.maximum(self._bounds[start_runs], starts[interval_ids[start_idx]])
            + self._step[start_runs]
        )
        ends = (
            np.minimum(self._bounds[end_runs + 1], ends[interval_ids[end_idx]])
            + self._step[end_runs]
        )
        return np.sort(starts), np.sort(ends)


def build_lcp_array(bwt: RunLengthBWT, max_length: int) -> np.ndarray:
    """Return the length of each row's common prefix with the previous row, capped at `max_length`.

    Intervals are extended breadth first. If the first interval to end at a row belongs to a string
    of length `n + 1`, that row's LCP is exactly `n`.
    """
    lcp = np.full(bwt.size + 1, max_length, np.int32)
    lcp[0] = 0
    starts, ends = bwt.symbol_intervals
    for length in range(max_length):
        unvisited = np.flatnonzero(lcp[ends] == max_length)
        if not len(unvisited):
            break
        lcp[ends[unvisited]] = length
        starts, ends = bwt.extend(starts[unvisited], ends[unvisited])
    return lcp[:-1]


def find_repeated_windows(
    content: np.ndarray, offsets: np.ndarray, copy_counts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the runs of start positions whose `window_size`-byte window occurs more than once.

    String `i` is counted `copy_counts[i]` times. Returns each run's string index, and its start and
    end offsets within that string.
    """
    symbols = np.insert(content.astype(np.int16), offsets[1:], TERMINATOR)
    bounds = offsets + np.arange(len(offsets))
    order = build_suffix_array(symbols)
    matches_previous = (
        build_lcp_array(RunLengthBWT(symbols, order), window_size) == window_size
    )

    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[order[matches_previous | np.roll(matches_previous, -1)]] = True
    window_counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    is_repeated[concat_ranges(bounds[:-1], window_counts * (copy_counts > 1))] = True

    edges = np.flatnonzero(np.diff(is_repeated, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    string_ids = np.searchsorted(bounds, starts, "right") - 1
    return string_ids, starts - bounds[string_ids], ends - bounds[string_ids]
