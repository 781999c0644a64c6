"""Find all pairs of 64-bit fingerprints within a Hamming distance, using a popcount range join.

Each fingerprint is embedded as a 32-dimensional point whose coordinates are the popcounts of its
2-bit segments. Flipping a bit changes one coordinate by at most one, so the Manhattan distance
between two points is a lower bound on the Hamming distance between their fingerprints. Longer
segments give the same bound, but their popcounts cluster around the mean and skew most of a corpus
into a few cells.

Points within distance `d` differ on at most `d` axes. The axes are assigned round-robin to `d + 3`
bundles. Each combination of three bundles defines a grid with unit cells along those bundles' axes
and no splits along the rest. Nearby points share a cell in at least one grid, so the data is
partitioned by cell. Each task then splits its cells one axis at a time, prunes sub-cell pairs that
are out of range, and verifies the remaining candidates against the actual fingerprints.
"""

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from martmill.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    slices_by_size,
    align_batches_by_key,
)
from martmill.llm.frames import materialize_to_scratch
from martmill.operators.joins import Lookup, look_up
from martmill.operators.sizing import estimate_task_count

_NUM_AXES = 32
_GRID_BUNDLES = 3
_SEGMENT_LSB_MASK = 0x5555555555555555
# Sub-cell pairs with at most this many point pairs are compared directly instead of split further.
_BRUTE_FORCE_MAX_PAIRS = 64
# Batch sizes that limit how many sub-cell pairs and point pairs a task processes at once.
_CELL_PAIR_BATCH_SIZE = 1 << 14
_POINT_PAIR_BATCH_SIZE = 1 << 18


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int = 50_000
) -> DataFrame:
    """Return `source, target` edges spanning each connected component of near-duplicates.

    Two fingerprints are adjacent if they differ in at most `max_distance` bits. The `fingerprint`
    column must be unique. Each cell emits at most one edge per row, however many matching pairs it
    contains. Cells with more than `max_cell_rows` rows are split into tiles that are compared
    pairwise, so task size is independent of cell size and no match is missed.
    """
    if not 0 <= max_distance <= _NUM_AXES - _GRID_BUNDLES:
        raise ValueError(f"max_distance is out of range: {max_distance}")
    cell_keys = [
        xxhash64(lit(mask), col("point").bitwiseAND(mask))
        for mask in _generate_grid_masks(max_distance)
    ]
    cells = fingerprints.select(
        "fingerprint", _embed_segment_popcounts(col("fingerprint")).alias("point")
    ).withColumn("cell", explode(array(*cell_keys)))
    num_partitions = estimate_task_count(fingerprints)
    tile_counts = cells.groupBy("cell").agg(
        ceil(count("*") / max_cell_rows).alias("tiles")
    )
    skewed_cells = materialize_to_scratch(
        tile_counts.filter("tiles > 1").coalesce(num_partitions)
    )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_by_key(batches, "cell"):
            cell_ids, points, hashes = (
                batch[name].to_numpy() for name in batch.schema.names
            )
            roots = np.arange(len(batch))
            for left, right in _find_pairs_within_radius(
                cell_ids, points, max_distance
            ):
                is_match = (
                    _hamming_distance(hashes[left], hashes[right]) <= max_distance
                )
                roots = _union_trees(roots, left[is_match], right[is_match])
            has_edge = hashes != hashes[roots]
            yield pa.record_batch(
                {"source": hashes[has_edge], "target": hashes[roots[has_edge]]}
            )

    num_tiles = coalesce("tiles", lit(1))
    tile = pmod(xxhash64("fingerprint"), num_tiles)
    other_tile = col("other")
    tile_pair_key = xxhash64(
        "cell", least(tile, other_tile), greatest(tile, other_tile)
    )
    return (
        look_up(cells, Lookup(skewed_cells, ["cell"]), how="left")
        .withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
        .select(tile_pair_key.alias("cell"), "point", "fingerprint")
        .repartition(num_partitions, "cell")
        # Break all ties so that a retried task emits the same edges as the original attempt.
        .sortWithinPartitions("cell", col("point") < 0, "point", "fingerprint")
        .mapInArrow(generate_edges, "source long, target long")
    )


def _embed_segment_popcounts(fingerprint: Column) -> Column:
    """Replace each 2-bit segment with its popcount in unary: 00, 01 or 11.

    With this encoding, the Manhattan distance between two points equals their Hamming distance.
    """
    low = fingerprint.bitwiseAND(_SEGMENT_LSB_MASK)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_SEGMENT_LSB_MASK)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def _generate_grid_masks(max_distance: int) -> Iterator[int]:
    """Yield a signed 64-bit mask for each grid, selecting the axes it partitions on."""
    num_bundles = max_distance + _GRID_BUNDLES
    for bundle_ids in combinations(range(num_bundles), _GRID_BUNDLES):
        mask = sum(
            0b11 << 2 * axis
            for axis in range(_NUM_AXES)
            if axis % num_bundles in bundle_ids
        )
        yield mask - (mask >> 63 << 64)


def _find_pairs_within_radius(
    cell_ids: np.ndarray, points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs that share a cell and lie within `radius`.

    Rows must be sorted by cell, then by point from the highest axis down, so that each sub-cell is
    a contiguous row range. A sub-cell pair is stored as its two ranges plus the distance
    accumulated along the axes split so far.
    """
    bounds = np.append(np.flatnonzero(run_start_mask(cell_ids)), len(cell_ids))
    starts, ends = bounds[:-1], bounds[1:]
    initial_pairs = np.stack([starts, ends, starts, ends, np.zeros_like(starts)])
    stack = [(_NUM_AXES, initial_pairs[:, ends - starts > 1])]
    prefix_counts_by_axis = {}
    while stack:
        remaining_axes, pairs = stack.pop()
        if pairs.shape[1] > _CELL_PAIR_BATCH_SIZE:
            stack += [
                (remaining_axes, half) for half in np.array_split(pairs, 2, axis=1)
            ]
            continue
        is_leaf = (
            (pairs[1] - pairs[0]) * (pairs[3] - pairs[2]) <= _BRUTE_FORCE_MAX_PAIRS
        ) | (remaining_axes == 0)
        for left, right in _expand_row_pairs(*pairs[:4, is_leaf]):
            within_radius = _hamming_distance(points[left], points[right]) <= radius
            yield left[within_radius], right[within_radius]
        if not is_leaf.all():
            axis = remaining_axes - 1
            if axis not in prefix_counts_by_axis:
                coords = np.bitwise_count(points >> 2 * axis & 0b11)
                prefix_counts_by_axis[axis] = [
                    lengths_to_offsets(coords < limit).astype(np.int32)
                    for limit in (1, 2)
                ]
            stack.append(
                (
                    axis,
                    _split_cell_pairs(
                        pairs[:, ~is_leaf], prefix_counts_by_axis[axis], radius
                    ),
                )
            )


def _split_cell_pairs(
    pairs: np.ndarray, prefix_counts: list[np.ndarray], radius: int
) -> np.ndarray:
    """Split both sub-cells of each pair along one axis and return the child pairs within `radius`.

    `prefix_counts` holds the cumulative counts of points whose coordinate on that axis is less
    than 1 and less than 2.
    """
    left, right = (
        [start, *(start + counts[end] - counts[start] for counts in prefix_counts), end]
        for start, end in (pairs[:2], pairs[2:4])
    )
    child_pairs = np.hstack(
        [
            [left[a], left[a + 1], right[b], right[b + 1], pairs[4] + abs(a - b)]
            for a, b in product(range(3), repeat=2)
        ]
    )
    non_empty = (child_pairs[0] < child_pairs[1]) & (child_pairs[2] < child_pairs[3])
    return child_pairs[
        :, non_empty & (child_pairs[0] <= child_pairs[2]) & (child_pairs[4] <= radius)
    ]


def _expand_row_pairs(
    left_start: np.ndarray,
    left_end: np.ndarray,
    right_start: np.ndarray,
    right_end: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for pair_slice in slices_by_size(left_end - left_start, _POINT_PAIR_BATCH_SIZE):
        left_sizes = left_end[pair_slice] - left_start[pair_slice]
        left = concat_ranges(left_start[pair_slice], left_sizes)
        pair_ids = lengths_to_segment_ids(left_sizes)
        first_right = np.maximum(right_start[pair_slice][pair_ids], left + 1)
        right_sizes = right_end[pair_slice][pair_ids] - first_right
        for row_slice in slices_by_size(right_sizes, _POINT_PAIR_BATCH_SIZE):
            yield np.repeat(left[row_slice], right_sizes[row_slice]), concat_ranges(
                first_right[row_slice], right_sizes[row_slice]
            )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each row pair, keeping all paths fully compressed."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
