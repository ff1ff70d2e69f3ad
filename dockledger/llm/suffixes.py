"""Suffix arrays and Burrows-Wheeler transforms (BWTs) for string collections that fit in a single task.

A collection is a concatenation of strings, each terminated by a unique sentinel. Sentinels sort before all
other symbols and never compare equal, so no match crosses a string boundary.
"""

from collections.abc import Callable, Sequence

import numpy as np

from dockledger.llm.arrays import differs_from_previous, sizes_to_offsets

# Represents every sentinel in a BWT. Byte values are shifted up by one to reserve it.
SENTINEL = 0


def append_sentinels(symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a collection from concatenated strings of the given sizes, terminating string i with sentinel i."""
    return np.insert(
        symbols.astype(np.int64) + len(sizes),
        sizes_to_offsets(sizes)[1:],
        np.arange(len(sizes)),
    )


def suffix_array(collection: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted by their first `depth` symbols, and LCP bounds as in `_sort_by_prefix_doubling`."""
    last = len(collection) - 1
    return _sort_by_prefix_doubling(
        collection,
        lambda positions, steps: np.minimum(positions + steps, last),
        depth,
        np.argsort,
    )


def burrows_wheeler(
    data: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT of the byte strings and the suffix array (each row's start position in the collection)."""
    collection = append_sentinels(data, sizes)
    order, _ = suffix_array(collection, len(collection))
    return (
        np.maximum(collection[order - 1] - len(sizes) + 1, SENTINEL).astype(np.uint16),
        order,
    )


def merge_transforms(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interleaved row order of several BWTs, and LCP bounds as in `_sort_by_prefix_doubling`.

    Rows are numbered consecutively across the inputs. In the returned order they form the BWT of all the
    strings combined, with suffixes compared on their first `depth` symbols only.

    Uses the interleave refinement of Holt and McMillan (2014), which needs only the BWTs. Each BWT's rows are
    already sorted, so a pass merges sorted runs instead of re-sorting. Resolved blocks are skipped
    (Egidi and Manzini, 2017), and each pass multiplies the depth instead of extending it by one symbol.
    """
    offsets = sizes_to_offsets([len(transform) for transform in transforms])
    next_rows = np.concatenate(
        [
            np.argsort(bwt, kind="stable") + offset
            for bwt, offset in zip(transforms, offsets)
        ]
    )
    first_symbols = np.concatenate(transforms)[next_rows].astype(np.int64)
    sentinel_rows = np.flatnonzero(first_symbols == SENTINEL)
    next_rows[sentinel_rows] = sentinel_rows
    first_symbols += len(sentinel_rows)
    first_symbols[sentinel_rows] = np.arange(len(sentinel_rows))

    jump_table = [next_rows]

    def advance(rows: np.ndarray, steps: int) -> np.ndarray:
        for power in range(steps.bit_length()):
            if power == len(jump_table):
                jump_table.append(jump_table[-1][jump_table[-1]])
            if steps >> power & 1:
                rows = jump_table[power][rows]
        return rows

    return _sort_by_prefix_doubling(first_symbols, advance, depth, _merge_sorted_runs)


def find_repeated_intervals(
    lcp: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranks of suffixes sharing a `depth`-symbol prefix with another, and a group id for each prefix."""
    matches_previous = lcp >= depth
    ranks = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
    return ranks, np.cumsum(~matches_previous[ranks]) - 1


def _merge_sorted_runs(keys: np.ndarray) -> np.ndarray:
    """Argsort by merging ascending runs, as NumPy's stable sort is a natural merge sort for 64-bit keys."""
    return np.argsort(keys, kind="stable")


def _sort_by_prefix_doubling(
    first_symbols: np.ndarray,
    advance: Callable[[np.ndarray, int], np.ndarray],
    depth: int,
    argsort: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by repeatedly splitting equal-prefix blocks on the block ids of suffixes at later offsets.

    Also returns, for each rank, a lower bound on the longest common prefix (LCP) with the previous suffix: the depth
    of the last pass that left both in the same block. It equals `depth` if and only if they share that many symbols.
    """
    order = np.arange(len(first_symbols))
    active_ranks = np.arange(len(first_symbols))
    block_ids = first_symbols.astype(np.uint64)
    lcp = np.zeros(len(order), np.int64)
    sorted_depth = 1
    while len(active_ranks):
        suffixes = probes = order[active_ranks]
        keys = block_ids[suffixes]
        key_depth = sorted_depth
        id_bits = max(int(block_ids.max()).bit_length(), 1)
        while key_depth < min(depth, sorted_depth * (64 // id_bits)):
            steps = min(sorted_depth, depth - key_depth)
            probes = advance(probes, steps)
            key_depth = key_depth + steps
            keys = keys << np.uint64(id_bits) | block_ids[probes]

        permutation = argsort(keys)
        suffixes = suffixes[permutation]
        is_block_start = differs_from_previous(keys[permutation])
        order[active_ranks] = suffixes
        lcp[active_ranks[~is_block_start]] = sorted_depth = key_depth
        if sorted_depth >= depth:
            break
        block_ids[suffixes] = np.maximum.accumulate(active_ranks * is_block_start)
        active_ranks = active_ranks[~(is_block_start & np.roll(is_block_start, -1))]
    return order, lcp
