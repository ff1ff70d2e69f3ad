"""Elias-Fano encoding of sorted integer lists, using about 2 + log2(mean gap) bits per value.

Values are stored relative to the first in their list. Low bits are written verbatim, followed by high bits in unary.
Encoding is vectorized across all lists in an array, so many short lists take no longer than a few long ones.
"""

import numpy as np
import pyarrow as pa

from dockledger.llm.arrays import (
    binary_array,
    flatten_to_bytes,
    sizes_to_offsets,
    concat_ranges,
    struct_array,
)

PACKED_SCHEMA = "struct<first: bigint, size: bigint, width: bigint, bits: binary>"


def pack(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode concatenated lists of unsigned 64-bit integers. Each list must be non-empty and non-decreasing."""
    values = values.astype("<u8")
    bounds = sizes_to_offsets(sizes)
    first_values = values[bounds[:-1]]
    values -= np.repeat(first_values, sizes)
    widths = np.clip(np.frexp(values[bounds[1:] - 1] / sizes)[1] - 1, 0, 63).astype(
        np.int64
    )
    unary_pos = (values >> np.repeat(widths.astype(np.uint64), sizes)).astype(
        np.int64
    ) + concat_ranges(sizes * widths, sizes)
    offsets = sizes_to_offsets(unary_pos[bounds[1:] - 1] // 8 + 1)

    value_mask, encoded_mask = _build_low_bit_masks(sizes, widths, offsets)
    value_bits = np.unpackbits(
        values.view(np.uint8).reshape(-1, 8),
        axis=1,
        count=value_mask.shape[1],
        bitorder="little",
    )
    bits = np.zeros(len(encoded_mask), np.uint8)
    bits[encoded_mask] = value_bits[value_mask]
    bits[unary_pos + np.repeat(8 * offsets[:-1], sizes)] = 1
    encoded = binary_array(np.packbits(bits), offsets).cast(pa.binary())
    return struct_array(
        first=first_values.view(np.int64), size=sizes, width=widths, bits=encoded
    )


def unpack(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` into the concatenated values and the list sizes."""
    *header, encoded = packed.combine_chunks().flatten()
    first_values, sizes, widths = (field.to_numpy() for field in header)
    data, offsets = flatten_to_bytes(encoded)
    bits, (value_mask, encoded_mask) = np.unpackbits(data), _build_low_bit_masks(
        sizes, widths, offsets
    )
    value_bits = np.zeros((len(value_mask), 64), np.uint8)
    value_bits[:, : value_mask.shape[1]][value_mask] = bits[encoded_mask]
    low = np.packbits(value_bits, bitorder="little").view("<u8")
    high = np.flatnonzero(bits.view(bool) & ~encoded_mask) - concat_ranges(
        8 * offsets[:-1] + sizes * widths, sizes
    )
    values = high.astype(np.uint64) << np.repeat(widths.astype(np.uint64), sizes) | low
    return values + np.repeat(first_values.view(np.uint64), sizes), sizes


def pack_counts(counts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode lists of counts as prefix sums, so the counts need not be sorted."""
    prefix_sums = sizes_to_offsets(counts)
    return pack(
        prefix_sums[1:] - np.repeat(prefix_sums[sizes_to_offsets(sizes)[:-1]], sizes),
        sizes,
    )


def unpack_counts(packed: pa.ChunkedArray) -> np.ndarray:
    """Decode the output of `pack_counts` into the original counts."""
    prefix_sums, sizes = unpack(packed)
    counts = np.diff(prefix_sums.view(np.int64), prepend=0)
    starts = sizes_to_offsets(sizes)[:-1]
    counts[starts] = prefix_sums[starts]
    return counts


def _build_low_bit_masks(
    sizes: np.ndarray, widths: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks that select the low bits within each value and within the encoded bitstream."""
    value_mask = np.repeat(
        np.arange(widths.max(initial=1)) < widths[:, None], sizes, axis=0
    )
    run_lengths = np.column_stack(
        [sizes * widths, 8 * np.diff(offsets) - sizes * widths]
    ).ravel()
    return value_mask, np.repeat(np.tile([True, False], len(sizes)), run_lengths)
