"""Helpers for ragged numpy and Arrow arrays, used by executor-side code."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit values, so that similar inputs give very different outputs."""
    product = values * np.uint64(ODD_MULTIPLIER)
    return product ^ (product >> np.uint64(29))


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def get_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices, each with a total weight below `limit` when its last element is excluded."""
    starts = np.flatnonzero(
        differs_from_previous(sizes_to_offsets(weights)[:-1] // limit)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    ]


def find_covered_spans(
    is_start: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows of `width` at the marked positions, and return (starts, ends)."""
    starts = np.flatnonzero(is_start)
    is_span_start = np.diff(starts, prepend=-width - 1) > width
    return starts[is_span_start], starts[np.roll(is_span_start, -1)] + width


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets."""
    _, offsets, data = (strings := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def ascii_lower(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and return a binary array. Arrow's own kernel corrupts a slice that has been cast."""
    data, offsets = flatten_to_bytes(texts)
    is_upper = data - np.uint8(ord("A")) < 26
    return binary_array(data + is_upper * np.uint8(ord("a") - ord("A")), offsets)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, and return the flattened words as bytes and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(
        texts.cast(pa.large_binary()).view(pa.large_string())
    )
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return (
        word_lists.flatten().view(pa.large_binary()),
        pc.list_value_length(word_lists).fill_null(0).to_numpy(),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across tasks."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct values and each input value's index into it."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)
