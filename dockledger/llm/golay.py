"""Blocking keys for fuzzy matching of 64-bit fingerprints, based on the (23, 12) Golay code.

The Golay code is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one codeword.
Decoding a word and its 23 neighbours yields one or six codewords, and two words within distance 2 always share
a codeword because they share a neighbour. Each fingerprint is split into three segments, and the pigeonhole
principle determines which segments of two similar fingerprints must be equal or within distance 2.
"""

from itertools import combinations

import numpy as np

from dockledger.llm.arrays import differs_from_previous

WORD_BITS = 23
INDEX_BITS = 12
MAX_HAMMING_DISTANCE = 8

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_CHECK_BITS = WORD_BITS - INDEX_BITS
_MAX_NEARBY_CODEWORDS = 6

# (bit offset, bit width) of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (_GENERATOR << (bit - _CHECK_BITS))
    return words


def _build_flip_masks(max_flips: int) -> np.ndarray:
    bit_combinations = (
        bits
        for num_flips in range(max_flips + 1)
        for bits in combinations(range(WORD_BITS), num_flips)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_combinations])


_NEIGHBOUR_MASKS = _build_flip_masks(1)
_ERROR_BY_SYNDROME = _build_flip_masks(3)[
    np.argsort(_compute_syndromes(_build_flip_masks(3)))
]


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the indices of the six codewords within distance 4 of each word. A single match is repeated six times."""
    syndromes = _compute_syndromes(words)[:, None] ^ _compute_syndromes(
        _NEIGHBOUR_MASKS
    )
    indices = (
        words[:, None] ^ _NEIGHBOUR_MASKS ^ _ERROR_BY_SYNDROME[syndromes]
    ) >> _CHECK_BITS
    # When there are six codewords, exactly four of the 24 words decode to each.
    return np.sort(indices, axis=1)[
        :, :: len(_NEIGHBOUR_MASKS) // _MAX_NEARBY_CODEWORDS
    ]


def generate_blocking_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened blocking keys and the number of keys per fingerprint.

    Any two fingerprints within Hamming distance `max_distance` share a key. Each key combines a codeword near
    one segment with as much of the next segment as the distance allows.
    """
    segments = [
        fingerprints >> offset & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    nearby_codewords = [find_nearby_codewords(segment) for segment in segments]
    if max_distance <= 2:
        # At least one segment matches exactly, and none differs by more than two bits.
        prefixes = [segment[:, None] for segment in segments]
    elif max_distance <= 5:
        # At least two segments differ by no more than two bits each.
        prefixes = nearby_codewords
    else:
        # At least one segment differs by no more than two bits.
        prefixes = [np.zeros((len(fingerprints), 1), np.int64)] * len(segments)

    keys = []
    for segment_index, (codewords, prefix) in enumerate(
        zip(nearby_codewords, prefixes[1:] + prefixes[:1])
    ):
        composite_keys = prefix[:, :, None] << INDEX_BITS | codewords[:, None, :]
        keys.append(
            composite_keys.reshape(len(fingerprints), -1) * len(segments)
            + segment_index
        )
    keys = np.sort(np.hstack(keys), axis=1)
    is_distinct = differs_from_previous(keys.ravel()).reshape(keys.shape)
    is_distinct[:, 0] = True
    return keys[is_distinct], is_distinct.sum(axis=1)
