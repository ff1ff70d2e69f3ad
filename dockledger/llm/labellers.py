"""Heuristic labelling functions for text quality, and hashed features for training a scorer to replace them.

The heuristics are modelled on the web text filters of Rae et al. (2021) but use no word lists, so they work for
any space-delimited language. They overlap intentionally, because their accuracy is estimated from their agreement.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from dockledger.llm.arrays import (
    dictionary_encode,
    differs_from_previous,
    flatten_to_bytes,
    get_parent_indices,
    mix_bits,
    split_words,
    hash_strings,
)

GOOD, ABSTAIN, BAD = 1, 0, -1

NUM_FEATURES = 1 << 16

_LOWER, _UPPER, _DIGIT, _STOP, _SHOUT, _PAUSE, _SYMBOL, _BEYOND_ASCII = (
    1 << bit for bit in range(8)
)
_LETTER = _LOWER | _UPPER | _BEYOND_ASCII

_BYTE_CLASS_LOOKUP = np.where(np.arange(256) < 128, _SYMBOL, _BEYOND_ASCII).astype(
    np.uint8
)
_BYTE_CLASS_LOOKUP[ord("a") : ord("z") + 1] = _LOWER
_BYTE_CLASS_LOOKUP[ord("A") : ord("Z") + 1] = _UPPER
_BYTE_CLASS_LOOKUP[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_CLASS_LOOKUP[list(b".?")] = _STOP
_BYTE_CLASS_LOOKUP[list(b"!")] = _SHOUT
_BYTE_CLASS_LOOKUP[list(b",;:'\"()-")] = _PAUSE


class WordFeatures:
    """Word-level features for a batch of texts. Every array except `count` has one entry per word, in order."""

    def __init__(self, texts: pa.Array):
        words, self.count = split_words(texts)
        vocabulary, word_ids = dictionary_encode(words)
        data, offsets = flatten_to_bytes(vocabulary)
        byte_classes = _BYTE_CLASS_LOOKUP[data]

        self.text = get_parent_indices(self.count)
        self.hash = hash_strings(vocabulary)[word_ids]
        self.length = np.add.reduceat(data >> 6 != 0b10, offsets[:-1], dtype=np.int64)[
            word_ids
        ]
        self.kinds = np.bitwise_or.reduceat(byte_classes, offsets[:-1])[word_ids]
        self.last_kind = byte_classes[offsets[1:] - 1][word_ids]

        text_word_keys = self.text * len(vocabulary) + word_ids
        self.echoes = ~differs_from_previous(text_word_keys)
        self.uses_so_far = _cumulative_counts(text_word_keys)
        trigram_hashes = mix_bits(
            mix_bits(text_word_keys.astype(np.uint64)) + np.roll(self.hash, 1)
        ) + np.roll(self.hash, 2)
        trigram_ends = np.flatnonzero(self.text[2:] == self.text[:-2]) + 2
        self.repeats_phrase = np.zeros(len(word_ids), bool)
        self.repeats_phrase[trigram_ends] = (
            _cumulative_counts(trigram_hashes[trigram_ends]) > 1
        )

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average per-word values over each text."""
        return np.bincount(self.text, values, len(self.count)) / np.maximum(
            self.count, 1
        )

    def top_word_share(self) -> np.ndarray:
        max_counts = np.zeros(len(self.count), np.int64)
        np.maximum.at(max_counts, self.text, self.uses_so_far)
        return max_counts / np.maximum(self.count, 1)

    def richness(self) -> np.ndarray:
        """Compute Herdan's C, log(distinct words) / log(words), which is largely independent of text length."""
        return np.log1p(self.mean(self.uses_so_far == 1) * self.count) / np.log1p(
            np.maximum(self.count, 1)
        )

    def features(self) -> np.ndarray:
        """Return three hashed features per word: the token itself, its word shape and its repetition type."""
        word_shape = (
            np.minimum(self.length // 4, 5) << 16
            | self.kinds.astype(np.int64) << 8
            | self.last_kind
        )
        repetition_type = -1 - (
            self.echoes + 2 * self.repeats_phrase + 4 * (self.uses_so_far > 1)
        )
        keys = np.stack(
            [self.hash, word_shape.view(np.uint64), repetition_type.view(np.uint64)]
        )
        return (mix_bits(keys) % np.uint64(NUM_FEATURES)).view(np.int64)


@dataclass(frozen=True)
class LabellingFunction:
    """Votes BAD or GOOD when `measure` is at or beyond the `bad` or `good` threshold, and abstains otherwise."""

    name: str
    measure: Callable[[WordFeatures], np.ndarray]
    good: float
    bad: float
    least_words: int = 12

    def vote(self, word_features: WordFeatures) -> np.ndarray:
        severity = (self.measure(word_features) - self.good) / (self.bad - self.good)
        return np.select(
            [word_features.count < self.least_words, severity >= 1, severity <= 0],
            [ABSTAIN, BAD, GOOD],
            ABSTAIN,
        )


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "symbols", lambda w: w.mean(w.kinds & _SYMBOL > 0), good=0.1, bad=0.25
    ),
    LabellingFunction(
        "plain_words",
        lambda w: w.mean(w.kinds & (_SYMBOL | _SHOUT | _DIGIT) == 0),
        good=0.85,
        bad=0.65,
    ),
    LabellingFunction(
        "letter_endings",
        lambda w: w.mean(w.last_kind & (_LETTER | _STOP | _PAUSE) > 0),
        good=0.9,
        bad=0.7,
    ),
    LabellingFunction(
        "letterless_words", lambda w: w.mean(w.kinds & _LETTER == 0), good=0.1, bad=0.2
    ),
    LabellingFunction(
        "capitals",
        lambda w: w.mean(w.kinds & (_UPPER | _LOWER) == _UPPER),
        good=0.15,
        bad=0.5,
    ),
    LabellingFunction(
        "exclamations", lambda w: w.mean(w.kinds & _SHOUT > 0), good=0.05, bad=0.3
    ),
    LabellingFunction(
        "word_length",
        lambda w: np.abs(w.mean(w.length) - 6.5),
        good=3,
        bad=4,
        least_words=20,
    ),
    LabellingFunction(
        "sentence_ends",
        lambda w: w.mean(w.last_kind == _STOP),
        good=0.02,
        bad=0.005,
        least_words=50,
    ),
    LabellingFunction("echoes", lambda w: w.mean(w.echoes), good=0.1, bad=0.4),
    LabellingFunction(
        "top_word", WordFeatures.top_word_share, good=0.15, bad=0.3, least_words=20
    ),
    LabellingFunction(
        "repeated_phrases", lambda w: w.mean(w.repeats_phrase), good=0.2, bad=0.6
    ),
    LabellingFunction("vocabulary", WordFeatures.richness, good=0.8, bad=0.7),
)


def votes(texts: pa.Array) -> np.ndarray:
    """Return the label matrix, with one row per text and one column per labelling function."""
    word_features = WordFeatures(texts)
    return np.stack(
        [labeller.vote(word_features) for labeller in LABELLING_FUNCTIONS], axis=1
    ).astype(np.int8)


def _cumulative_counts(values: np.ndarray) -> np.ndarray:
    """Return each value's running count: 1 for its first occurrence, 2 for its second, and so on."""
    order = np.argsort(values, kind="stable")
    positions = np.arange(len(values))
    counts = np.empty(len(values), np.int64)
    counts[order] = (
        positions
        + 1
        - np.maximum.accumulate(positions * differs_from_previous(values[order]))
    )
    return counts
