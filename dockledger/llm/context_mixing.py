"""Executor-side components of a bitwise context-mixing model (Mahoney, 2005).

A text is encoded as its lowercased words, each followed by a space, and then a line feed. The first byte of
a word, and that line feed, are predicted from the last two bytes of the previous word; every other byte from
the bytes of its own word. A text therefore splits into short *units* whose code length is independent of their
position, so each distinct unit is modelled once, weighted by its occurrence count.

Each bit is predicted from several hashed contexts. A mixer, whose weights are selected by a gate, combines their
predictions in the logistic domain, and a second, smaller mixer refines the result.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dockledger.llm.arrays import (
    ODD_MULTIPLIER,
    ascii_lower,
    binary_array,
    dictionary_encode,
    differs_from_previous,
    flatten_to_bytes,
    sizes_to_offsets,
    get_parent_indices,
    concat_ranges,
    mix_bits,
    split_words,
)

# A unit's first byte is its type tag: a transition between words, a word, a segment of a word too long
# for one unit, or the digest used to count such a word.
STEP = b"s"
WORD = b"w"
STRETCH = b"x"
DIGEST = b"y"

# Context lengths, in bytes, of the predictors that share a hash table. One more predictor uses the full unit prefix.
ORDERS = (0, 1, 2, 3, 4)

_UNIT_BYTES = 32
_SMOOTHING = np.float32(0.05)
_CONFIDENCE_LEVELS = 12
_REFINER_EDGES = np.array([-6, -2, 0, 2, 6], np.float32)
_NEWTON_STEPS = 10
_LONGEST_STEP = 0.5
_SETTLED_STEP = 0.05

# Number of leading bytes, by unit type, that serve only as context and are not predicted.
_GIVEN_BYTES = np.zeros(256, np.int64)
_GIVEN_BYTES[[ord(STEP), ord(WORD), ord(STRETCH), ord(DIGEST)]] = 3, 2, 2, _UNIT_BYTES


def split_into_units(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into units. Return the units, and the unit index and text index of each occurrence."""
    words, counts = split_words(ascii_lower(texts))
    words, codes = dictionary_encode(words)
    data, offsets = flatten_to_bytes(words)
    ends = offsets[1:]
    sizes = np.diff(offsets)
    text_offsets = sizes_to_offsets(counts)

    second_last_bytes = np.where(sizes > 1, data[ends - 2], ord(" "))
    suffixes = second_last_bytes.astype("<u4") << 8 | data[ends - 1].astype("<u4") << 16
    prev_suffixes = np.insert(
        suffixes[codes], text_offsets[:-1], int.from_bytes(b"\0\n\n", "little")
    )
    next_bytes = np.insert(
        data[offsets[:-1]].astype("<u4")[codes], text_offsets[1:], ord("\n")
    )
    transitions, transition_codes = dictionary_encode(
        pa.array(ord(STEP) | prev_suffixes | next_bytes << 24)
    )

    tag, space, separator = (
        pa.scalar(part, pa.large_binary()) for part in (WORD, b" ", b"")
    )
    word_units = pc.binary_join_element_wise(tag, words, space, separator)
    text_idx = get_parent_indices(counts)
    if (too_long := sizes > _UNIT_BYTES).any():
        word_units, codes, text_idx = _split_long_words(
            word_units, too_long, codes, text_idx
        )
    units = pa.concat_arrays(
        [
            binary_array(transitions.to_numpy(), 4 * np.arange(len(transitions) + 1)),
            word_units,
        ]
    )
    return (
        units,
        np.concatenate([transition_codes, codes + len(transitions)]),
        np.concatenate([get_parent_indices(counts + 1), text_idx]),
    )


def _split_long_words(
    word_units: pa.Array, too_long: np.ndarray, codes: np.ndarray, text_idx: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    parts = []
    starts = np.cumsum(~too_long) - 1
    sizes = np.ones(len(word_units), np.int64)
    short_units = word_units.filter(~too_long)
    for code in np.flatnonzero(too_long):
        word = word_units[code].as_py()[1:]
        segments = [
            STRETCH + word[pos : pos + _UNIT_BYTES + 1]
            for pos in range(0, len(word) - 1, _UNIT_BYTES)
        ]
        starts[code], sizes[code] = len(short_units) + len(parts), 1 + len(segments)
        parts += [DIGEST + xxhash.xxh3_128_digest(word), *segments]
    units = pa.concat_arrays([short_units, pa.array(parts, pa.large_binary())])
    return (
        units,
        concat_ranges(starts[codes], sizes[codes]),
        np.repeat(text_idx, sizes[codes]),
    )


class BitTrie:
    """A binary trie over a sorted chunk of units. Each node is one bit decision, shared by units with that prefix.

    `seen[bit, node]` is the training count of that bit at that node in this chunk. `seen_anywhere` is the count
    across all chunks, once the caller has filled it in for the `border` nodes. Only those nodes, on the path of
    the first or last unit, can also occur in other chunks.
    """

    def __init__(self, units: pa.Array, counts: np.ndarray):
        data, offsets = flatten_to_bytes(units)
        sizes, tags = np.diff(offsets), data[offsets[:-1]]
        prefix, history = np.zeros(len(units), np.uint64), np.zeros(
            len(units), np.uint64
        )
        columns = []
        for pos in range(sizes.max()):
            active = np.flatnonzero(sizes > pos)
            predicted = active[_GIVEN_BYTES[tags[active]] <= pos]
            columns.append(
                (
                    predicted,
                    prefix[predicted],
                    history[predicted],
                    data[offsets[predicted] + pos],
                )
            )
            prefix[active] = mix_bits(
                prefix[active] + data[offsets[active] + pos] + np.uint64(1)
            )
            history[active] = history[active] << np.uint64(8) | (
                data[offsets[active] + pos] if pos else np.uint64(32)
            )
        self._unit, prefix, history, byte = map(np.concatenate, zip(*columns))
        self._units = len(units)

        # An event is a (prefix, next byte) pair. Equal events are adjacent, as are those that share leading bits.
        new_event = differs_from_previous(prefix) | differs_from_previous(byte)
        self._event = np.cumsum(new_event) - 1
        prefix, history, byte, unit = (
            values[new_event] for values in (prefix, history, byte, self._unit)
        )
        shifts = np.arange(8, 0, -1, dtype=np.uint16)[:, None]
        partial = ((byte.astype(np.uint16) | 256) >> shifts).ravel()
        self._bit = (byte >> (shifts - 1) & 1).ravel()
        new_node = np.tile(differs_from_previous(prefix), 8) | differs_from_previous(
            partial
        )
        self._node = np.cumsum(new_node) - 1

        self.bit_place, event = np.nonzero(new_node.reshape(8, len(byte)))
        self._partial = partial[new_node].astype(np.uint64)
        self._prefix = prefix[event]
        self._recent = history[event]
        self.is_step = (tags[unit] == ord(STEP))[event]
        weights = np.tile(np.bincount(self._event, counts[self._unit]), 8)
        self.seen = (
            np.bincount(2 * self._node + self._bit, weights, 2 * len(event))
            .reshape(-1, 2)
            .T
        )
        self.seen_anywhere = self.seen.copy(order="K")

    def border(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes on the chunk boundary, each with a key that is stable across chunks."""
        events = self._event[(self._unit == 0) | (self._unit == self._units - 1)]
        nodes = np.unique(self._node.reshape(8, len(self._node) // 8)[:, events])
        return nodes, (self._prefix[nodes] + mix_bits(self._partial[nodes])).view(
            np.int64
        )

    def slots(self, table_bits: int) -> np.ndarray:
        """Return the slot in the shared hash table that holds the context counts for each order and node."""
        node_state = self._partial << np.uint64(1) | self.is_step
        slots = np.empty((len(ORDERS), len(node_state)), np.uint64)
        for row, order in zip(slots, ORDERS):
            context = self._recent & np.uint64((1 << 8 * order) - 1) | np.uint64(
                1 << 8 * order
            )
            row[:] = (context << np.uint64(10) | node_state) * np.uint64(
                ODD_MULTIPLIER
            ) >> np.uint64(64 - table_bits)
        return slots.view(np.int64)

    def unit_bits(self, logits: np.ndarray) -> np.ndarray:
        """Return each unit's code length in bits, given the log-odds of a 1 bit at each node."""
        error_logits = np.where(self._bit, -logits[self._node], logits[self._node])
        nats = (
            (np.maximum(error_logits, 0) + np.log1p(np.exp(-np.abs(error_logits))))
            .reshape(8, len(error_logits) // 8)
            .sum(axis=0)
        )
        return np.bincount(self._unit, nats[self._event], self._units) / np.log(2)


class GatedMixer:
    """Logistic regression with one weight vector per gate, trained online with Newton's method.

    A precision matrix tracks the confidence in the weights. It sets the step size regardless of how many
    occurrences an example represents, and allows mixers trained in parallel to be merged.
    """

    def __init__(self, n_gates: int, initial_weights: list[float]):
        self.weights = np.tile(initial_weights, (n_gates, 1)).astype(np.float64)
        self.precision = np.tile(10 * np.eye(len(initial_weights)), (n_gates, 1, 1))

    def mix(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        return sum(
            values * weights[gates]
            for values, weights in zip(inputs, self.weights.T.astype(np.float32))
        )

    def learn(
        self,
        inputs: np.ndarray,
        gates: np.ndarray,
        bits: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        order = np.argsort(gates.astype(np.uint8), kind="stable")
        inputs = inputs.take(order, axis=1).astype(np.float64)
        bits = bits[order]
        counts = counts[order]
        for gate, (start, end) in enumerate(
            pairwise(sizes_to_offsets(np.bincount(gates)))
        ):
            if start < end:
                self._update(
                    gate, inputs[:, start:end], bits[start:end], counts[start:end]
                )

    def _update(
        self, gate: int, inputs: np.ndarray, bits: np.ndarray, counts: np.ndarray
    ) -> None:
        weights = prior_weights = self.weights[gate].copy()
        for _ in range(_NEWTON_STEPS):
            probs = 1 / (1 + np.exp(-np.clip(weights @ inputs, -30, 30)))
            precision = (
                self.precision[gate]
                + (inputs * (counts * probs * (1 - probs))) @ inputs.T
            )
            gradient = inputs @ (counts * (bits - probs)) - self.precision[gate] @ (
                weights - prior_weights
            )
            step = np.linalg.solve(precision, gradient)
            step_norm = np.linalg.norm(step)
            weights = weights + step * (_LONGEST_STEP / max(step_norm, _LONGEST_STEP))
            if step_norm < _SETTLED_STEP:
                break
        self.weights[gate], self.precision[gate] = weights, precision

    def evidence(self) -> np.ndarray:
        """Return the learned state as natural parameters, which can be summed across mixers and passed to `adopt`."""
        return np.concatenate(
            [self.precision, self.precision @ self.weights[:, :, None]], axis=2
        ).ravel()

    def adopt(self, evidence: np.ndarray) -> None:
        natural_params = evidence.reshape(*self.weights.shape, -1)
        self.precision = natural_params[:, :, :-1]
        self.weights = np.linalg.solve(self.precision, natural_params[:, :, -1:])[
            :, :, 0
        ]


class Network:
    """A mixer gated by the full-prefix context's counts, followed by a refiner gated by the mixer's prediction."""

    def __init__(self) -> None:
        self.mixer = GatedMixer(4 * _CONFIDENCE_LEVELS, [0.1] * len(ORDERS) + [0.5])
        self.refiner = GatedMixer(8 * (len(_REFINER_EDGES) + 1), [1.0, 0.0])

    def predict(self, trie: BitTrie, table: np.ndarray) -> np.ndarray:
        """Return the log-odds of a 1 bit at each node."""
        mixer_inputs = _build_mixer_inputs(
            *_get_context_counts(trie, table), trie.is_step
        )
        return self.refiner.mix(
            *_build_refiner_inputs(self.mixer.mix(*mixer_inputs), trie.bit_place)
        )

    def learn(self, trie: BitTrie, table: np.ndarray) -> None:
        """Update the mixer and refiner on every training bit of a chunk.

        Each bit is predicted from leave-one-out counts; otherwise the mixer would overfit to contexts seen once.
        """
        bits, nodes = np.nonzero(trie.seen)
        bit_counts = trie.seen[bits, nodes]
        labels = bits.astype(np.float32)
        n_zeros, n_ones = (
            counts.take(nodes, axis=1) for counts in _get_context_counts(trie, table)
        )
        mixer_inputs = _build_mixer_inputs(
            n_zeros - (1 - labels), n_ones - labels, trie.is_step[nodes]
        )
        self.mixer.learn(*mixer_inputs, labels, bit_counts)
        self.refiner.learn(
            *_build_refiner_inputs(
                self.mixer.mix(*mixer_inputs), trie.bit_place[nodes]
            ),
            labels,
            bit_counts,
        )

    def evidence(self) -> np.ndarray:
        return np.concatenate([self.mixer.evidence(), self.refiner.evidence()])

    def adopt(self, evidence: np.ndarray) -> None:
        for layer, layer_evidence in zip(
            (self.mixer, self.refiner), np.split(evidence, [self.mixer.evidence().size])
        ):
            layer.adopt(layer_evidence)


def _get_context_counts(
    trie: BitTrie, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each predictor's counts of 0 bits and 1 bits in the context of each node."""
    counts = np.empty((len(ORDERS) + 1, len(trie.is_step), 2), np.float32)
    table.take(
        trie.slots(len(table).bit_length() - 1), axis=0, out=counts[:-1], mode="clip"
    )
    counts[-1] = trie.seen_anywhere.T
    return counts[:, :, 0], counts[:, :, 1]


def _build_mixer_inputs(
    n_zeros: np.ndarray, n_ones: np.ndarray, is_step: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    confidence = np.minimum(
        np.frexp(n_zeros[-1] + n_ones[-1])[1], _CONFIDENCE_LEVELS - 1
    )
    is_deterministic = (n_zeros[-1] == 0) | (n_ones[-1] == 0)
    return (
        np.log((n_ones + _SMOOTHING) / (n_zeros + _SMOOTHING)),
        4 * confidence + 2 * is_deterministic + is_step,
    )


def _build_refiner_inputs(
    logits: np.ndarray, bit_pos: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.stack([logits, np.ones_like(logits)]),
        8 * (logits > _REFINER_EDGES[:, None]).sum(axis=0) + bit_pos,
    )
