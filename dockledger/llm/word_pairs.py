"""The predictor that sees the whole word before, and the scoring of a slice of texts with it. Runs inside tasks.

A token is a word or the end of a text. Its chance is a mixture of how often it followed the token before and
of the chance of its spelling, which the bitwise model gives.

Pairs of tokens and rare units are known by 63-bit hashes, their keys; one more bit tells the two kinds apart.
A slice sends its sorted keys to buckets, each a range of keys, and is answered in the same order.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dockledger.llm.arrays import (
    flatten_to_bytes,
    list_array,
    sizes_to_offsets,
    get_parent_indices,
    mix_bits,
    hash_strings,
)
from dockledger.llm.context_mixing import DIGEST, STEP, WORD, split_into_units
from dockledger.llm.elias_fano import (
    PACKED_SCHEMA,
    pack,
    pack_counts,
    unpack,
    unpack_counts,
)

LOOKUP_REQUEST_SCHEMA = (
    f"slice bigint, bucket bigint, keys {PACKED_SCHEMA}, counts {PACKED_SCHEMA}"
)
LOOKUP_RESPONSE_SCHEMA = (
    f"slice bigint, bucket bigint, counts {PACKED_SCHEMA}, bits array<double>"
)
TOTALS_SCHEMA = "n_tokens bigint, n_known bigint, n_bytes bigint, log_count double, bits array<double>"

# The odds given to the pairs against the spelling are a trust times the cube root of the count of the token before.
# Texts are costed under each of these, so that the best can be chosen afterwards.
INTERPOLATION_ODDS = 4.0 ** np.arange(-7, 2)


def hash_units(units: pa.Array) -> np.ndarray:
    return hash_strings(units) & ~np.uint64(1)


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (keys >> np.uint64(33)).astype(np.int64) * buckets >> 31


def answer(questions: pa.Table, costs: pa.Table) -> pa.Table:
    """For each slice that asks a bucket, the corpus-wide counts of its keys and the bits of those that are units."""
    keys, sizes = unpack(questions["keys"])
    _, code = np.unique(keys, return_inverse=True)
    counts = np.bincount(code, unpack_counts(questions["counts"])).astype(np.int64)[
        code
    ]
    is_unit = keys & np.uint64(1) == 0
    bits = (
        costs["bits"]
        .take(pc.index_in(keys[is_unit].view(np.int64), costs["key"]))
        .combine_chunks()
    )
    lists = pack_counts(counts, sizes), list_array(
        bits, np.bincount(get_parent_indices(sizes)[is_unit], minlength=len(sizes))
    )
    return pa.table(
        [questions["slice"], questions["bucket"], *lists],
        ["slice", "bucket", "counts", "bits"],
    )


def interpolate_code_lengths(
    spelling_bits: np.ndarray, share: np.ndarray, odds: np.ndarray
) -> np.ndarray:
    """The code lengths of tokens that made up `share` of what followed the token before."""
    bits = spelling_bits.copy()
    seen = np.flatnonzero(share > 0)
    bits[seen] = -np.log2(odds[seen] * share[seen] + np.exp2(-bits[seen]))
    return bits + np.log2(1 + odds)


class TokenizedSlice:
    """Some (id, held_out, text, copies) rows as tokens. `common` has (unit, count, bits) of the commonest units."""

    def __init__(self, rows: pa.Table, common: pa.Table):
        self.rows = rows
        self.common = common
        self.learned = ~rows["held_out"].to_numpy()
        units, self.codes, self.text = split_into_units(rows["text"].combine_chunks())
        data, offsets = flatten_to_bytes(units)
        kinds = data[offsets[:-1]]
        self.unit_bytes = np.select(
            [kinds == ord(STEP), kinds == ord(DIGEST)], [1, 0], np.diff(offsets) - 2
        )
        self.entry = (
            pc.index_in(units, common["unit"].cast(units.type)).fill_null(-1).to_numpy()
        )
        self.rare = self.entry < 0

        # The steps come first, one for each token, and then the units of the words in order.
        tokens = np.count_nonzero((kinds == ord(STEP))[self.codes])
        is_word = np.isin(kinds, [ord(WORD), ord(DIGEST)])[self.codes]
        self.token_of = np.concatenate(
            [np.arange(tokens), np.cumsum(is_word[tokens:]) - 1 + self.text[tokens:]]
        )
        # An end is numbered after all units. It also stands before the first word of each text.
        self.tokens = np.full(tokens, len(units))
        self.tokens[self.token_of[is_word]] = self.codes[is_word]

        keys = hash_units(units)
        hashes = np.append(keys, np.uint64(1))[self.tokens]
        pairs = mix_bits(mix_bits(np.roll(hashes, 1)) + hashes) | np.uint64(1)
        self.keys, self.key_of = np.unique(
            np.concatenate([pairs, keys[self.rare]]), return_inverse=True
        )

    def ask(self, buckets: int) -> pa.Table:
        """The slice's keys by bucket, and how often each comes in its training texts."""
        times = (self.learned * self.rows["copies"].to_numpy())[self.text]
        of_units = np.bincount(self.codes, times, len(self.rare))[self.rare]
        counts = np.bincount(
            self.key_of, np.concatenate([times[: len(self.tokens)], of_units])
        ).astype(np.int64)
        bucket, sizes = np.unique(
            assign_buckets(self.keys, buckets), return_counts=True
        )
        lists = {"keys": pack(self.keys, sizes), "counts": pack_counts(counts, sizes)}
        return pa.table(
            {
                "slice": pa.repeat(self.rows["slice"][0], len(bucket)),
                "bucket": bucket,
                **lists,
            }
        )

    def add_up(self, answers: pa.Table, ends: int) -> pa.Table:
        """Per row its id, held_out, copies and `TOTALS`. There were `ends` training texts."""
        pair_counts, unit_counts, unit_bits = self._look_up(answers.sort_by("bucket"))
        counts = np.append(unit_counts, ends)[self.tokens]
        text = self.text[: len(self.tokens)]
        spelling_bits = np.bincount(self.token_of, unit_bits[self.codes])
        n_tokens = np.bincount(text)
        starts = sizes_to_offsets(n_tokens)[:-1]

        # A pair is left out of the counts that predict it, or a training text would vouch for its own word order.
        own = self.learned[text]
        before = np.roll(counts, 1) - own
        share = (pair_counts - own) / np.maximum(before, 1)
        confidence = np.cbrt(before)
        bits = [
            np.add.reduceat(
                interpolate_code_lengths(spelling_bits, share, trust * confidence),
                starts,
            )
            for trust in INTERPOLATION_ODDS
        ]
        totals = {
            "n_tokens": n_tokens,
            "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
            "n_bytes": np.bincount(self.text, self.unit_bytes[self.codes]).astype(
                np.int64
            ),
            "log_count": np.add.reduceat(np.log10(counts + 1), starts),
            "bits": list_array(
                np.column_stack(bits).ravel(),
                np.full(len(starts), len(INTERPOLATION_ODDS)),
            ),
        }
        return pa.table(
            {name: self.rows[name] for name in ("id", "held_out", "copies")} | totals
        )

    def _look_up(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The count of each token's pair, and the count and bits of each unit."""
        key_counts = unpack_counts(answers["counts"])
        key_bits = np.zeros(len(self.keys))
        key_bits[self.keys & np.uint64(1) == 0] = (
            answers["bits"].combine_chunks().flatten().to_numpy()
        )
        of_pairs, of_rare = np.split(self.key_of, [len(self.tokens)])
        counts = np.zeros(len(self.rare), np.int64)
        bits = np.zeros(len(self.rare))
        for values, answered, name in (
            (counts, key_counts, "count"),
            (bits, key_bits, "bits"),
        ):
            values[self.rare] = answered[of_rare]
            values[~self.rare] = self.common[name].to_numpy()[self.entry[~self.rare]]
        return key_counts[of_pairs], counts, bits
