import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from dockledger.llm.context_mixing import split_into_units
from dockledger.llm.word_pairs import (
    INTERPOLATION_ODDS,
    TokenizedSlice,
    answer,
    hash_units,
)
from tests.llm.corpora import ascii_lower, generate_text, split_words


def test_code_lengths_match_brute_force():
    # Every unit costs one bit. End of text is one unit, a regular word is two, and the long word is four.
    long_word = "z" * 40
    texts = [
        *(generate_text(n, 80) for n in range(8)),
        "",
        f"ka {long_word} lo",
        f"ka {long_word} lo {long_word}",
    ]
    rows = [
        {"id": n, "held_out": n < 2, "text": t, "copies": 1 + n % 2, "slice": 0}
        for n, t in enumerate(texts)
    ]
    units, _, _ = split_into_units(pa.array(texts))
    unit_costs = pa.table(
        {"key": hash_units(units).view(np.int64), "bits": np.ones(len(units))}
    )
    empty_common_units = pa.table(
        {"unit": units[:0], "count": np.zeros(0, np.int64), "bits": np.zeros(0)}
    )
    tokenized = TokenizedSlice(pa.Table.from_pylist(rows), empty_common_units)

    bigrams_by_doc = [
        list(pairwise([None, *split_words(ascii_lower(text)), None])) for text in texts
    ]
    bigram_counts = Counter(
        bigram
        for row in rows[2:]
        for bigram in bigrams_by_doc[row["id"]] * row["copies"]
    )
    context_counts = Counter(prev_word for prev_word, _ in bigram_counts.elements())

    def compute_bits(
        prev_word: str | None, word: str | None, leave_one_out: bool, base_odds: float
    ) -> float:
        odds = base_odds * math.cbrt(context_counts[prev_word] - leave_one_out)
        prob = (bigram_counts[prev_word, word] - leave_one_out) / max(
            context_counts[prev_word] - leave_one_out, 1
        )
        return -math.log2(
            (odds * prob + 0.5 ** {None: 1, long_word: 4}.get(word, 2)) / (1 + odds)
        )

    expected = [
        [
            sum(compute_bits(*bigram, n >= 2, base_odds) for bigram in bigrams)
            for base_odds in INTERPOLATION_ODDS
        ]
        for n, bigrams in enumerate(bigrams_by_doc)
    ]
    actual = tokenized.add_up(
        answer(tokenized.ask(3), unit_costs), context_counts[None]
    )
    assert np.array(actual["bits"].to_pylist()) == pytest.approx(np.array(expected))
