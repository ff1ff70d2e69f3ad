import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dockledger.llm import tokens
from dockledger.llm.bin_completion import (
    best_fit_decreasing,
    count_bins,
    complete_bins,
    compute_bin_lower_bound,
)
from dockledger.llm.packing import assemble_sequences, pack_pieces
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_tuples

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    " ",
    " ",
    "\x1c",
    "\x85",
    "a",
    "'s",
    "'",
    "1",
    "à",
    "😀",
    "<|endoftext|>",
]


@cache
def vocabulary(
    name: str = tokens.DEFAULT_VOCABULARY,
) -> tuple[Tokenizer, tokens.CachingEncoder]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), tokens.CachingEncoder(tokenizer_json)


def assert_same_token_ids(
    texts: list[str], name: str = tokens.DEFAULT_VOCABULARY
) -> None:
    tokenizer, encoder = vocabulary(name)
    ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def get_min_bin_count(lengths: list[int], capacity: int) -> int:
    states = {()}
    for length in lengths:
        next_states = (
            (*loads[:i], load + length, *loads[i + 1 :])
            for loads in states
            for i, load in enumerate((*loads, 0))
        )
        states = {
            tuple(sorted(loads)) for loads in next_states if max(loads) <= capacity
        }
    return min(map(len, states))


def assert_valid_packing(packing, histogram: Counter, capacity: int) -> None:
    packed_counts = Counter()
    for pattern, num_bins in packing:
        assert sum(pattern) <= capacity and num_bins > 0
        packed_counts.update(
            {length: count * num_bins for length, count in Counter(pattern).items()}
        )
    assert packed_counts == histogram


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert_same_token_ids(texts)


def test_encoding_with_cache_eviction_and_alternate_tokenizer(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 10)
    for seed in range(3):
        assert_same_token_ids([generate_text(seed, 500), ""])
    assert_same_token_ids([generate_text(1, 50), ""], "word_bpe_49k.json")


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=9))
def test_bin_completion_is_optimal_on_small_cases(lengths):
    histogram = Counter(lengths)
    packing = complete_bins(histogram, 30)
    assert_valid_packing(packing, histogram, 30)
    assert (
        compute_bin_lower_bound(histogram, 30)
        <= count_bins(packing)
        == get_min_bin_count(lengths, 30)
    )


@pytest.mark.parametrize("times", [1, 10**9])
def test_bin_completion_beats_best_fit_regardless_of_item_count(times):
    histogram = Counter({4: 2 * times, 3: 4 * times})
    assert (
        count_bins(complete_bins(histogram, 10))
        == 2 * times
        < count_bins(best_fit_decreasing(histogram, 10))
    )


def test_step_limited_search_packs_all_items_no_worse_than_best_fit():
    rng = random.Random(0)
    histogram = Counter(rng.randint(200, 900) for _ in range(20_000))
    best_fit_bins = count_bins(best_fit_decreasing(histogram, 2048))
    packings = [complete_bins(histogram, 2048, max_steps) for max_steps in (0, 50_000)]
    for packing in packings:
        assert_valid_packing(packing, histogram, 2048)
    assert count_bins(packings[1]) < count_bins(packings[0]) == best_fit_bins


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        *((n, generate_text(n, 3 * n), "a") for n in range(60)),
        *make_edge_case_rows(),
    ]
    packed_df = pack_pieces(
        tokens.tokenize_into_pieces(documents(spark, rows), 256, end_id=0), 256
    )
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 256
    )

    pieces, layout = [], defaultdict(list)
    for row in packed_df.collect():
        pieces.append(
            (
                row.doc_id,
                row.piece,
                row.start,
                sequences[row.sequence_id][row.offset :][: row.length],
            )
        )
        layout[row.sequence_id].append((row.offset, row.length))
    for offsets, lengths in (zip(*sorted(spans)) for spans in layout.values()):
        assert offsets == (0, *accumulate(lengths))[:-1]

    expected = []
    for doc_id, text, _ in rows:
        ids = [*vocabulary()[0].encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -256))):
            expected.append(
                (doc_id, piece, max(end - 256, 0), ids[max(end - 256, 0) : end])
            )
    assert_same_rows(pieces, expected)


def test_column_name_collisions_invalid_lengths_and_empty_input(spark):
    pieces_df = spark.range(4).selectExpr(
        "5 AS length", "'x' AS offset", "'y' AS number", "CAST(NULL AS int) AS position"
    )
    packed_rows = collect_tuples(
        pack_pieces(pieces_df, 10), "sequence_id", "offset", "number", "position"
    )
    assert sorted(packed_rows) == [
        (sequence_id, offset, "y", None) for sequence_id in (0, 1) for offset in (0, 5)
    ]
    with pytest.raises(ValueError, match="4 pieces"):
        pack_pieces(pieces_df, 4)
    assert (
        pack_pieces(
            tokens.tokenize_into_pieces(documents(spark, []), 8, end_id=0), 8
        ).count()
        == 0
    )
