import random
import re
from collections import Counter
from hashlib import sha256
from string import ascii_letters

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockledger.llm.queries import repeated_passages
from dockledger.llm.substring_dedup import (
    SubstringDedupConfig,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from dockledger.llm.suffixes import burrows_wheeler, merge_transforms
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, split_words
from tests.support import assert_same_rows, collect_tuples

STRINGS = st.text("ab\0", max_size=30).map(str.encode)
SHARDS = st.lists(st.lists(STRINGS, min_size=1, max_size=4), min_size=1, max_size=4)


def transform(strings: list[bytes]) -> np.ndarray:
    return burrows_wheeler(
        np.frombuffer(b"".join(strings), np.uint8), np.array([len(s) for s in strings])
    )[0]


def find_repeats_brute_force(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text, _ in rows]
    ngram_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if ngram_counts[text[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\x01+", duplicate_mask)]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def found(spark, rows: list[tuple], config: SubstringDedupConfig) -> list[tuple]:
    results = collect_tuples(find_duplicate_spans(documents(spark, rows), config))
    return [
        (doc_id, size, list(map(tuple, spans)), bytes(retained_bytes))
        for doc_id, size, spans, retained_bytes in results
    ]


@settings(deadline=None)
@given(SHARDS, st.integers(1, 12))
def test_merged_shard_bwts_match_bwt_of_all_strings(shards, depth):
    strings = [string for shard in shards for string in shard]
    transforms = [transform(shard) for shard in shards]
    suffixes = sorted(
        (s[i:], n, s[i - 1] + 1 if i else 0)
        for n, s in enumerate(strings)
        for i in range(len(s) + 1)
    )
    interleave, _ = merge_transforms(transforms, 32)
    assert np.concatenate(transforms)[interleave].tolist() == [
        prev_symbol for _, _, prev_symbol in suffixes
    ]

    prefixes = [suffix[:depth] for suffix, _, _ in suffixes]
    shares_prefix = [
        len(prefix) == depth and prefix == prev_prefix
        for prefix, prev_prefix in zip(prefixes, [None, *prefixes])
    ]
    assert (merge_transforms(transforms, depth)[1] >= depth).tolist() == shares_prefix


def test_duplicate_spans_match_brute_force(spark):
    passage = generate_text(1, 200).encode("ascii", "ignore").decode()
    rows = [
        (1, f"{generate_text(2, 80)}<{passage[:400]}>{generate_text(3, 80)}", "a"),
        (2, f"[{passage[:400]}]", "a"),
        (3, f"<{passage[500:899]}>", "a"),
        (4, f"[{passage[500:899]}]", "a"),
        (5, "z" * 400, "a"),
        (6, "y" * 401, "a"),
        (7, "abc" * 2000, "a"),
        (
            8,
            f"{generate_text(4, 100)} | {generate_text(5, 50)} # {generate_text(4, 100)}",
            "a",
        ),
        (9, passage[:200], "a"),
        (10, passage[200:400], "a"),
        *make_edge_case_rows(),
    ]
    expected = find_repeats_brute_force(rows, 400)
    assert [len(spans) for _, _, spans, _ in expected[:10]] == [
        1,
        1,
        0,
        0,
        0,
        1,
        1,
        2,
        0,
        0,
    ]
    assert_same_rows(
        found(spark, rows, SubstringDedupConfig(shard_bytes=2000)), expected
    )


@pytest.mark.parametrize("window, crowded_bytes", [(12, 300), (30, 10**6)])
def test_skewed_anchors_and_small_shards_do_not_affect_results(
    spark, window, crowded_bytes
):
    rng = random.Random(window)
    fragments = ["a", "b", "é", "abababab", "a passage that many of the texts share"]
    rows = [
        (n, "".join(rng.choices(fragments, [9, 9, 2, 2, 1], k=rng.randrange(60))), "a")
        for n in range(120)
    ]
    config = SubstringDedupConfig(
        window, shard_bytes=500, bucket_bytes=4000, crowded_bytes=crowded_bytes
    )
    assert_same_rows(found(spark, rows, config), find_repeats_brute_force(rows, window))


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    # In UTF-8, é and ê share their first byte, and é and © share their last byte.
    texts = ["xé0123456789éx", "y©0123456789êy", " 0123456789\n", "untouched", None]
    docs_df = documents(spark, [(n, text, None) for n, text in enumerate(texts)])
    deduped_df = remove_duplicate_spans(docs_df, SubstringDedupConfig(window=10))
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        collect_tuples(deduped_df, "doc_id", "text"),
        [(0, "xx"), (1, "yy"), (3, "untouched"), (4, None)],
    )


def test_reports_passages_over_fifty_words_even_if_shorter_than_window(spark, tmp_path):
    shortest_passage = " ".join(ascii_letters[:51])
    fifty_words = " ".join(f"é{n}" for n in range(50))
    unspaced = "z" * 400
    multiline_repeat = f"{shortest_passage} | {shortest_passage}".replace(" ", "\n")
    repeats = [
        shortest_passage,
        shortest_passage,
        fifty_words,
        fifty_words,
        unspaced,
        unspaced,
        multiline_repeat,
    ]
    texts = [*(f"{n} {repeat} {n}" for n, repeat in enumerate(repeats)), None]
    docs_df = documents(spark, [(n, text, None) for n, text in enumerate(texts)])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    summary_df = repeated_passages(spark, str(tmp_path))

    expected_texts = [*texts[:4], "44", "55", texts[6], ""]
    expected_counts = [
        *[(0, 0, 51, 1)] * 2,
        *[(0, 0, 0, 0)] * 2,
        *[(402, 1, 0, 0)] * 2,
        (0, 0, 102, 2),
        (0, 0, 0, 0),
    ]
    assert summary_df.columns[:5] == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert_same_rows(
        collect_tuples(
            summary_df,
            "doc_id",
            "kept_sha256",
            "n_removed",
            "n_spans",
            "n_passage_words",
            "n_passages",
        ),
        [
            (n, sha256(text.encode()).hexdigest(), *expected_counts[n])
            for n, text in enumerate(expected_texts)
        ],
    )


def test_passages_match_brute_force(spark):
    rows, ngram_size = make_edge_case_rows(), 3
    tokenized_texts = [tuple(split_words(text)) for _, text, _ in rows]
    ngram_counts = Counter(
        words[i : i + ngram_size]
        for words in tokenized_texts
        for i in range(len(words) - ngram_size + 1)
    )
    expected = []
    for (doc_id, _, _), words in zip(rows, tokenized_texts):
        duplicate_mask = bytearray(len(words))
        for i in range(len(words) - ngram_size + 1):
            if ngram_counts[words[i : i + ngram_size]] > 1:
                duplicate_mask[i : i + ngram_size] = b"\1" * ngram_size
        expected.append(
            (doc_id, [match.span() for match in re.finditer(b"\x01+", duplicate_mask)])
        )
    results = collect_tuples(
        find_duplicate_spans(documents(spark, rows), passage_words=ngram_size),
        "doc_id",
        "passages",
    )
    assert_same_rows(
        [(doc_id, list(map(tuple, spans))) for doc_id, spans in results], expected
    )


@pytest.mark.parametrize("excerpts", [0, 5])
def test_finds_exact_duplicates_with_and_without_excerpts(spark, excerpts):
    text = generate_text(6, 400)
    rows = [
        (1, text, "a"),
        (2, text, "a"),
        *((3 + n, text[n * 300 : n * 300 + 60], "a") for n in range(excerpts)),
    ]
    assert_same_rows(
        found(spark, rows, SubstringDedupConfig(window=60, shard_bytes=200)),
        find_repeats_brute_force(rows, 60),
    )


def test_empty_input(spark):
    assert found(spark, [], SubstringDedupConfig()) == []
