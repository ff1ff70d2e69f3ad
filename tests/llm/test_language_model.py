import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from dockledger.llm.context_mixing import WORD, BitTrie, GatedMixer, Network
from dockledger.llm.language_model import ModelSizeConfig, score_documents
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples

SMALL_MODEL_SIZE = ModelSizeConfig(
    table_bits=18, common_units=50, chunk_units=300, chunks_per_learner=3
)
HOLDOUT_FILTER = "doc_id BETWEEN 0 AND 9"


def tokenize_text(text: str | None) -> list[str | None]:
    return [*split_words(ascii_lower(text)), None]


def make_corpus() -> list[tuple]:
    # The reversed text is synthetic, intentionally corrupted test data.
    return [
        (0, generate_text(0, 300)[::-1], "a"),
        *((n, generate_text(n, 300), "a") for n in range(1, 60)),
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def scores(spark):
    return score_documents(
        documents(spark, make_corpus()), expr(HOLDOUT_FILTER), SMALL_MODEL_SIZE
    ).collect()


def test_counts_and_base_scores_match_brute_force(scores):
    counts = Counter(
        token
        for doc_id, text, _ in make_corpus()
        if doc_id not in range(10)
        for token in tokenize_text(text)
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = []
    for doc_id, text, _ in make_corpus():
        frequencies = [counts[token] for token in tokenize_text(text)]
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in frequencies
        )
        expected.append(
            (
                doc_id,
                doc_id in range(10),
                len(frequencies),
                sum(map(bool, frequencies)),
                counts.total(),
                base_score,
            )
        )
    assert_same_rows([row[:6] for row in scores], expected)


def test_holdout_prose_scores_near_unigram_baseline_and_corrupted_text_much_worse(
    scores,
):
    holdout_rows = [row for row in scores if row.doc_id in range(1, 10)]
    (corrupted_row,) = (row for row in scores if row.doc_id == 0)
    assert sum(row.score for row in holdout_rows) == pytest.approx(
        sum(row.base_score for row in holdout_rows), rel=0.1
    )
    assert (
        2 * max(row.bits_per_byte for row in holdout_rows) < corrupted_row.bits_per_byte
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_scores_are_independent_of_partitioning_and_broadcast_size(spark, scores):
    model_size = ModelSizeConfig(table_bits=18, chunk_units=300, chunks_per_learner=3)
    rescored_rows = score_documents(
        documents(spark, make_corpus()).repartition(3), expr(HOLDOUT_FILTER), model_size
    ).collect()
    assert sorted(row.score for row in rescored_rows) == pytest.approx(
        sorted(row.score for row in scores)
    )


def test_scores_are_independent_of_slice_size(spark, scores):
    rescored_rows = score_documents(
        documents(spark, make_corpus()),
        expr(HOLDOUT_FILTER),
        replace(SMALL_MODEL_SIZE, slice_bytes=5000),
    ).collect()
    assert sorted(row.score for row in rescored_rows) == pytest.approx(
        sorted(row.score for row in scores)
    )


def test_shuffled_or_repeated_words_score_much_worse_than_training_order(spark):
    # The synthetic words share a prefix and suffix, so predicting the next one requires the full previous word.
    words = [f"w{n:02}ing" for n in range(40)]
    texts = [words, random.Random(0).sample(words, 40), words[:1] * 40]
    rows = [
        (n, " ".join(text), "a")
        for n, text in [*enumerate(texts), *((n, words) for n in range(10, 40))]
    ]
    score_by_id = dict(
        collect_tuples(
            score_documents(
                documents(spark, rows), expr(HOLDOUT_FILTER), SMALL_MODEL_SIZE
            ),
            "doc_id",
            "score",
        )
    )
    assert max(score_by_id[1], score_by_id[2]) < 3 * score_by_id[0] < 0


def test_next_byte_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    trie = BitTrie(
        pa.array([WORD + b"a" + bytes([byte]) for byte in range(256)]),
        rng.integers(0, 9, 256),
    )
    margins = Network().predict(trie, rng.integers(0, 50, (1024, 2)).astype(np.float32))
    assert len(margins) == 255 and np.exp2(
        -trie.unit_bits(margins)
    ).sum() == pytest.approx(1, abs=1e-4)


def test_pooling_preserves_weights_learned_per_gate():
    rng = np.random.default_rng(1)
    mixers = [GatedMixer(2, [0.5, 0.5]) for _ in range(2)]
    for mixer in mixers * 10:
        inputs = 2 * rng.standard_normal((2, 2000))
        gate = rng.integers(0, 2, 2000)
        bits = rng.random(2000) < 1 / (1 + np.exp(-inputs[gate, np.arange(2000)]))
        mixer.learn(inputs, gate, bits, np.ones(2000))
    pooled_mixer = GatedMixer(2, [0.5, 0.5])
    pooled_mixer.adopt(sum(mixer.evidence() for mixer in mixers))
    assert pooled_mixer.weights == pytest.approx(np.eye(2), abs=0.05)


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    scored_df = score_documents(
        documents(spark, make_edge_case_rows()), lit(True), SMALL_MODEL_SIZE
    )
    actual = collect_tuples(scored_df, "score", "bits_per_byte", "n_known")
    byte_counts = [
        sum(len(word.encode()) + 1 for word in split_words(text)) + 1
        for _, text, _ in make_edge_case_rows()
    ]
    expected = sorted((-8 * size * math.log10(2), 8, 0) for size in byte_counts)
    assert np.array(sorted(actual)) == pytest.approx(np.array(expected))


def test_empty_input(spark):
    assert score_documents(documents(spark, []), size=SMALL_MODEL_SIZE).count() == 0
