import numpy as np
import pyarrow as pa
import pytest

from dockledger.llm.labellers import BAD, GOOD, LABELLING_FUNCTIONS, votes
from dockledger.llm.quality import (
    classify_quality,
    drop_low_quality,
    fit_label_model,
    train_quality_model,
)
from dockledger.llm.queries import read_table
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_tuples


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    is_good = rng.random((50_000, 1)) < 0.6
    label_matrix = np.where(
        (rng.random((50_000, 5)) < accuracies) == is_good, GOOD, BAD
    ) * (rng.random((50_000, 5)) < 0.8)
    model = fit_label_model(*np.unique(label_matrix, axis=0, return_counts=True))
    assert model.share_good == pytest.approx(0.6, abs=0.04)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.05)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.07)
    assert ((model.posterior(label_matrix) > 0.5) == is_good[:, 0]).mean() > (
        (label_matrix.sum(axis=1) >= 0) == is_good[:, 0]
    ).mean()


def test_multiple_labelling_functions_flag_each_corruption_and_none_flag_prose():
    # Synthetic, intentionally corrupted text.
    words = generate_text(1, 120).split()
    corrupted_texts = [
        "### ".join(words),
        "!! ".join(words).upper(),
        " | ".join(words),
        f"{words[0]} " * 120,
    ]
    bad_vote_counts = (
        votes(pa.array([*corrupted_texts, " ".join(words), ""])) == BAD
    ).sum(axis=1)
    assert min(bad_vote_counts[:4]) >= 3 and bad_vote_counts[4:].tolist() == [0, 0]
    assert votes(pa.array([""])).tolist() == [[0] * len(LABELLING_FUNCTIONS)]


def test_accuracy_on_held_out_manual_labels(spark, sample_data):
    corpus_df = read_table(spark, sample_data, "documents")
    model = train_quality_model(corpus_df, training_rows=500)
    labels_df = read_table(spark, sample_data, "labels")
    predictions = collect_tuples(
        classify_quality(corpus_df, model).join(labels_df, "doc_id"), "quality", "keep"
    )
    assert np.mean([keep for quality, keep in predictions if quality]) >= 0.98
    assert np.mean([keep for quality, keep in predictions if not quality]) <= 0.1

    edge_cases_df = documents(spark, make_edge_case_rows())
    scored_rows = collect_tuples(
        classify_quality(edge_cases_df, model), "doc_id", "score", "keep"
    )
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score, _ in scored_rows
    )
    assert {(900, 0, False), (901, 0, False), (902, 0, False)} <= set(scored_rows)
    filtered_df = drop_low_quality(edge_cases_df, model)
    assert filtered_df.columns == edge_cases_df.columns
    assert_same_rows(
        collect_tuples(filtered_df, "doc_id", "score"),
        [(doc_id, "score") for doc_id, _, keep in scored_rows if keep],
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    clean_df = documents(
        spark, [(n, generate_text(n, 1 + 5 * n), "a") for n in range(80)]
    )
    assert drop_low_quality(clean_df).count() == 80


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_or_null_training_data(spark, rows):
    assert collect_tuples(
        classify_quality(documents(spark, rows)), "score", "keep"
    ) == [(0, False)] * len(rows)
