from collections import Counter

import pytest

from dockledger.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, split_words
from tests.support import assert_same_rows, collect_tuples

MIX = MixConfig((3, 1, 2), total_share=1.5, most_epochs=2)


def make_source_documents(
    source: str | None, num_documents: int, first_id: int
) -> list[tuple]:
    return [
        (first_id + n, generate_text(first_id + n, 10), source)
        for n in range(num_documents)
    ]


def test_targets_are_capped_redistributed_and_met_exactly(spark):
    # Budget of 3,000 words at weights 3, 1, 2, 3: "B" and null hit the epoch cap, then "b"; "a" gets the remainder.
    rows = [
        *make_source_documents("B", 10, 0),
        *make_source_documents("a", 120, 1000),
        *make_source_documents("b", 50, 2000),
        *make_source_documents(None, 20, 3000),
    ]
    plan = plan_mix(documents(spark, rows), MIX).collect()
    expected = {"B": 200, "a": 1400, "b": 1000, None: 400}
    assert {row.source: row.target for row in plan} == pytest.approx(expected)
    assert {
        source: sum(row.taken for row in plan if row.source == source)
        for source in expected
    } == expected
    upsampled_ids = sorted(
        row.doc_id for row in plan if row.source == "a" and row.taken == 20
    )
    assert len(upsampled_ids) == 20 and upsampled_ids[-1] - upsampled_ids[0] > 60


def test_mixed_corpus_matches_planned_word_counts_regardless_of_partitioning(spark):
    docs_df = documents(
        spark, [*make_source_documents("a", 33, 0), *make_edge_case_rows()]
    )
    plan = plan_mix(docs_df, MIX).collect()
    assert_same_rows(plan_mix(docs_df.repartition(3), MIX), map(tuple, plan))
    assert len(plan) == 33 + len(make_edge_case_rows()) and all(
        0 <= row.taken <= 2 * row.size for row in plan
    )

    mixed_df = mix_documents(docs_df, MIX)
    assert mixed_df.columns == docs_df.columns
    planned_counts = Counter()
    actual_counts = Counter()
    for row in plan:
        planned_counts[row.doc_id] += row.taken
    for doc_id, text in collect_tuples(mixed_df, "doc_id", "text"):
        actual_counts[doc_id] += len(split_words(text))
        assert doc_id != 904 or generate_text(904, 30_000).startswith(text)
    assert actual_counts == planned_counts and planned_counts[904] % 30_000


def test_weights_by_source_name(spark):
    docs_df = documents(
        spark,
        [
            *make_source_documents("a", 10, 0),
            *make_source_documents("b", 10, 100),
            *make_source_documents(None, 10, 200),
        ],
    )
    word_counts_df = (
        plan_mix(docs_df, MixConfig({"a": 2, None: 1}, total_share=0.25))
        .groupBy("source")
        .sum("taken")
    )
    assert dict(collect_tuples(word_counts_df)) == {"a": 50, "b": 0, None: 25}


def test_empty_input(spark):
    assert plan_mix(documents(spark, []), MIX).count() == 0
