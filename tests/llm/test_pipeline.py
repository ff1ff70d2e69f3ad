from collections import Counter
from string import ascii_letters

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from dockledger.llm.frames import store
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, split_words
from tests.support import assert_same_rows, collect_tuples


def test_every_stage_takes_effect(spark, tmp_path):
    passage = generate_text(777, 120)
    clean_rows = [(n, generate_text(n, 150), "ab"[n % 2]) for n in range(60)]
    # Synthetic, intentionally corrupted text.
    corrupted_rows = [
        (100 + n, "### ".join(generate_text(100 + n, 80).split()), "a")
        for n in range(10)
    ]
    duplicate_rows = [(200 + n, clean_rows[0][1], "b") for n in range(30)]
    shared_passage_rows = [
        (
            300 + n,
            f"{generate_text(300 + n, 200)} {passage} {generate_text(400 + n, 200)}",
            "c",
        )
        for n in range(3)
    ]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            *corrupted_rows,
            *duplicate_rows,
            *shared_passage_rows,
            *make_edge_case_rows(),
        ],
    ).withColumn("n_chars", length("text"))

    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = store(stage(spark, docs_df, str(tmp_path)))
        stage_outputs.append(docs_df.collect())
    filtered, doc_deduped, passage_deduped, mixed, packed = stage_outputs

    def get_doc_ids(rows) -> set:
        return {row.doc_id for row in rows} & set(range(903))

    assert get_doc_ids(filtered) == {
        row[0] for row in [*clean_rows, *duplicate_rows, *shared_passage_rows]
    }
    assert (
        get_doc_ids(doc_deduped)
        == get_doc_ids(passage_deduped)
        == {row[0] for row in [*clean_rows, *shared_passage_rows]}
    )
    assert {(row.doc_id, row.text, row.source) for row in passage_deduped} >= set(
        clean_rows
    )
    assert not any(passage[:400] in row.text for row in passage_deduped)
    assert all(row.n_chars == len(row.text) for row in [*passage_deduped, *mixed])
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (passage_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_removes_repeated_passage_over_fifty_short_words_and_keeps_shorter_repeat(
    spark, tmp_path
):
    passage, phrase = (
        " ".join(f"{letter}{n:03}" for n in range(num_words))
        for letter, num_words in (("a", 51), ("b", 50))
    )
    rows = [
        (n, f"{n} {repeat} {n}", None)
        for n, repeat in enumerate([passage, passage, phrase, phrase])
    ]
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, rows), str(tmp_path)
    )
    assert_same_rows(
        collect_tuples(deduped_df, "text"),
        [("00",), ("11",), (rows[2][1],), (rows[3][1],)],
    )


def test_removes_minimum_length_passage_and_keeps_repeat_one_word_shorter(
    spark, tmp_path
):
    passage = " ".join(ascii_letters[:51])
    phrase = " ".join(f"{n:02}" for n in range(50))
    rows = [
        (n, f"{n}{repeat}{n}", None)
        for n, repeat in enumerate([passage, passage, phrase, phrase])
    ]
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, rows), str(tmp_path)
    )
    assert_same_rows(
        collect_tuples(deduped_df, "text"),
        [("00",), ("11",), (rows[2][1],), (rows[3][1],)],
    )
