import pytest
from pyspark.sql.functions import lit, transform, xxhash64

from dockledger.llm import fingerprints as fp
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, split_words
from tests.support import evaluate_expression, get_physical_plan, collect_tuples


def sketch_text(text: str | None, **kwargs):
    return fp.sketch(lit(text).cast("string"), **kwargs)


def value(spark, expression):
    return spark.range(1).select(expression).first()[0]


def test_sketch_contains_all_shingle_hashes_below_threshold(spark):
    sketched_df = fp.fingerprint_documents(documents(spark, make_edge_case_rows()))
    assert "Python" not in get_physical_plan(
        sketched_df
    ) and "Exchange" not in get_physical_plan(sketched_df)
    texts, sketches = zip(*collect_tuples(sketched_df, "text", "sketch"))
    tokenized_texts = [split_words((text or "").lower()) for text in texts]
    shingles = [
        [words[i : i + 5] for i in range(max(len(words) - 4, 1))]
        for words in tokenized_texts
    ]
    shingle_hashes = evaluate_expression(
        spark,
        transform("x", lambda shingle: xxhash64(shingle)),
        "array<array<string>>",
        shingles,
    )
    for sketch, signed_hashes in zip(sketches, shingle_hashes):
        hashes = sorted({h % 2**64 >> 1 for h in signed_hashes})
        assert sketch == ([h for h in hashes if h < 2**60] or hashes[:1])


def test_estimates_jaccard_similarity(spark):
    text = generate_text(1, 3000)
    half_overlap_text = " ".join(text.split()[:1500]) + " " + generate_text(2, 1500)
    assert (
        value(
            spark,
            fp.estimate_jaccard_similarity(
                sketch_text(text), sketch_text(text.upper().replace(" ", "\n "))
            ),
        )
        == 1
    )
    assert value(
        spark,
        fp.estimate_jaccard_similarity(
            sketch_text(text), sketch_text(half_overlap_text)
        ),
    ) == pytest.approx(1 / 3, abs=0.06)
    assert (
        value(
            spark,
            fp.estimate_jaccard_similarity(sketch_text("one"), sketch_text("two")),
        )
        == 0
    )
    assert (
        value(spark, fp.estimate_jaccard_similarity(sketch_text(None), sketch_text("")))
        == 1
    )


def test_containment_detects_excerpt_in_text_100_times_longer(spark):
    excerpt = generate_text(3, 200)
    excerpt_sketch = sketch_text(excerpt)
    full_sketch = sketch_text(
        f"{generate_text(4, 10_000)} {excerpt} {generate_text(5, 10_000)}"
    )
    assert value(spark, fp.containment(excerpt_sketch, full_sketch)) == 1
    assert value(spark, fp.containment(full_sketch, excerpt_sketch)) == pytest.approx(
        0.01, abs=0.006
    )
    assert (
        value(
            spark,
            fp.containment(sketch_text("one", scale=10**9), full_sketch, scale=10**9),
        )
        is None
    )


def test_merged_sketches_match_full_text_sketch_at_same_or_coarser_scale(spark):
    words = generate_text(6, 2000).split()
    partial_sketches = sketch_text(" ".join(words[:1004])), sketch_text(
        " ".join(words[1000:])
    )
    for scale in (8, 64, 10**9):
        assert value(spark, fp.merge(*partial_sketches, scale)) == value(
            spark, sketch_text(" ".join(words), scale=scale)
        )


def test_containment_in_a_merged_collection(spark):
    collection = fp.merge_sketches(
        fp.fingerprint_documents(
            documents(spark, [(n, generate_text(n, 900), "a") for n in range(3)])
        )
    )
    query_rows = [
        (1, generate_text(1, 900), "b"),
        (2, f"{generate_text(2, 900)} {generate_text(9, 900)}", "b"),
        (None, generate_text(8, 900), "b"),
    ]
    containment_by_id = dict(
        collect_tuples(
            fp.estimate_containment(
                fp.fingerprint_documents(documents(spark, query_rows)), collection
            )
        )
    )
    assert containment_by_id == {1: 1, 2: pytest.approx(0.5, abs=0.1), None: 0}


def test_empty_input_with_column_name_collision(spark):
    empty_df = documents(spark, [])
    sketched_df = fp.fingerprint_documents(empty_df, into="key")
    assert sketched_df.columns == empty_df.columns and sketched_df.count() == 0
