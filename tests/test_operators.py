import random
from collections import defaultdict
from datetime import date, timezone
from decimal import Decimal
from itertools import accumulate as running_totals
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, desc, desc_nulls_last

from dockledger.operators import columns
from dockledger.operators.cleansing import (
    clean_header,
    clean_name,
    cleanse,
    deduplicate_names,
)
from dockledger.operators.graphs import connected_components, shortest_paths
from dockledger.operators.groups import (
    drop_duplicates_within_batches,
    aggregate_with_subtotals,
    top_per_group,
)
from dockledger.operators.joins import join_many
from dockledger.operators.ordering import (
    with_running_total,
    number_rows,
    with_neighbours,
    with_running_quantity,
)
from dockledger.session import create_local_df, session_settings
from dockledger.sources.workspace import materialize
from tests.support import (
    assert_same_rows,
    at,
    evaluate_expression,
    get_physical_plan,
    collect_tuples,
)


def test_clean_name():
    names = [
        "Close date (System)",
        "WORK_x0020_ORDER",
        "-A-b-",
        " Größe ",
        "a x0020 b",
        "__",
    ]
    assert list(map(clean_name, names)) == [
        "close_date_(system)",
        "workorder",
        "a_b",
        "größe",
        "ab",
        "",
    ]


def test_deduplicate_names_avoids_suffix_collisions():
    assert deduplicate_names(["a", "a", "a_1", "a"]) == ["a", "a_1", "a_1_1", "a_2"]
    assert deduplicate_names(["day"], taken=["day"]) == ["day_1"]


@given(st.lists(st.text("a_1", max_size=4)))
def test_deduplicate_names_returns_unique_names_and_is_idempotent(names):
    unique_names = deduplicate_names(names)
    assert len(set(unique_names)) == len(names)
    assert deduplicate_names(unique_names) == unique_names


def test_clean_header_matches_column_name_cleaning(spark):
    rng = random.Random(2)
    parts = ["a", "A", "_1", " ", "-", "_x0020_", "Ö"]
    headers = [
        ["".join(rng.choices(parts, k=rng.randint(0, 3))) for _ in range(8)]
        for _ in range(200)
    ]
    expected = [deduplicate_names(map(clean_name, header)) for header in headers]
    assert (
        evaluate_expression(spark, clean_header("x"), "array<string>", headers)
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cleanse_formats_all_types_as_plain_strings(spark, ansi):
    ts = at("2025-01-02 03:04:05.25")
    rows = [
        (
            Decimal("100"),
            3.00000012345678e14,
            ts,
            ts.replace(tzinfo=timezone.utc),
            date(2025, 1, 2),
            2**62,
        ),
        (Decimal("0"), float("nan"), at("2025-01-02"), None, None, None),
        (Decimal("-1E-10"), 1e-5, None, None, None, 0),
    ]
    expected = [
        (
            "100",
            "300000012345678",
            *["2025-01-02 03:04:05.250000"] * 2,
            "2025-01-02",
            str(2**62),
        ),
        ("0", None, "2025-01-02 00:00:00", None, None, None),
        ("-0.0000000001", "0.00001", None, None, None, "0"),
    ]
    schema = (
        "a decimal(28,10), b double, c timestamp_ntz, d timestamp, e date, f bigint"
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        cleansed_df = cleanse(
            create_local_df(spark, rows, schema).toDF(
                "Qty", "QTY", "qty", "A.b", "Lot-No", "x`y"
            )
        )
        assert cleansed_df.columns == ["qty", "qty_1", "qty_2", "a.b", "lot_no", "x`y"]
        assert (
            collect_tuples(cleansed_df)
            == collect_tuples(cleanse(cleansed_df))
            == expected
        )


def test_cleanse_nulls_only_blanks_and_exact_placeholders(spark):
    null_like = ["", "  ", "\u00a0\u2003\t\n", "nan", "None", "NaT"]
    preserved = ["NaN", " nan", " x ", "\u200b"]
    cleansed_df = cleanse(
        create_local_df(
            spark, [(value,) for value in null_like + preserved], "x string"
        )
    )
    assert [value for (value,) in collect_tuples(cleansed_df)] == [None] * len(
        null_like
    ) + preserved


def test_column_operators(spark):
    df = create_local_df(spark, [(1, 2, 3, 4)], "a int, b int, c int, d int")
    assert columns.reorder_columns(df, ["d", "b"]).columns == ["a", "d", "c", "b"]
    assert columns.rename_columns(df, {"a": "b", "b": "a"}).columns == [
        "b",
        "a",
        "c",
        "d",
    ]
    assert collect_tuples(
        columns.transform_columns(df, {"b": lambda value: value * 10})
    ) == [(1, 20, 3, 4)]
    for operator in (
        columns.drop_columns,
        columns.rename_columns,
        columns.reorder_columns,
    ):
        with pytest.raises(columns.SchemaMismatch, match="lacks columns: z"):
            operator(df, {"z": "y"})


@pytest.mark.parametrize("how", ["left", "inner"])
def test_tiled_join_matches_regular_join(spark, as_if_large, how):
    # Key 1 is skewed on both sides, key 2 has duplicate matches, key 4 is left-only and key 5 is right-only.
    left = [*((1, x) for x in "abcdeff"), (2, "c"), (3, "d"), (4, "e"), (None, "f")]
    right = [(1, n) for n in range(50)] + [(2, 7), (5, 0), (None, 9)] * 20 + [(3, None)]
    input_dfs = create_local_df(spark, left, "k int, x string"), create_local_df(
        spark, right, "k int, y int"
    )
    unmatched = [None] * (how == "left")
    assert_same_rows(
        join_many(*input_dfs, ["k"], how, pairs_per_tile=4),
        [
            (k, x, y)
            for k, x in left
            for y in [y for j, y in right if k and j == k] or unmatched
        ],
    )


def test_top_per_group_limits_before_the_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).withColumn("k", col("id") < 90), ["k"], [desc("id")], 2, "rank"
    )
    assert get_physical_plan(top_df).count("WindowGroupLimit") == 2
    assert_same_rows(
        top_df, [(89, True, 1), (88, True, 2), (99, False, 1), (98, False, 2)]
    )


def test_drop_duplicates_within_batches_avoids_shuffle(spark):
    distinct_rows = [
        (1, Decimal("0.0000000001"), at("2025-03-09 02:30")),
        (1, None, None),
        (None, None, None),
    ]
    df = materialize(
        create_local_df(
            spark, distinct_rows * 50, "n int, q decimal(28,10), t timestamp_ntz"
        ).coalesce(1)
    )
    assert "Exchange" not in get_physical_plan(drop_duplicates_within_batches(df))
    assert_same_rows(drop_duplicates_within_batches(df), distinct_rows)


def test_subtotals_distinguish_null_keys_from_rollup_nulls_and_always_include_grand_total(
    spark,
):
    df = create_local_df(
        spark, [(1, None, 0), (1, 2, 0), (None, 2, 0)], "a int, b int, v int"
    )
    levels = {"both": ["a", "b"], "a": ["a"], "all": []}
    count_expr = count("v").alias("n")
    detail_rows = [("both", 1, None, 1), ("both", 1, 2, 1), ("both", None, 2, 1)]
    rollup_rows = [("a", 1, None, 2), ("a", None, None, 1), ("all", None, None, 3)]
    assert_same_rows(
        aggregate_with_subtotals(df, levels, count_expr), detail_rows + rollup_rows
    )
    assert collect_tuples(
        aggregate_with_subtotals(df.filter("v > 0"), levels, count_expr)
    ) == [("all", None, None, 0)]


def test_number_rows_across_partitions(spark):
    rng = random.Random(3)
    rows = [(rng.choice([5, 5, None, rng.randint(0, 20)]), n) for n in range(400)]
    numbered_df = number_rows(
        create_local_df(spark, rows, "k int, n int"),
        [desc_nulls_last("k")],
        "row_no",
        slices=7,
    )
    result = sorted(collect_tuples(numbered_df), key=lambda row: row[2])
    assert [row[2] for row in result] == list(range(1, 401))
    assert [row[0] for row in result] == sorted(
        (k for k, _ in rows), key=lambda k: 1 if k is None else -k
    )


def test_running_total_across_partitions(spark):
    values = random.Random(4).choices(range(100), k=300)
    result_df = with_running_total(
        create_local_df(spark, enumerate(values), "n int, v int"), ["n"], "v", slices=6
    )
    totals = running_totals(values)
    assert_same_rows(
        result_df,
        [(n, values[n], n + 1, cumsum, sum(values)) for n, cumsum in enumerate(totals)],
    )


def test_with_neighbours_handles_group_spanning_many_partitions(spark):
    rng = random.Random(5)
    # The hot key's values are so sparse that some partitions contain only nulls.
    groups = {
        "hot": [n if n % 130 == 60 else None for n in range(400)],
        None: [None, 1, None] * 20,
    }
    groups.update(
        {f"g{n}": rng.choices([None, 1, 2], k=rng.randint(1, 9)) for n in range(30)}
    )
    rows, expected = [], []
    for key, values in groups.items():
        for n, value in enumerate(values):
            before, after = (
                [v for v in part if v is not None]
                for part in (values[:n], values[n + 1 :])
            )
            rows.append((key, n, value))
            expected.append(
                (
                    key,
                    n,
                    value,
                    n + 1,
                    before[-1] if before else None,
                    after[0] if after else None,
                )
            )
    rng.shuffle(rows)
    df = create_local_df(spark, rows, "k string, n int, v int")
    assert_same_rows(with_neighbours(df, ["k"], ["n"], ["v"], slices=16), expected)


def test_running_quantity_resets_per_group_and_preserves_decimal_precision(spark):
    quantity = Decimal("0.0000000001")
    rows = [
        (key, n, quantity)
        for key, size in {"hot": 300, None: 40, "a": 1, "z": 7}.items()
        for n in range(size)
    ]
    df = create_local_df(spark, rows, "k string, n int, q decimal(28,10)")
    result_df = with_running_quantity(df, ["k"], ["n"], "q", slices=9)
    assert_same_rows(
        result_df, [(key, n, quantity, (n + 1) * quantity) for key, n, _ in rows]
    )


def compute_bfs_depths(edges: list[tuple]) -> dict[tuple, int]:
    adjacency = defaultdict(set)
    for source, target in edges:
        if None not in (source, target):
            adjacency[source].add(target)
    depths = {}
    for start in list(adjacency):
        visited, frontier, depth = {start}, {start}, 0
        while (
            frontier := {target for node in frontier for target in adjacency[node]}
            - visited
        ):
            visited, depth = visited | frontier, depth + 1
            depths.update({(start, node): depth for node in frontier})
    return depths


DEGENERATE_EDGES = [(900, 900), (901, None), (None, 902), (903, 904), (903, 904)]


def test_shortest_paths_on_long_chain_with_cycles(spark):
    edges = [*pairwise(range(40)), (39, 30), (5, 12), *DEGENERATE_EDGES]
    paths_df = shortest_paths(
        create_local_df(spark, edges, "source bigint, target bigint")
    )
    assert_same_rows(
        paths_df, [(*pair, depth) for pair, depth in compute_bfs_depths(edges).items()]
    )


def test_shortest_paths_through_high_degree_nodes(spark):
    edges = (
        [(n, 1) for n in range(100, 180)]
        + [*pairwise(range(1, 6))]
        + [(3, n) for n in range(200, 280)]
    )
    paths_df = shortest_paths(
        create_local_df(spark, edges, "source bigint, target bigint")
    )
    assert_same_rows(
        paths_df, [(*pair, depth) for pair, depth in compute_bfs_depths(edges).items()]
    )


def test_connected_components_on_random_chain_and_star_graph(spark):
    chain = random.Random(6).sample(range(-50, 100), 120)
    edges = [*pairwise(chain), *((500, n) for n in range(400, 450)), *DEGENERATE_EDGES]
    min_reachable = {}
    for node, other in compute_bfs_depths(edges + [edge[::-1] for edge in edges]):
        min_reachable[node] = min(min_reachable.get(node, node), other)
    components_df = connected_components(
        create_local_df(spark, edges, "source bigint, target bigint")
    )
    assert_same_rows(
        components_df,
        [(node, root) for node, root in min_reachable.items() if node != root],
    )


def test_graphs_without_edges(spark):
    empty_df = create_local_df(spark, [], "source bigint, target bigint")
    assert (
        shortest_paths(empty_df).isEmpty() and connected_components(empty_df).isEmpty()
    )
