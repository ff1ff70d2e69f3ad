import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from dockledger.llm.golay import generate_blocking_keys, find_nearby_codewords
from dockledger.llm.linking import TILE_KEYS, assign_tiles
from dockledger.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    simhash_groups,
)
from dockledger.session import create_local_df
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    get_component_min_ids,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples


def plain_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(bits)


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def find_pairs_within_distance(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (i, j)
        for (i, left), (j, right) in pairs
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def make_corpus() -> list[tuple]:
    variants = [
        (10 * n + k, f"{generate_text(n, 1500)} {generate_text(k, k)}", "a")
        for n in range(4)
        for k in range(6)
    ]
    return [
        *variants,
        *((100 + n, generate_text(50, 60), "b") for n in range(30)),
        *make_edge_case_rows(),
    ]


def test_words_map_to_one_or_six_codewords_in_perfect_code_proportions():
    counts = [
        len(set(row)) for row in find_nearby_codewords(np.arange(1 << 11)).tolist()
    ]
    assert (counts.count(1), counts.count(6)) == (1 + 23 + 253, 1771)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5, 8])
def test_fingerprints_within_hamming_distance_share_a_blocking_key(distance):
    rng = random.Random(distance)
    bit_flips = [
        *combinations(range(64), min(distance, 2)),
        *(rng.sample(range(64), distance) for _ in range(2000)),
    ]
    originals = [rng.getrandbits(64) for _ in bit_flips]
    variants = [
        original ^ sum(1 << bit for bit in bits)
        for original, bits in zip(originals, bit_flips)
    ]

    def get_key_sets(fingerprints):
        keys, sizes = generate_blocking_keys(
            np.array(fingerprints, np.uint64).view(np.int64), distance
        )
        return map(set, np.split(keys, np.cumsum(sizes)[:-1]))

    assert all(
        left & right
        for left, right in zip(get_key_sets(originals), get_key_sets(variants))
    )


def test_groups_match_brute_force(spark):
    ids, texts, _ = zip(*make_corpus())
    fingerprints = list(map(plain_simhash, texts))
    assert len(find_pairs_within_distance(fingerprints, 2)) > len(
        find_pairs_within_distance(fingerprints, 0)
    )
    expected = zip(
        ids,
        fingerprints,
        get_component_min_ids(ids, find_pairs_within_distance(fingerprints, 2)),
    )
    assert_same_rows(simhash_groups(documents(spark, make_corpus())), expected)


def test_splitting_skewed_bucket_preserves_connected_components(spark):
    rng = random.Random(1)
    nodes = list(
        {
            to_signed_int64(sum(1 << bit for bit in rng.sample(range(0, 64, 3), 4)))
            for _ in range(150)
        }
    )
    edges = collect_tuples(
        build_fingerprint_edges(
            create_local_df(spark, zip(nodes), "node bigint"), 2, block_rows=8
        )
    )
    index_pairs = [
        (nodes.index(source), nodes.index(target)) for source, target in edges
    ]
    assert get_component_min_ids(nodes, index_pairs) == get_component_min_ids(
        nodes, find_pairs_within_distance(nodes, 2)
    )


def test_tile_sizes_are_bounded(spark):
    tile_counts_df = (
        assign_tiles(spark.range(1000).selectExpr("id AS node", "0 AS bucket"), 100)
        .groupBy(*TILE_KEYS)
        .count()
    )
    sizes = [size for size, in collect_tuples(tile_counts_df, "count")]
    assert len(sizes) == 55 and max(sizes) < 260


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            (
                3,
                generate_text(903, 40).upper().replace("É", "é").replace("Ü", "ü"),
                "z",
            ),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    component_ids = {
        component_id
        for component_id, in collect_tuples(simhash_groups(docs_df), "component_id")
    }
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        collect_tuples(deduped_df, "doc_id", "key"),
        [(doc_id, "key") for doc_id in [*component_ids, 907]],
    )


def test_empty_input(spark):
    assert simhash_groups(documents(spark, [])).count() == 0
