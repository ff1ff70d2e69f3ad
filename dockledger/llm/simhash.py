"""Detect near-duplicate documents with SimHash (Charikar, 2002), using Golay-code blocking keys to find candidates.

Only distinct fingerprints are searched, so exact duplicates add no search cost. The blocking keys cover
every pair within the maximum Hamming distance, and each candidate pair is verified on all 64 bits.
"""

from functools import partial
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    explode,
    inline,
    sort_array,
    struct,
)

from dockledger.llm.arrays import (
    list_array,
    sizes_to_offsets,
    concat_ranges,
    split_by_weight,
)
from dockledger.llm.frames import (
    to_keyed_rows,
    map_texts,
    deduplicate_by_key,
    row_key,
    store,
)
from dockledger.llm.golay import MAX_HAMMING_DISTANCE, generate_blocking_keys
from dockledger.llm.linking import (
    TILE_KEYS,
    assign_tiles,
    local_connected_components,
    assign_groups,
)
from dockledger.operators.columns import named

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BLOCK_ROWS = 512

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 20


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint as the bitwise strict majority of a text's shingle hashes, including duplicates.

    ASCII letters are lowercased. A text shorter than a shingle forms a single shingle; one with no words hashes to 0.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), "bigint", text)


def simhash_groups(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's id, `fingerprint` and `component_id` (the smallest id in its connected component).

    Documents are connected if their fingerprints differ in at most `max_distance` bits. Null and empty texts have
    fingerprint zero and are matched normally. Long texts are not truncated, and duplicate rows are retained.
    `component_id` is null only if every id in the component is null. Other columns are ignored, and empty input
    returns an empty result.
    """
    grouped = _assign_simhash_groups(
        documents, id_column, text_column, shingle_words, max_distance
    )
    return grouped.select(
        col("id").alias(id_column), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by `simhash_groups`.

    The row with the smallest id is kept. Null ids sort last, and a row hash breaks ties.
    """
    grouped = _assign_simhash_groups(
        documents, id_column, text_column, shingle_words, max_distance
    )
    representative = F.min(struct(col("id").isNull(), "id", "key"))
    representative_keys = grouped.groupBy("group").agg(
        representative["key"].alias("key")
    )
    return (
        deduplicate_by_key(to_keyed_rows(documents))
        .join(representative_keys, "key", "left_semi")
        .select("row.*")
    )


def build_fingerprint_edges(
    nodes: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return (source, target) edges between the fingerprints in `node`.

    The edges yield the same connected components as connecting every pair within `max_distance`.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_HAMMING_DISTANCE}")

    @arrow_udf("array<bigint>")
    def compute_blocking_keys(fingerprints: pa.Array) -> pa.Array:
        return list_array(
            *generate_blocking_keys(fingerprints.to_numpy(), max_distance)
        )

    @arrow_udf("array<bigint>")
    def find_tile_roots(tiles: pa.Array) -> pa.Array:
        parts = split_by_weight(tiles.value_lengths().to_numpy() ** 2, _PAIR_BATCH_SIZE)
        return pa.concat_arrays(
            [_find_component_roots(tiles[part], max_distance) for part in parts]
        )

    members = store(
        nodes.select("node")
        .distinct()
        .withColumn("bucket", explode(compute_blocking_keys("node")))
    )
    tiles = (
        assign_tiles(members, block_rows)
        .groupBy(*TILE_KEYS)
        .agg(sort_array(collect_list("node")).alias("source"))
    )
    return tiles.select(
        inline(arrays_zip("source", find_tile_roots("source").alias("target")))
    )


def _assign_simhash_groups(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    fingerprint = simhash(named(text_column), shingle_words)
    rows = store(
        documents.select(named(id_column), row_key(documents), fingerprint).toDF(
            "id", "key", "node"
        )
    )
    return assign_groups(rows, build_fingerprint_edges(rows, max_distance))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for index, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
        )
        bit_votes = np.zeros(64, np.int64)
        for hashes in batched(
            map(xxhash.xxh64_digest, shingles, repeat(_SEED)), _SHINGLE_BATCH_SIZE
        ):
            bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(
                -1, 64
            )
            bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
        majority_bits[index] = bit_votes > 0
    return pa.array(np.packbits(majority_bits).view(">i8").astype(np.int64))


def _find_component_roots(tiles: pa.Array, max_distance: int) -> pa.Array:
    """Verify the candidate pairs in each tile and map each fingerprint to the smallest in its tile-local component."""
    fingerprints = tiles.flatten().to_numpy()
    sizes = tiles.value_lengths().to_numpy()
    indices = np.arange(len(fingerprints))
    n_following = np.repeat(sizes_to_offsets(sizes)[1:], sizes) - indices - 1
    left = np.repeat(indices, n_following)
    right = concat_ranges(indices + 1, n_following)
    is_match = (
        np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
        <= max_distance
    )
    return list_array(
        fingerprints[
            local_connected_components(len(indices), left[is_match], right[is_match])
        ],
        sizes,
    )
