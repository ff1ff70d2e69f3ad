"""Find near-duplicate embeddings by counting collisions on sorted projections (QALSH; Huang et al., 2015).

Unit vectors are sorted along many random directions. A vector collides with a query wherever it falls in
a window centred on the query. Only pairs with enough collisions have their cosine similarity checked.

A window always holds a fixed fraction of the rows, so counting over a whole table would be quadratic. Vectors
are therefore first hashed into small cells with random-hyperplane LSH, over several independent rounds.
The number of rounds and the minimum collision count are both derived from the target recall.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    count,
    exists,
    explode,
    first,
    forall,
    get,
    lit,
    size,
    when,
)

from dockledger.llm.arrays import list_array
from dockledger.llm.frames import row_key, store
from dockledger.llm.linking import (
    TILE_KEYS,
    assign_tiles,
    local_connected_components,
    assign_groups,
)
from dockledger.operators.columns import named, pick
from dockledger.operators.joins import prepare_for_skew_join

# Window half-width, in standard deviations of the projected distance between two vectors at the threshold.
_WINDOW_DEVIATIONS = 1.5
_ROUNDING_TOLERANCE = 1e-9
_LINK_SCHEMA = "node binary, n_links bigint, root binary"


@dataclass(frozen=True)
class CollisionSearch:
    """Search parameters. `recall` is the probability of finding a pair at the threshold; it is higher for closer pairs.

    `dealings_at_once` is the number of LSH rounds, and thus vector copies, per shuffle. It does not affect results.
    """

    threshold: float = 0.95
    recall: float = 0.999
    projections: int = 32
    cell_rows: int = 512
    block_rows: int = 1024
    dealings_at_once: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")

    @property
    def half_window(self) -> float:
        return (
            _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.threshold) + _ROUNDING_TOLERANCE
        )

    @property
    def least_collisions(self) -> int:
        """The highest collision cutoff that uses at most half the false-negative budget for a pair at the threshold."""
        n = self.projections
        p = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= (1 - self.recall) / 2 for cdf in accumulate(pmf))

    def dealing_shape(self, n_vectors: int) -> tuple[int, int]:
        """Return (LSH rounds, hyperplanes per round) that keep cells small within half the false-negative budget."""
        n_planes = math.ceil(math.log2(max(n_vectors / self.cell_rows, 1)))
        miss_prob = 1 - (1 - math.acos(self.threshold) / math.pi) ** n_planes
        return (
            math.ceil(math.log((1 - self.recall) / 2, miss_prob)) if miss_prob else 1
        ), n_planes

    def directions(self, dimension: int, *shape: int) -> np.ndarray:
        return np.random.default_rng([self.seed, len(shape)]).standard_normal(
            (*shape, dimension)
        )


def cluster_embeddings(
    embeddings: DataFrame,
    search: CollisionSearch = CollisionSearch(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each vector's id, `n_links`, `component_id` (the smallest id in its connected component) and `kept` flag.

    Two rows are linked only if their cosine similarity, in double precision, meets the threshold. A vector that is
    null, empty or zero, or has a null or non-finite element, is never linked; nor are vectors of different
    dimensions. Identical vectors and duplicate rows are always linked, and each gets an output row. A null id is the
    `component_id` only if the component has no other id. Other columns are ignored; empty input gives empty output.
    """
    rows = embeddings.select(named(id_column), named(vector_column)).toDF(
        "id", "vector"
    )
    rows = rows.withColumn(
        "node", when(_is_finite_nonzero(col("vector")), row_key(rows.select("vector")))
    )
    copies = count("*").alias("copies")
    distinct = store(
        rows.dropna(subset="node")
        .groupBy("node")
        .agg(first("vector").alias("vector"), copies)
    )
    links = _find_similarity_links(distinct, search)

    degrees = (
        links.select("node", "n_links")
        .union(distinct.select("node", col("copies") - 1))
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    ids = store(rows.select("id", "node"))
    components = assign_groups(
        ids.dropna(subset="node"), pick(links, source="node", target="root")
    )
    return (
        components.join(prepare_for_skew_join(degrees), "node")
        .select("id", "n_links", "component_id")
        .union(ids.filter(col("node").isNull()).select("id", lit(0), "id"))
        .withColumn("kept", col("id").eqNullSafe(col("component_id")))
        .withColumnRenamed("id", id_column)
    )


def count_collisions(
    queries: np.ndarray, targets: np.ndarray, search: CollisionSearch
) -> np.ndarray:
    """For each (query, target) pair of unit vectors, count the projections with the target in the query's window."""
    directions = search.directions(queries.shape[1], search.projections)
    counts = np.zeros(
        (len(queries), len(targets)), np.min_scalar_type(search.projections)
    )
    rank = np.empty(len(targets), np.min_scalar_type(len(targets)))
    for centres, values in zip(directions @ queries.T, directions @ targets.T):
        order = np.argsort(values)
        rank[order] = np.arange(len(order))
        start = np.searchsorted(
            values[order], centres - search.half_window, "left"
        ).astype(rank.dtype)
        end = np.searchsorted(
            values[order], centres + search.half_window, "right"
        ).astype(rank.dtype)
        # Ranks are unsigned, so a rank below the window wraps around and one comparison checks both bounds.
        counts += rank - start[:, None] < (end - start)[:, None]
    return counts


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def _find_similarity_links(distinct: DataFrame, search: CollisionSearch) -> DataFrame:
    """Return (node, n_links, root): a vector's link count and local component root in each tile where it has links."""
    n_rounds, n_planes = search.dealing_shape(distinct.count())

    @arrow_udf("array<bigint>")
    def hash_to_cells(vectors: pa.Array) -> pa.Array:
        dimensions = vectors.value_lengths().to_numpy()
        cells = np.empty((len(vectors), n_rounds), np.int64)
        for dimension in np.unique(dimensions):
            normalized = _normalize_vectors(vectors.filter(dimensions == dimension))
            sign_bits = (
                np.tensordot(
                    normalized, search.directions(dimension, n_rounds, n_planes), (1, 2)
                )
                > 0
            )
            cells[dimensions == dimension] = sign_bits @ (1 << np.arange(n_planes))
        return list_array(cells.ravel(), np.full(len(vectors), n_rounds))

    def find_links_for_rounds(round_indices: tuple[int, ...]) -> DataFrame:
        members = hashed.withColumn(
            "dealing", explode(lit(list(round_indices)))
        ).select(
            *distinct.columns,
            "dealing",
            F.slice("cells", 1, "dealing").alias("earlier_cells"),
            concat_ws(":", size("vector"), "dealing", get("cells", "dealing")).alias(
                "bucket"
            ),
        )
        tiles = assign_tiles(members, search.block_rows).groupBy(*TILE_KEYS)
        return store(
            tiles.applyInArrow(lambda tile: _link_tile(tile, search), _LINK_SCHEMA)
        )

    hashed = store(distinct.withColumn("cells", hash_to_cells("vector")))
    return reduce(
        DataFrame.union,
        map(find_links_for_rounds, batched(range(n_rounds), search.dealings_at_once)),
    )


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _link_tile(tile: pa.Table, search: CollisionSearch) -> pa.Table:
    tile = tile.sort_by("node")
    normalized = _normalize_vectors(tile["vector"].combine_chunks())
    block = tile["block"].to_numpy()
    low_block, high_block, round_idx = (
        tile[name][0].as_py() for name in ("low_block", "high_block", "dealing")
    )
    queries = np.flatnonzero(block == low_block)
    targets = np.flatnonzero(block == high_block)

    candidates = (
        count_collisions(normalized[queries], normalized[targets], search)
        >= search.least_collisions
    )
    if low_block == high_block:
        candidates = np.triu(candidates, 1)
    query_mask = candidates.any(axis=1)
    target_mask = candidates.any(axis=0)
    queries = queries[query_mask]
    targets = targets[target_mask]
    candidates = candidates[np.ix_(query_mask, target_mask)]

    # Deduplicate across LSH rounds: count a pair only in the first round where it shares a cell.
    cells = (
        tile["earlier_cells"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile), round_idx)
    )
    for earlier_cells in cells.T:
        candidates &= earlier_cells[queries, None] != earlier_cells[targets]
    rows, columns = np.nonzero(
        candidates & (normalized[queries] @ normalized[targets].T >= search.threshold)
    )
    src, dst = queries[rows], targets[columns]

    copies = tile["copies"].to_numpy()
    nodes = tile["node"]
    n_links = (
        np.bincount(src, copies[dst], len(tile))
        + np.bincount(dst, copies[src], len(tile))
    ).astype(np.int64)
    roots = nodes.take(local_connected_components(len(tile), src, dst))
    return pa.table({"node": nodes, "n_links": n_links, "root": roots}).filter(
        n_links > 0
    )
