"""Pack document pieces into fixed-length training sequences without splitting them further.

The whole corpus is treated as one bin-packing problem. Its length histogram has at most `capacity` entries,
which bin completion turns into packing patterns with repeat counts. The pieces are then numbered by length
with a range sort, and each piece's sequence and offset are derived from its row number.
"""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    broadcast,
    call_function,
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from dockledger.llm.bin_completion import MAX_SEARCH_STEPS, Packing, complete_bins
from dockledger.llm.frames import row_hash, store
from dockledger.operators.columns import named
from dockledger.operators.ordering import number_rows
from dockledger.session import create_local_df


def pack_pieces(
    pieces: DataFrame, capacity: int, *, search_steps: int = MAX_SEARCH_STEPS
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` in that sequence, with no gaps between pieces.

    Every `length` must be between 1 and `capacity`; `tokenize_into_pieces` guarantees this even for null, empty
    and long texts. Duplicate rows are packed individually, and a row hash breaks ties between equal lengths.
    Other columns pass through, including nulls, but existing `sequence_id` and `offset` columns are replaced.
    Empty input returns an empty result. `search_steps` limits only the search for a packing with fewer
    sequences; every piece is always placed.
    """
    stored = store(
        pieces.select(
            struct(*map(named, pieces.drop("sequence_id", "offset").columns)).alias(
                "row"
            ),
            col("length").cast("bigint").alias("length"),
            row_hash(pieces).alias("draw"),
            monotonically_increasing_id().alias("number"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(stored.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    ranges = _build_placement_ranges(
        pieces.sparkSession, complete_bins(histogram, capacity, search_steps)
    )

    index_in_range = col("position") - col("first_position")
    sequence_id = col("first_sequence") + index_in_range % col("sequences")
    offset = col("first_offset") + call_function(
        "div", index_in_range, col("sequences")
    ) * col("length")
    placements = (
        number_rows(stored.drop("row"), ["length", "draw", "number"], "position")
        .join(broadcast(ranges), "length")
        .filter((index_in_range >= 0) & (index_in_range < col("places")))
        .select("number", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )
    return stored.join(placements, "number").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame, *, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its concatenated `ids` and `pieces` (offset, length, id) for attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", named(id_column), "ids"))
    )
    return packed.groupBy("sequence_id").agg(
        array_join(sorted_pieces["ids"].cast("array<string>"), "")
        .cast("binary")
        .alias("ids"),
        transform(sorted_pieces, lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _build_placement_ranges(spark: SparkSession, packing: Packing) -> DataFrame:
    """Return one row per distinct length in each pattern. The capacity and search steps bound the row count."""
    ranges, first_sequence = [], 0
    for pattern, n_sequences in packing:
        offset = 0
        for length, count in Counter(pattern).items():
            ranges.append(
                (length, first_sequence, n_sequences, offset, count * n_sequences)
            )
            offset += count * length
        first_sequence += n_sequences

    rows, position = [], 1
    for *fields, n_slots in sorted(ranges):
        rows.append((*fields, n_slots, position))
        position += n_slots
    names = (
        "length",
        "first_sequence",
        "sequences",
        "first_offset",
        "places",
        "first_position",
    )
    return create_local_df(spark, rows, ", ".join(f"{name} bigint" for name in names))
