"""Group operations that reduce map-side first, so no single task receives every row of a hot key."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    grouping_id,
    lit,
    when,
)

from dockledger.functions import ColumnOrName


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the first `count` rows of each group by `order`, numbered from 1 in column `rank`.

    Spark also applies the limit before the shuffle, so each task writes at most `count` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(col(rank) <= count)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    return top_per_group(rows, keys, order, 1, "_rank").drop("_rank")


def drop_duplicates_within_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch without a shuffle. Intended for streams, which have no partial distinct."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)


def aggregate_with_subtotals(
    rows: DataFrame, levels: Mapping[str, Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate several grouping sets in one pass. `levels` maps level names to grouping keys, finest first.

    The level column distinguishes rolled-up keys from actual nulls. A grand total level (no keys) returns a row
    even for empty input. An all-null padding row is added to ensure this, so the measures must ignore nulls.
    """
    keys = list(next(iter(levels.values())))

    def get_grouping_id(level_keys: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in level_keys
        )

    level = coalesce(
        *(when(grouping_id() == get_grouping_id(k), name) for name, k in levels.items())
    )
    include_group = bool_or("_is_input") | (grouping_id() == get_grouping_id([]))
    padding = rows.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias("_is_input")
    )
    totals = (
        rows.withColumn("_is_input", lit(True))
        .unionByName(padding, allowMissingColumns=True)
        .groupingSets([list(level_keys) for level_keys in levels.values()], *keys)
        .agg(*measures, level.alias("level"), include_group.alias("_is_wanted"))
    )
    return totals.filter("_is_wanted").select(
        "level", *totals.drop("level", "_is_wanted").columns
    )


def with_every_label(counts: DataFrame, key: str, labels: Sequence[str]) -> DataFrame:
    """Return one row of counts per label, filling missing labels with zeros."""
    all_labels = counts.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias(key)
    )
    return all_labels.join(counts, key, "left").fillna(0)
