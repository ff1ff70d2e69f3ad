"""Mix sources according to target weights, sampling an exact word budget from each.

Each source is repeated for as many full epochs as fit in its budget. To fill the remainder, its documents are
ordered by a seeded hash and selected until the running total reaches the budget. Running totals come from one
range sort with evenly sized partitions, so a source that dominates the corpus is spread across most tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    spark_partition_id,
    split,
    try_element_at,
    when,
    xxhash64,
)

from dockledger.llm.frames import (
    WORD_PATTERN,
    to_keyed_rows,
    deduplicate_by_key,
    row_key,
    store,
    null_to_empty,
    unpack_rows,
)
from dockledger.operators.columns import named
from dockledger.operators.ordering import with_running_total

_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing the sources of a corpus.

    `weights` is either a mapping by source name, where unlisted sources get weight zero, or a sequence cycled
    over the sources in code point order, nulls last. The total budget is `total_share` times the corpus word count.
    Each source is capped at `most_epochs` epochs, and any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    most_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.most_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and none of its numbers may be negative"
            )


def plan_mix(
    documents: DataFrame,
    config: MixConfig,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each document's id, word count (`size`), words `taken`, and its source's `source_size` and `target`.

    Within a source, `taken` sums to the rounded target, and at most one document is partially sampled.
    Null and empty texts have size zero, long texts are counted in full, and null is a valid source. Duplicate
    rows count once per occurrence, and ids may be null. Other columns affect only the random order. The result
    is deterministic for given rows and seed, regardless of partitioning. Empty input returns an empty result.
    """
    plan = _build_mix_plan(
        documents, config, named(id_column), text_column, source_column
    )
    return plan.select(
        col("label").alias(id_column),
        "size",
        "source_size",
        "target",
        "taken",
        "source",
    )


def mix_documents(
    documents: DataFrame,
    config: MixConfig,
    *,
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Build the corpus described by `plan_mix`, with one row per sampled copy of a document and all its columns.

    The document that exhausts a budget is truncated after the last word that fits. Documents with no words are dropped.
    """
    plan = _build_mix_plan(
        documents, config, row_key(documents), text_column, source_column
    )
    sampled = store(
        plan.filter(col("taken") > 0).select(col("label").alias("key"), "size", "taken")
    )
    words_left = explode(sequence("taken", lit(1), -col("size")))
    copies = (
        deduplicate_by_key(to_keyed_rows(documents))
        .join(sampled, "key")
        .withColumn("words_left", words_left)
    )
    text = col("row")[text_column]
    truncated_text = array_join(
        F.slice(split(text, _WORD_END_PATTERN), 1, col("words_left").cast("int")), ""
    )
    return unpack_rows(
        copies,
        {
            text_column: when(
                col("words_left") < col("size"), truncated_text
            ).otherwise(text)
        },
    )


def _build_mix_plan(
    documents: DataFrame,
    config: MixConfig,
    label: Column,
    text_column: str,
    source_column: str,
) -> DataFrame:
    document_sizes = store(
        documents.select(
            label.alias("label"),
            named(source_column).alias("source"),
            regexp_count(null_to_empty(text_column), lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
            xxhash64(lit(config.seed), row_key(documents)).alias("draw"),
        )
    )
    targets = store(
        _compute_source_targets(document_sizes, config).withColumnRenamed(
            "source", "of_source"
        )
    )
    # The input partition id only breaks ties between identical rows, which are interchangeable.
    sort_keys = [asc_nulls_last("source"), "draw", "label", "split"]
    running_totals = with_running_total(
        document_sizes.withColumn("split", spark_partition_id()), sort_keys, "size"
    )

    budget = F.round("target").cast("bigint")
    epoch_size = greatest("source_size", lit(1))
    words_before = col("running_total") - col("size") - col("source_start")
    partial_epoch_words = least(
        "size", greatest(budget % epoch_size - words_before, lit(0))
    )
    sampled_words = (
        call_function("div", budget, epoch_size) * col("size") + partial_epoch_words
    )
    return running_totals.join(
        targets, col("source").eqNullSafe(col("of_source"))
    ).withColumn("taken", sampled_words)


def _compute_source_targets(document_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's word count, the total word count of all preceding sources, and its target."""
    totals = document_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = with_running_total(totals, [asc_nulls_last("source")], "source_size")
    weight = _source_weight(config.weights)
    capacity = (col("source_size") * config.most_epochs).cast("double")

    # Water-filling: increase the words per unit of weight until no additional source reaches its capacity.
    words_per_weight, prev_n_exhausted = 0.0, -1
    while True:
        is_exhausted = weight * words_per_weight >= capacity
        unassigned = F.max("grand_total") * config.total_share - F.sum(
            when(is_exhausted, capacity).otherwise(0)
        )
        stats = sources.agg(
            count_if(is_exhausted), unassigned, F.sum(when(~is_exhausted, weight))
        )
        n_exhausted, remaining_words, remaining_weight = stats.first()
        if n_exhausted <= prev_n_exhausted or not remaining_weight:
            break
        words_per_weight = remaining_words / remaining_weight
        prev_n_exhausted = n_exhausted

    start = col("running_total") - col("source_size")
    target = least(capacity, weight * words_per_weight)
    return sources.select(
        "source", "source_size", start.alias("source_start"), target.alias("target")
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return lit([float(weight) for weight in weights])[
            (col("position") - 1) % len(weights)
        ]
    by_name = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    names = lit(list(by_name)).cast("array<string>")
    values = lit(list(by_name.values()))
    configured_weight = coalesce(
        try_element_at(map_from_arrays(names, values), "source"), lit(0.0)
    )
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        configured_weight
    )
