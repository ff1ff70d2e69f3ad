"""Score documents with an online context-mixing language model trained on the whole corpus.

1. Count the distinct units in all texts, sort them and split them into chunks. This table provides exact counts
   for the longest context. It grows with the corpus and is never collected to the driver.
2. Count the shorter contexts in a single fixed-size hash table.
3. Train mixers in parallel, each on a subset of the chunks, and merge their weights.
4. Compute each unit's code length. Broadcast the most frequent units and hash-partition the rest into buckets.
5. Hash-partition the texts into slices. Each slice looks up corpus-wide counts for its bigrams and code lengths
   for its rare units in the buckets. Requests are deduplicated per slice, so the buckets have no hot keys.
6. Interpolate each word's spelling and bigram probabilities, using the weight that best fits the training texts.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from dockledger.llm.arrays import dictionary_encode
from dockledger.llm.context_mixing import (
    DIGEST,
    WORD,
    BitTrie,
    Network,
    split_into_units,
)
from dockledger.llm.frames import row_key, store, null_to_empty, split_text_batches
from dockledger.llm.vectors import STRIPED_VECTOR_SCHEMA, to_sparse_stripes, sum_vectors
from dockledger.llm.word_pairs import (
    LOOKUP_RESPONSE_SCHEMA,
    LOOKUP_REQUEST_SCHEMA,
    TOTALS_SCHEMA,
    INTERPOLATION_ODDS,
    TokenizedSlice,
    answer,
    assign_buckets,
    hash_units,
)
from dockledger.operators.columns import named
from dockledger.operators.joins import prepare_for_skew_join
from dockledger.operators.ordering import number_rows


@dataclass(frozen=True)
class ModelSizeConfig:
    """Memory limits. The hash table (2 ** table_bits slots) and the top `common_units` units are broadcast."""

    table_bits: int = 22
    common_units: int = 1 << 17
    chunk_units: int = 4096
    chunks_per_learner: int = 16
    slice_bytes: int = 4 << 20


def score_documents(
    documents: DataFrame,
    held_out: Column | None = None,
    size: ModelSizeConfig = ModelSizeConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on all documents except those where `held_out` is true, then score every document.

    Returns one row per document with its id, `held_out`, `score` (log10 probability under the model) and
    `bits_per_byte` of the text as the model encodes it. `base_score` is a baseline log10 probability from unigram
    counts with add-one smoothing. `n_tokens` counts the document's words plus an end token, `n_known` counts how
    many of those were seen in training, and `train_tokens` is the total number of training tokens.

    A null or empty text has only the end token. Long texts and words are not truncated. Duplicate rows are
    trained on and scored once per occurrence. Ids may be null, other columns are ignored, and empty input
    returns an empty result. Without training data, each byte costs eight bits.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    rows = documents.select(
        named(id_column), is_held_out, null_to_empty(text_column)
    ).toDF("id", "held_out", "text")
    units = _count_units(rows)
    is_word = _is_unit_type(WORD, DIGEST)
    count = col("count")
    n_units, n_words, n_distinct_words = units.agg(
        F.count("*"),
        zeroifnull(F.sum(when(is_word, count))),
        count_if(is_word & (count > 0)),
    ).first()
    n_end_tokens, n_bytes = rows.agg(
        count_if(~col("held_out")), zeroifnull(F.sum(octet_length("text") + 1))
    ).first()
    code_lengths = _compute_code_lengths(units, n_units, size)
    totals = store(
        _aggregate_document_totals(
            rows,
            code_lengths,
            n_end_tokens,
            n_bytes // size.slice_bytes + 1,
            size.common_units,
        )
    )
    bits = col("bits")[_select_interpolation_odds_index(totals)]

    train_tokens = n_words + n_end_tokens
    log_normalizer = math.log10(
        train_tokens + n_distinct_words + (n_end_tokens > 0) + 1
    )
    return totals.select(
        col("id").alias(id_column),
        "held_out",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (col("log_count") - col("n_tokens") * log_normalizer).alias("base_score"),
        (-bits * math.log10(2)).alias("score"),
        (bits / col("n_bytes")).alias("bits_per_byte"),
    )


def _is_unit_type(*unit_types: bytes) -> Column:
    return substring("unit", 1, 1).isin(*unit_types)


def _count_units(rows: DataFrame) -> DataFrame:
    """Return (unit, count) for every distinct unit. Units that occur only in held-out texts have count zero."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_training = ~batch["held_out"].to_numpy(zero_copy_only=False)
            for part in split_text_batches(batch["text"]):
                units, codes, text_indices = split_into_units(batch["text"][part])
                counts = np.bincount(
                    codes[is_training[part][text_indices]], minlength=len(units)
                )
                yield pa.record_batch(
                    {"unit": units.cast(pa.binary()), "count": counts}
                )

    partial_counts = rows.select("held_out", "text").mapInArrow(
        count_batches, "unit binary, count bigint"
    )
    return store(partial_counts.groupBy("unit").agg(F.sum("count").alias("count")))


def _compute_code_lengths(
    units: DataFrame, n_units: int, size: ModelSizeConfig
) -> DataFrame:
    """Train the model and return (unit, count, bits) for every unit."""
    chunks = _build_sorted_chunks(units, size.chunk_units)
    context_counts = units.sparkSession.sparkContext.broadcast(
        _count_contexts(chunks, size.table_bits)
    )
    network = _train_network(
        chunks,
        context_counts,
        learners=n_units // (size.chunk_units * size.chunks_per_learner) + 1,
    )

    def score_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries, trie in _iter_tries(batches):
            bits = trie.unit_bits(network.predict(trie, context_counts.value))
            yield pa.record_batch(
                {
                    "unit": entries.field("unit"),
                    "count": entries.field("count"),
                    "bits": bits,
                }
            )

    code_lengths = store(
        chunks.repartition("chunk").mapInArrow(
            score_units, "unit binary, count bigint, bits double"
        )
    )
    context_counts.unpersist()
    return code_lengths


def _build_sorted_chunks(units: DataFrame, chunk_units: int) -> DataFrame:
    """Return one row per chunk of sorted units, with the corpus-wide counts of its border nodes."""

    def count_border_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, entries in zip(batch["chunk"].to_pylist(), batch["entries"]):
                trie = _build_trie(entries.values)
                nodes, node_keys = trie.border()
                columns = [
                    np.full(len(nodes), chunk),
                    nodes,
                    node_keys,
                    *trie.seen[:, nodes].astype(np.float64),
                ]
                yield pa.record_batch(
                    columns, ["chunk", "node", "name", "zeros", "ones"]
                )

    chunks = store(
        number_rows(units, ["unit"], "position")
        .groupBy(call_function("div", col("position"), lit(chunk_units)).alias("chunk"))
        .agg(sort_array(collect_list(struct("unit", "count"))).alias("entries"))
    )
    local_counts = store(
        chunks.mapInArrow(
            count_border_nodes,
            "chunk bigint, node bigint, name bigint, zeros double, ones double",
        )
    )
    global_counts = local_counts.groupBy("name").agg(
        F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")
    )
    borders = (
        local_counts.drop("zeros", "ones")
        .join(prepare_for_skew_join(global_counts), "name")
        .groupBy("chunk")
        .agg(collect_list(struct("node", "zeros", "ones")).alias("border"))
    )
    return store(
        chunks.join(borders, "chunk", "left").withColumn(
            "border", coalesce("border", array())
        )
    )


def _build_trie(entries: pa.StructArray) -> BitTrie:
    return BitTrie(entries.field("unit"), entries.field("count").to_numpy())


def _iter_tries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.StructArray, BitTrie]]:
    for batch in batches:
        for entries, border in zip(batch["entries"], batch["border"]):
            trie = _build_trie(entries.values)
            nodes, zeros, ones = (field.to_numpy() for field in border.values.flatten())
            trie.seen_anywhere[:, nodes] = zeros, ones
            yield entries.values, trie


def _count_contexts(chunks: DataFrame, table_bits: int) -> np.ndarray:
    """Count the zero and one bits that follow each hash slot's contexts across all training texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context_counts = np.zeros(2 << table_bits)
        for _, trie in _iter_tries(batches):
            bits, nodes = np.nonzero(trie.seen)
            counts = trie.seen[bits, nodes]
            for slots in trie.slots(table_bits):
                np.add.at(context_counts, 2 * slots[nodes] + bits, counts)
        yield to_sparse_stripes(context_counts)

    return (
        sum_vectors(
            chunks.mapInArrow(count_partition, STRIPED_VECTOR_SCHEMA), 2 << table_bits
        )
        .astype(np.float32)
        .reshape(-1, 2)
    )


def _train_network(
    chunks: DataFrame, context_counts: Broadcast, learners: int
) -> Network:
    def train_learner(group: pa.Table) -> pa.Table:
        learner = Network()
        for _, trie in _iter_tries(group.sort_by("turn").to_batches()):
            learner.learn(trie, context_counts.value)
        return pa.table(to_sparse_stripes(learner.evidence()))

    assigned_chunks = chunks.withColumns(
        {"learner": col("chunk") % learners, "turn": xxhash64("chunk")}
    )
    network = Network()
    evidence = sum_vectors(
        assigned_chunks.groupBy("learner").applyInArrow(
            train_learner, STRIPED_VECTOR_SCHEMA
        ),
        network.evidence().size,
    )
    if evidence.any():
        network.adopt(evidence)
    return network


def _aggregate_document_totals(
    rows: DataFrame,
    code_lengths: DataFrame,
    n_end_tokens: int,
    n_slices: int,
    common_units: int,
) -> DataFrame:
    """Return id, held_out and the `TOTALS_SCHEMA` columns per document, using as many buckets as slices."""
    top_units = (
        code_lengths.filter(col("count") > 1)
        .orderBy(desc("count"), "unit")
        .limit(common_units)
    )
    broadcast_units = rows.sparkSession.sparkContext.broadcast(
        top_units.toArrow().combine_chunks()
    )

    def bucket_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = hash_units(batch["unit"])
            columns = [
                assign_buckets(keys, n_slices),
                keys.view(np.int64),
                batch["bits"],
            ]
            yield pa.record_batch(columns, ["bucket", "key", "bits"])

    # Both passes reuse the same shuffle output, so each text is shuffled only once.
    distinct = _collapse_duplicates(rows)
    sliced = (
        distinct.withColumn("slice", pmod(xxhash64("key"), lit(n_slices)))
        .drop("key")
        .groupBy("slice")
    )
    requests = sliced.applyInArrow(
        lambda slice_rows: TokenizedSlice(slice_rows, broadcast_units.value).ask(
            n_slices
        ),
        LOOKUP_REQUEST_SCHEMA,
    )
    buckets = code_lengths.mapInArrow(
        bucket_units, "bucket bigint, key bigint, bits double"
    ).groupBy("bucket")
    responses = (
        requests.groupBy("bucket")
        .cogroup(buckets)
        .applyInArrow(answer, LOOKUP_RESPONSE_SCHEMA)
        .groupBy("slice")
    )
    schema = StructType(
        [
            *distinct.select("id", "held_out", "copies").schema,
            *StructType.fromDDL(TOTALS_SCHEMA),
        ]
    )
    totals = sliced.cogroup(responses).applyInArrow(
        lambda slice_rows, slice_responses: TokenizedSlice(
            slice_rows, broadcast_units.value
        ).add_up(slice_responses, n_end_tokens),
        schema,
    )
    return totals.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


def _collapse_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate each batch and add `key` and `copies`, so that heavily duplicated rows do not skew a slice."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices, copies = np.unique(
                dictionary_encode(batch["key"])[1],
                return_index=True,
                return_counts=True,
            )
            distinct = (
                batch if len(first_indices) == len(batch) else batch.take(first_indices)
            )
            yield distinct.append_column("copies", pa.array(copies))

    keyed = rows.withColumn("key", row_key(rows))
    return keyed.mapInArrow(
        deduplicate_batches,
        StructType([*keyed.schema, *StructType.fromDDL("copies bigint")]),
    )


def _select_interpolation_odds_index(totals: DataFrame) -> int:
    """Return the index into `INTERPOLATION_ODDS` that minimizes the total code length of the training texts."""
    lengths = (
        zeroifnull(F.sum(col("bits")[index]))
        for index in range(len(INTERPOLATION_ODDS))
    )
    return int(np.argmin(totals.filter(~col("held_out")).agg(*lengths).first()))
