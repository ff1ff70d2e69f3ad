"""Exact substring deduplication (Lee et al., 2022) by merging Burrows-Wheeler transforms (BWTs).

A corpus-wide index does not fit in memory, so the corpus is partitioned such that equal windows stay together:

1. Each window gets an anchor (a minimizer): the minimum hash of the shorter substrings it contains. Equal windows
   have equal anchors. Consecutive windows with the same anchor form a chunk.
2. Chunks whose anchor occurs only once contain no duplicates and are dropped. Identical chunks are deduplicated.
3. The remaining chunks are bucketed by anchor. Each bucket builds one BWT per shard and merges them, and the
   common prefix lengths from the merge identify the duplicate windows.
4. Chunks of a skewed anchor, one too large for a bucket, are processed recursively with a longer anchor. The
   longest anchor is the whole window, which eliminates the skew.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    decode,
    encode,
    floor,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from dockledger.llm.arrays import (
    ODD_MULTIPLIER,
    binary_array,
    find_covered_spans,
    dictionary_encode,
    differs_from_previous,
    flatten_to_bytes,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    mix_bits,
    split_by_weight,
    split_words,
    hash_strings,
    struct_array,
)
from dockledger.llm.frames import (
    bind,
    to_keyed_rows,
    map_texts,
    deduplicate_by_key,
    store,
    unpack_rows,
)
from dockledger.llm.suffixes import (
    burrows_wheeler,
    merge_transforms,
    find_repeated_intervals,
)
from dockledger.operators.columns import prevent_filter_pushdown
from dockledger.operators.joins import prepare_for_skew_join

_CHUNKS_SCHEMA = "array<struct<offset: int, length: int, anchor: bigint, digest: bigint, periodic: boolean>>"
_CHUNK_KEYS = ["anchor", "digest"]
_WINDOWS_PER_CHUNK = 1024
_WINDOW_BATCH_SIZE = 1 << 14
_WORD_HASH_BYTES = 4

# Matches leading UTF-8 continuation bytes or a truncated trailing multi-byte sequence.
_PARTIAL_UTF8_PATTERN = r"\A[\x80-\xBF]+|(?:[\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """`window` is the minimum duplicate length in bytes. The other fields limit task size without affecting results."""

    window: int = 400
    shard_bytes: int = 60_000
    bucket_bytes: int = 200_000
    crowded_bytes: int = 1_000_000

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("window must be at least one byte")

    @property
    def anchor_lengths(self) -> list[int]:
        return sorted(
            {max(self.window * percent // 100, 1) for percent in (32, 90, 100)}
        )


def find_duplicate_spans(
    documents: DataFrame,
    config: SubstringDedupConfig = SubstringDedupConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    passage_words: int | None = None,
) -> DataFrame:
    """Return each document's id, `n_bytes`, maximal duplicate `spans` (start, end) and remaining bytes (`kept`).

    A byte of the UTF-8 text is a duplicate if a window covering it also occurs at another position, in the same
    document or any other. All occurrences are marked, including the first, so duplicate rows match each other.
    Null text is treated as empty, texts shorter than the window have no spans, and long texts are not truncated.
    Ids may be null or non-unique, other columns are ignored, and empty input produces empty output.

    A passage of many short words can be shorter than a window. Setting `passage_words` adds a `passages` column:
    the maximal spans, in word offsets, covered by duplicate n-grams of that many words, ignoring whitespace.
    Words are compared by 32-bit hash, so no passage is missed and about one in 10^9 is one word too long.
    """
    return _with_duplicate_spans(documents, text_column, config, passage_words).select(
        col("row")[id_column].alias(id_column),
        octet_length("data").cast("bigint").alias("n_bytes"),
        "spans",
        _concat_segments(_retained_segments()).cast("binary").alias("kept"),
        *(["passages"] if passage_words else []),
    )


def remove_duplicate_spans(
    documents: DataFrame,
    config: SubstringDedupConfig = SubstringDedupConfig(),
    *,
    text_column: str = "text",
    only: Callable[[Column], Column] = lambda span_text: lit(True),
) -> DataFrame:
    """Remove the spans reported by `find_duplicate_spans`, along with any character split by a span boundary.

    A span is removed only if its text satisfies the `only` predicate. Documents reduced to whitespace are dropped.
    Documents without spans, including those with null text, and all other columns are unchanged.
    """

    def filter_spans(data: Column) -> Column:
        return F.filter(
            "spans",
            lambda span: only(
                _slice_bytes(data, span["start"], span["end"]).cast("string")
            ),
        )

    has_no_spans = size("spans") == 0
    deduplicated_text = _concat_segments(
        F.transform(_retained_segments(), _trim_partial_utf8)
    )
    text = when(has_no_spans, col("row")[text_column]).otherwise(deduplicated_text)
    with_spans = _with_duplicate_spans(documents, text_column, config).withColumn(
        "spans", bind(col("data"), filter_spans)
    )
    rows = with_spans.select("row", "spans", prevent_filter_pushdown(text=text))
    return unpack_rows(
        rows.filter(has_no_spans | col("text").rlike(r"\S")), {text_column: col("text")}
    )


def _with_duplicate_spans(
    documents: DataFrame,
    text_column: str,
    config: SubstringDedupConfig,
    passage_words: int | None = None,
) -> DataFrame:
    keyed = to_keyed_rows(documents)
    data = coalesce(col("row")[text_column], lit("")).cast("binary").alias("data")
    strings = keyed.select("key", data, lit(1).alias("copies"))
    ranges_by_column = {
        "spans": _find_duplicate_ranges(strings, config.anchor_lengths, config)
    }
    if passage_words:
        ranges_by_column["passages"] = _find_duplicate_word_ranges(
            strings, replace(config, window=passage_words * _WORD_HASH_BYTES)
        )
    for name, ranges in ranges_by_column.items():
        keyed = keyed.join(store(_aggregate_spans(ranges, name)), "key", "left")
    return keyed.select(
        "row", data, *(coalesce(name, array()).alias(name) for name in ranges_by_column)
    )


def _find_duplicate_word_ranges(
    strings: DataFrame, config: SubstringDedupConfig
) -> DataFrame:
    """Run `_find_duplicate_ranges` on each string's word hashes and return the ranges as word offsets."""
    hashed = store(
        strings.withColumn("data", map_texts(_hash_words, "binary", col("data")))
    )
    return _find_duplicate_ranges(hashed, config.anchor_lengths, config).withColumns(
        {
            "start": ceil(col("start") / _WORD_HASH_BYTES),
            "end": floor(col("end") / _WORD_HASH_BYTES),
        }
    )


def _hash_words(texts: pa.Array) -> pa.Array:
    words, word_counts = split_words(texts)
    distinct_words, codes = dictionary_encode(words)
    hashes = hash_strings(distinct_words).astype(f"<u{_WORD_HASH_BYTES}")[codes]
    return binary_array(
        hashes.view(np.uint8), sizes_to_offsets(word_counts) * _WORD_HASH_BYTES
    ).cast(pa.binary())


def _find_duplicate_ranges(
    strings: DataFrame, anchor_lengths: Sequence[int], config: SubstringDedupConfig
) -> DataFrame:
    """Return possibly overlapping (key, start, end) ranges covering the duplicate bytes of (key, data, copies) rows."""
    anchor_length, *remaining_lengths = anchor_lengths
    candidates = _find_candidate_chunks(strings, anchor_length, config.window)
    chunks = _deduplicate_chunks(strings, candidates, config.crowded_bytes)
    is_skewed = col("crowded") & lit(bool(remaining_lengths))
    total_bytes, skewed_count = chunks.agg(
        F.sum(when(~is_skewed, col("length"))), count_if(is_skewed)
    ).first()

    ranges = (
        chunks.filter(~is_skewed)
        .withColumn(
            "bucket",
            pmod(
                xxhash64("anchor"), lit((total_bytes or 0) // config.bucket_bytes + 1)
            ),
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _search_bucket(bucket, config),
            "anchor long, digest long, start long, end long",
        )
    )
    if skewed_count:
        skewed_chunks = chunks.filter(is_skewed).select(
            struct(*_CHUNK_KEYS).alias("key"), "data", "copies"
        )
        # Longer anchors yield many overlapping ranges per chunk. Merge them before the join fans them out to every copy.
        merged = _aggregate_spans(
            _find_duplicate_ranges(skewed_chunks, remaining_lengths, config), "spans"
        )
        ranges = ranges.unionByName(merged.select("key.*", inline("spans")))
    absolute_bounds = (
        (col("offset") + col(bound)).alias(bound) for bound in ("start", "end")
    )
    return candidates.join(ranges, _CHUNK_KEYS).select("key", *absolute_bounds)


def _find_candidate_chunks(
    strings: DataFrame, anchor_length: int, window: int
) -> DataFrame:
    """Locate the chunks whose anchor occurs more than once, without shuffling any text."""
    chunk_array = map_texts(
        partial(_split_into_chunks, anchor_length, window), _CHUNKS_SCHEMA, col("data")
    )
    chunks = store(strings.select("key", "copies", inline(chunk_array)))
    occurrences = F.sum(col("copies") + col("periodic").cast("int"))
    repeated_anchors = (
        chunks.groupBy("anchor")
        .agg(occurrences.alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    return store(
        chunks.drop("periodic").join(
            prepare_for_skew_join(repeated_anchors), "anchor", "left_semi"
        )
    )


def _deduplicate_chunks(
    strings: DataFrame, candidates: DataFrame, skew_threshold_bytes: int
) -> DataFrame:
    """Return each distinct chunk with its bytes, its copy count and whether its anchor is skewed (`crowded`)."""
    first_occurrence = F.min(struct("key", "offset", "length")).alias("first")
    chunk_counts = candidates.groupBy(_CHUNK_KEYS).agg(
        F.sum("copies").alias("copies"), first_occurrence
    )
    distinct_chunks = store(chunk_counts.select(*_CHUNK_KEYS, "copies", "first.*"))
    skew_flags = distinct_chunks.groupBy("anchor").agg(
        (F.sum("length") > skew_threshold_bytes).alias("crowded")
    )
    chunks_by_key = (
        distinct_chunks.join(prepare_for_skew_join(skew_flags), "anchor")
        .groupBy("key")
        .agg(
            collect_list(
                struct(*_CHUNK_KEYS, "copies", "crowded", "offset", "length")
            ).alias("pieces")
        )
    )

    def attach_chunk_bytes(data: Column) -> Column:
        return F.transform(
            "pieces",
            lambda c: c.withField(
                "data", substring(data, c["offset"] + 1, c["length"])
            ),
        )

    source_strings = deduplicate_by_key(strings.select("key", "data")).join(
        chunks_by_key, "key"
    )
    return store(
        source_strings.select(inline(bind(col("data"), attach_chunk_bytes))).drop(
            "offset"
        )
    )


def _compute_window_anchors(
    data: np.ndarray, anchor_length: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether the anchor occurs at the start of the window."""
    span = 8 if anchor_length >= 8 else 1
    hashes = mix_bits(
        np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=(1,)).astype(
            np.uint64
        )
    )
    while span < anchor_length:
        step = min(span, anchor_length - span)
        hashes = hashes[:-step] * np.uint64(ODD_MULTIPLIER + 2 * span) + hashes[step:]
        span = span + step
    min_hashes = hashes
    while span < window:
        step = min(span - anchor_length + 1, window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    return min_hashes, min_hashes == hashes[: len(min_hashes)]


def _split_into_chunks(anchor_length: int, window: int, texts: pa.Array) -> pa.Array:
    data, offsets = flatten_to_bytes(texts)
    padded = np.pad(data, (0, window))
    blocks = (
        padded[i : i + _WINDOW_BATCH_SIZE + window - 1]
        for i in range(0, len(data) + 1, _WINDOW_BATCH_SIZE)
    )
    anchors, starts_with_anchor = map(
        np.concatenate,
        zip(
            *(_compute_window_anchors(block, anchor_length, window) for block in blocks)
        ),
    )

    is_run_start = differs_from_previous(anchors)
    is_run_start[offsets] = True
    run_bounds = np.flatnonzero(is_run_start)
    text_indices = np.searchsorted(offsets, run_bounds[:-1], "right") - 1
    run_ends = np.minimum(run_bounds[1:], offsets[text_indices + 1] - window + 1)
    chunks_per_run = np.maximum(
        -((run_bounds[:-1] - run_ends) // _WINDOWS_PER_CHUNK), 0
    )
    starts = (
        np.repeat(run_bounds[:-1], chunks_per_run)
        + concat_ranges(0, chunks_per_run) * _WINDOWS_PER_CHUNK
    )
    last_windows = (
        np.minimum(starts + _WINDOWS_PER_CHUNK, np.repeat(run_ends, chunks_per_run)) - 1
    )
    text_indices = np.repeat(text_indices, chunks_per_run)

    # Two windows in a chunk can be equal only if the anchor leaves the sliding window and another occurrence replaces it.
    anchor_exits = np.flatnonzero(starts_with_anchor)
    periodic = np.searchsorted(anchor_exits, last_windows) > np.searchsorted(
        anchor_exits, starts
    )
    view = memoryview(padded)
    digests = [
        xxhash.xxh3_64_intdigest(view[a : b + window])
        for a, b in zip(starts.tolist(), last_windows.tolist())
    ]
    chunks = struct_array(
        offset=(starts - offsets[text_indices]).astype(np.int32),
        length=(last_windows - starts + window).astype(np.int32),
        anchor=anchors[starts].view(np.int64),
        digest=np.array(digests, np.uint64).view(np.int64),
        periodic=periodic,
    )
    return list_array(chunks, np.bincount(text_indices, minlength=len(texts)))


def _search_bucket(chunks: pa.Table, config: SubstringDedupConfig) -> pa.Table:
    """Build and merge the BWTs of a bucket's shards, and return each chunk's ranges covered by duplicate windows."""
    # If every chunk of an anchor has multiple copies, the merge adds nothing, so sort those last and omit them from shards.
    anchors = chunks["anchor"].to_numpy()
    needs_search = np.isin(anchors, anchors[chunks["copies"].to_numpy() == 1])
    chunks = chunks.take(np.argsort(~needs_search, kind="stable"))
    data, offsets = flatten_to_bytes(chunks["data"].combine_chunks())
    sizes = np.diff(offsets)
    chunk_offsets = sizes_to_offsets(sizes + 1)

    is_duplicate = np.zeros(chunk_offsets[-1], bool)
    if needs_search.any():
        transforms, positions = [], []
        for shard in split_by_weight(
            sizes[: needs_search.sum()] + 1, config.shard_bytes
        ):
            transform, order = burrows_wheeler(
                data[offsets[shard.start] : offsets[shard.stop]], sizes[shard]
            )
            transforms.append(transform)
            positions.append(order + chunk_offsets[shard.start])
        interleave, lcp = merge_transforms(transforms, config.window)
        ranks, _ = find_repeated_intervals(lcp, config.window)
        is_duplicate[np.concatenate(positions)[interleave[ranks]]] = True
    # Each suffix of a chunk with multiple copies represents several equal suffixes, so it is a repeated interval by itself.
    has_copies = chunks["copies"].to_numpy() > 1
    is_duplicate[
        concat_ranges(
            chunk_offsets[:-1][has_copies], sizes[has_copies] - config.window + 1
        )
    ] = True

    starts, ends = find_covered_spans(is_duplicate, config.window)
    chunk_indices = np.searchsorted(chunk_offsets, starts, "right") - 1
    key_columns = {name: chunks[name].take(chunk_indices) for name in _CHUNK_KEYS}
    return pa.table(
        {
            **key_columns,
            "start": starts - chunk_offsets[chunk_indices],
            "end": ends - chunk_offsets[chunk_indices],
        }
    )


def _aggregate_spans(ranges: DataFrame, output_column: str) -> DataFrame:
    return ranges.groupBy("key").agg(
        _merge_intervals(collect_set(struct("start", "end"))).alias(output_column)
    )


def _merge_intervals(ranges: Column) -> Column:
    """Merge ranges into maximal spans. With starts and ends sorted separately, a start past the previous end is a gap."""

    def build_spans(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        span_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        span_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            span_starts,
            span_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return bind(
        struct(
            sort_array(ranges["start"]).alias("starts"),
            sort_array(ranges["end"]).alias("ends"),
        ),
        build_spans,
    )


def _retained_segments() -> Column:
    starts = array_prepend(col("spans")["end"], lit(0).cast("bigint"))
    ends = array_append(col("spans")["start"], octet_length("data").cast("bigint"))
    return bind(
        col("data"),
        lambda data: zip_with(starts, ends, lambda a, b: _slice_bytes(data, a, b)),
    )


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, start + 1, end - start)


def _trim_partial_utf8(part: Column) -> Column:
    return encode(
        regexp_replace(decode(part, "ISO-8859-1"), _PARTIAL_UTF8_PATTERN, ""),
        "ISO-8859-1",
    )


def _concat_segments(segments: Column) -> Column:
    return array_join(segments.cast("array<string>"), "")
