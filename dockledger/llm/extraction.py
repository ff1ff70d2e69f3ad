"""Extract the main text from web pages using a suffix array over each host's pages.

A host's pages are concatenated into token streams of words and block markers. In the suffix array, n-grams
shared by several distinct pages are adjacent. Blocks covered by these n-grams are removed as boilerplate, and
unique content is kept. Repetition cannot detect reader comments or the menu of a single-page host, so the
remaining blocks are then filtered by their markup.

No task loads a large host in full. Its pages are hash-partitioned into slices, and counts remain exact:

1. Truncated hashes of all n-grams are compared by bucket. An n-gram with a unique truncated hash is in only one slice.
2. Each slice's suffix array counts pages for the remaining n-grams and its local repeats. Buckets sum them by n-gram.
3. N-grams on two or more pages are sent back to the slices that contain them and looked up in every page.

Articles also repeat, as copies and quotations, so the page-count threshold depends on a block's location, and
a body block is removed only if it appears on more pages than the body itself.
"""

import zlib
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StructType

from dockledger.llm.arrays import (
    dictionary_encode,
    differs_from_previous,
    sizes_to_offsets,
    get_parent_indices,
    concat_ranges,
    mix_bits,
    split_words,
    hash_strings,
)
from dockledger.llm.elias_fano import (
    PACKED_SCHEMA,
    pack,
    pack_counts,
    unpack,
    unpack_counts,
)
from dockledger.llm.frames import map_texts, store, null_to_empty
from dockledger.llm.html_blocks import ARTICLE, UNMARKED, extract_visible_blocks
from dockledger.llm.suffixes import (
    find_repeated_intervals,
    suffix_array,
    append_sentinels,
)
from dockledger.operators.columns import named

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_BLOCKS_SCHEMA = "struct<lines: binary, zones: array<tinyint>>"
_RESULT_SCHEMA = (
    "text string, n_chars bigint, repeated_chars bigint, marked_chars bigint"
)
_MIN_PAGES_IN_ARTICLE = 4
_SLICES_PER_BUCKET = 8

# Truncated-hash collisions are resolved by the full n-gram hashes, so this value does not affect results.
_SHORT_HASHES_PER_PAGE = 1 << 14


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for boilerplate detection.

    A repeat has at least `run_tokens` tokens, and a block is removed if repeats cover `covered_share` of it.
    Outside the body, and at the edges of an unmarked or <main> body, two pages suffice regardless of host size.
    In the interior of an unmarked body, repeats must appear on `share_in_body` of the host's pages. In the interior
    of <main>, and anywhere in <article>, the threshold is `share_in_article`.

    A task processes about `slice_pages` pages at a time; this does not affect results.
    """

    run_tokens: int = 6
    covered_share: float = 0.8
    share_in_body: float = 0.5
    share_in_article: float = 0.8
    slice_pages: int = 100

    def __post_init__(self) -> None:
        if self.slice_pages < 1:
            raise ValueError("a slice must hold at least one page")


def extract_main_text(
    pages: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's id, `url`, main `text` (blocks separated by a blank line) and text length `n_chars`.

    `repeated_chars` counts characters removed as repeats, and `marked_chars` those then removed based on markup.
    Null or empty HTML yields empty text, and long pages are not truncated. A page whose URL is null or has no host
    is processed independently. Duplicate rows and pages with the same body all keep their text. Ids may be null,
    other columns are ignored, and empty input yields empty output.
    """
    pages_df = pages.select(
        named(id_column), named(url_column), named(html_column)
    ).toDF("id", "url", "html")
    pages_df = pages_df.withColumn(
        "host", regexp_extract(lower(null_to_empty("url")), _HOST_PATTERN, 1)
    )
    host_sizes_df = pages_df.groupBy("host").agg(F.count("*").alias("host_pages"))
    hosts_df = store(
        host_sizes_df.withColumn(
            "slices", greatest(floor(col("host_pages") / rule.slice_pages), lit(1))
        )
    )

    # All three passes reuse one shuffle, so each page is parsed and shuffled only once.
    slice_id = pmod(xxhash64("id", "url", "html"), coalesce("slices", lit(1)))
    blocks = map_texts(_parse_pages, _BLOCKS_SCHEMA, col("html"))
    pages_by_slice = (
        pages_df.join(hosts_df.filter(col("slices") > 1), "host", "left")
        .select(
            "id",
            "url",
            *hosts_df.columns,
            slice_id.alias("slice"),
            blocks.alias("blocks"),
        )
        .groupBy("host", "slice")
    )
    hashes_df = pages_by_slice.applyInArrow(
        lambda group: _PageSlice(group, rule).short_hashes(),
        _build_exchange_schema("runs") + ", first_rank bigint",
    )
    candidates_by_slice = (
        hashes_df.groupBy("host", "bucket")
        .applyInArrow(_find_duplicate_hashes, _build_exchange_schema("ranks"))
        .groupBy("host", "slice")
    )
    partial_counts_df = pages_by_slice.cogroup(candidates_by_slice).applyInArrow(
        lambda group, candidates: _PageSlice(group, rule).count(candidates),
        _build_exchange_schema("runs", "ranks", "pages"),
    )
    total_counts_df = partial_counts_df.groupBy("host", "bucket").applyInArrow(
        _find_repeated_ngrams, _build_exchange_schema("ranks", "pages")
    )
    repeats_by_slice = total_counts_df.groupBy("host", "slice")
    schema = StructType(
        [
            pages_df.schema["id"],
            pages_df.schema["url"],
            *StructType.fromDDL(_RESULT_SCHEMA),
        ]
    )
    texts_df = pages_by_slice.cogroup(repeats_by_slice).applyInArrow(
        lambda group, repeats: _PageSlice(group, rule).extract(repeats), schema
    )
    return texts_df.withColumnRenamed("id", id_column)


def count_pages_per_ngram(
    stream: np.ndarray, page_indices: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the distinct pages containing the n-gram that starts at each position of a token stream."""
    suffixes, lcp = suffix_array(stream, ngram_size)
    ranks, ngram_ids = find_repeated_intervals(lcp, ngram_size)
    page_counts = np.ones(len(stream), np.int64)
    page_counts[suffixes[ranks]] = _count_distinct_pages(
        ngram_ids, page_indices[suffixes[ranks]]
    )[ngram_ids]
    return page_counts


def _count_distinct_pages(
    ngram_ids: np.ndarray, page_indices: np.ndarray
) -> np.ndarray:
    """Count distinct pages per n-gram, given the n-gram id and page index of each occurrence."""
    num_pages = page_indices.max(initial=0) + 1
    occurrences = np.sort(ngram_ids * num_pages + page_indices)
    return np.bincount(occurrences[differs_from_previous(occurrences)] // num_pages)


def _parse_pages(pages: pa.Array) -> pa.Array:
    """Parse each page into newline-delimited text blocks and their zones.

    The text is compressed because its shuffle output is read three times.
    """
    parsed_pages = []
    for html in pages.to_pylist():
        blocks = extract_visible_blocks(html.decode(errors="replace"))
        lines = "\n".join(text for text, _ in blocks).encode()
        parsed_pages.append(
            (zlib.compress(lines, zlib.Z_BEST_SPEED), [zone for _, zone in blocks])
        )
    return pa.array(
        parsed_pages, pa.struct({"lines": pa.binary(), "zones": pa.list_(pa.int8())})
    )


def _build_exchange_schema(*packed_columns: str) -> str:
    """Build the schema for rows shuffled between slices and buckets. A rank is an n-gram's index within its slice."""
    return ", ".join(
        [
            "host string, slice bigint, bucket bigint",
            *(f"{name} {PACKED_SCHEMA}" for name in packed_columns),
        ]
    )


def _find_duplicate_hashes(bucket: pa.Table) -> pa.Table:
    """Return, per slice, the ranks of n-grams whose truncated hash occurs more than once in the bucket."""
    hashes, sizes = unpack(bucket["runs"])
    _, hash_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    ranks = concat_ranges(bucket["first_rank"].to_numpy(), sizes)
    is_duplicate = counts[hash_ids] > 1
    key_columns, sizes = _group_by_source_slice(
        bucket, get_parent_indices(sizes)[is_duplicate]
    )
    return pa.table({**key_columns, "ranks": pack(ranks[is_duplicate], sizes)})


def _find_repeated_ngrams(bucket: pa.Table) -> pa.Table:
    """Return, per slice, the ranks and host-wide page counts of the bucket's n-grams found on multiple pages."""
    (ngram_hashes, sizes), (ranks, _) = unpack(bucket["runs"]), unpack(bucket["ranks"])
    _, ngram_ids = np.unique(ngram_hashes, return_inverse=True)
    page_counts = np.bincount(ngram_ids, unpack_counts(bucket["pages"])).astype(
        np.int64
    )[ngram_ids]
    key_columns, sizes = _group_by_source_slice(
        bucket, get_parent_indices(sizes)[page_counts > 1]
    )
    return pa.table(
        {
            **key_columns,
            "ranks": pack(ranks[page_counts > 1], sizes),
            "pages": pack_counts(page_counts[page_counts > 1], sizes),
        }
    )


def _group_by_source_slice(
    bucket: pa.Table, row_indices: np.ndarray
) -> tuple[dict[str, pa.ChunkedArray], np.ndarray]:
    """Return the key columns and n-gram count of each source slice, given each n-gram's row in the bucket."""
    source_rows, sizes = np.unique(row_indices, return_counts=True)
    return {
        name: bucket[name].take(source_rows) for name in ("host", "slice", "bucket")
    }, sizes


class _PageSlice:
    """A slice of one host's pages as a token stream, with a marker before each block and a sentinel after each page."""

    def __init__(self, pages: pa.Table, rule: BoilerplateRule):
        self.pages, self.rule = pages, rule
        self.host_pages = pages["host_pages"][0].as_py() or len(pages)
        self.slices = pages["slices"][0].as_py() or 1
        lines, zones = pages["blocks"].combine_chunks().flatten()
        self.blocks = [
            block
            for page in lines.to_pylist()
            for block in zlib.decompress(page).splitlines()
        ]
        self.zones = zones.flatten().to_numpy()
        self.page_bounds = sizes_to_offsets(zones.value_lengths().to_numpy())
        words, words_per_block = split_words(pa.array(self.blocks, pa.large_binary()))
        vocabulary, word_ids = dictionary_encode(words)
        self.block_tokens = words_per_block + 1
        tokens_per_page = np.diff(sizes_to_offsets(self.block_tokens)[self.page_bounds])
        self.stream = append_sentinels(
            np.insert(word_ids + 1, sizes_to_offsets(words_per_block)[:-1], 0),
            tokens_per_page,
        )
        self.page_of = get_parent_indices(tokens_per_page + 1)

        # Token ids are local to a slice, so n-grams are identified across slices by a hash of their words.
        marker_hashes = np.array([0] * len(pages) + [1], np.uint64)
        token_hashes = np.concatenate([marker_hashes, hash_strings(vocabulary)])[
            self.stream
        ]
        ngram_hashes = np.zeros(len(token_hashes), np.uint64)
        for offset in range(rule.run_tokens):
            ngram_hashes = mix_bits(ngram_hashes) + np.roll(token_hashes, -offset)
        self.run_at = ngram_hashes

        # Keep one position per distinct n-gram, sorted by hash. Pages without a host share no n-grams.
        within_page = (
            np.arange(len(ngram_hashes)) + rule.run_tokens
            < np.cumsum(tokens_per_page + 1)[self.page_of]
        )
        positions = np.flatnonzero(within_page & (pages["host"][0].as_py() != ""))
        positions = positions[np.argsort(ngram_hashes[positions])]
        self.place_of = positions[differs_from_previous(ngram_hashes[positions])]
        self.runs = ngram_hashes[self.place_of]

    def short_hashes(self) -> pa.Table:
        ngram_hashes = self.runs if self.slices > 1 else self.runs[:0]
        key_columns, sizes = self._buckets(ngram_hashes)
        return pa.table(
            {
                **key_columns,
                "runs": pack(self._shortened(ngram_hashes), sizes),
                "first_rank": sizes_to_offsets(sizes)[:-1],
            }
        )

    def count(self, candidates: pa.Table) -> pa.Table:
        page_counts = count_pages_per_ngram(
            self.stream, self.page_of, self.rule.run_tokens
        )[self.place_of]
        may_repeat = page_counts > 1
        may_repeat[unpack(candidates["ranks"])[0]] = True
        ranks = np.flatnonzero(may_repeat)
        key_columns, sizes = self._buckets(self.runs[ranks])
        ngram_columns = {
            "runs": pack(self.runs[ranks], sizes),
            "ranks": pack(ranks, sizes),
        }
        return pa.table(
            {
                **key_columns,
                **ngram_columns,
                "pages": pack_counts(page_counts[ranks], sizes),
            }
        )

    def extract(self, repeats: pa.Table) -> pa.Table:
        block_page_counts = self._pages_of_blocks(repeats)
        blocks = list(map(bytes.decode, self.blocks))
        zones = self.zones
        results = []
        block_sizes = np.fromiter(map(len, blocks), np.int64)
        for page_span in (slice(*bounds) for bounds in pairwise(self.page_bounds)):
            body_zone = zones[page_span].max(initial=UNMARKED)
            in_body = zones[page_span] == body_zone
            is_repeated = block_page_counts[page_span] > 0
            if is_repeated[in_body].any():
                body_stats = (
                    block_sizes[page_span][in_body],
                    block_page_counts[page_span][in_body],
                )
                is_repeated[in_body] = _flag_body_boilerplate(
                    *body_stats, self.host_pages, body_zone, self.rule
                )
            text = "\n\n".join(compress(blocks[page_span], in_body & ~is_repeated))
            results.append(
                (
                    text,
                    len(text),
                    block_sizes[page_span][is_repeated].sum(),
                    block_sizes[page_span][~in_body & ~is_repeated].sum(),
                )
            )
        column_names = [
            "id",
            "url",
            "text",
            "n_chars",
            "repeated_chars",
            "marked_chars",
        ]
        return pa.table(
            [self.pages["id"], self.pages["url"], *zip(*results)], column_names
        )

    def _shortened(self, ngram_hashes: np.ndarray) -> np.ndarray:
        return ngram_hashes // np.uint64(
            2**64 // (self.host_pages * _SHORT_HASHES_PER_PAGE) + 1
        )

    def _buckets(
        self, ngram_hashes: np.ndarray
    ) -> tuple[dict[str, pa.Array], np.ndarray]:
        """Range-partition sorted n-gram hashes into buckets and return each bucket's key columns and size."""
        bucket_width = (
            _SLICES_PER_BUCKET * self.rule.slice_pages * _SHORT_HASHES_PER_PAGE
        )
        bucket_ids, sizes = np.unique(
            self._shortened(ngram_hashes).astype(np.int64) // bucket_width,
            return_counts=True,
        )
        slice_keys = {
            name: pa.repeat(self.pages[name][0], len(bucket_ids))
            for name in ("host", "slice")
        }
        return {**slice_keys, "bucket": pa.array(bucket_ids)}, sizes

    def _occurrences(self, repeats: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of repeated n-grams in this slice and their host-wide page counts."""
        ngram_hashes = self.runs[unpack(repeats["ranks"])[0]]
        page_counts = unpack_counts(repeats["pages"])
        order = np.argsort(ngram_hashes)
        ngram_hashes = ngram_hashes[order]
        page_counts = page_counts[order]
        ngram_indices = np.searchsorted(ngram_hashes, self.run_at)
        positions = np.flatnonzero(ngram_indices < len(ngram_hashes))
        positions = positions[
            ngram_hashes[ngram_indices[positions]] == self.run_at[positions]
        ]
        return positions, page_counts[ngram_indices[positions]]

    def _pages_of_blocks(self, repeats: pa.Table) -> np.ndarray:
        """Return, per block, the largest k such that repeats on at least k pages cover `covered_share` of it, or 0."""
        positions, page_counts = self._occurrences(repeats)
        token_page_counts = np.zeros(len(self.stream), np.int64)
        for offset in range(self.rule.run_tokens):
            token_page_counts[positions + offset] = np.maximum(
                token_page_counts[positions + offset], page_counts
            )
        token_page_counts = token_page_counts[self.stream >= len(self.pages)]
        block_offsets = get_parent_indices(self.block_tokens) * (
            page_counts.max(initial=0) + 1
        )
        sorted_counts = np.sort(block_offsets + token_page_counts) - block_offsets
        min_covered_tokens = np.ceil(
            self.rule.covered_share * self.block_tokens
        ).astype(np.int64)
        return sorted_counts[
            sizes_to_offsets(self.block_tokens)[1:] - min_covered_tokens
        ]


def _flag_body_boilerplate(
    block_sizes: np.ndarray,
    pages: np.ndarray,
    host_pages: int,
    zone: int,
    rule: BoilerplateRule,
) -> np.ndarray:
    """Return a mask of the body blocks to remove, given each block's size and page count."""

    def exceeds_weighted_median(mask: np.ndarray) -> np.ndarray:
        return pages > np.quantile(
            pages[mask], 0.5, weights=block_sizes[mask], method="inverted_cdf"
        )

    article_threshold = max(_MIN_PAGES_IN_ARTICLE, rule.share_in_article * host_pages)
    is_article_boilerplate = (pages >= article_threshold) & exceeds_weighted_median(
        np.ones(len(pages), bool)
    )
    if zone == ARTICLE:
        return is_article_boilerplate
    is_frequent = (pages >= rule.share_in_body * host_pages) & (pages > pages.min())
    is_content = ~exceeds_weighted_median(~is_frequent)
    at_edges = ~(
        np.logical_or.accumulate(is_content)
        & np.logical_or.accumulate(is_content[::-1])[::-1]
    )
    return at_edges | (is_frequent if zone == UNMARKED else is_article_boilerplate)
