"""Document fingerprints as threshold-scaled sketches (FracMinHash; Irber et al., 2022), in built-in functions.

A sketch keeps every shingle hash in the lowest `1/scale` of the hash range. It grows with its text, so a
short text can be found inside a long one, and the union of two sketches is the sketch of both texts.

A text too short to have such a hash keeps its smallest hash instead, which still tells short texts apart.
That hash is never evidence of containment, and merging drops it once a lower one is there.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_min,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    xxhash64,
)

from dockledger.llm.frames import WORD_PATTERN, bind
from dockledger.operators.columns import named
from dockledger.operators.joins import prepare_for_skew_join

SHINGLE_WORDS = 5
SCALE = 8

_HASH_BITS = 63


def sketch(
    text: Column, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> Column:
    """The sorted hashes that stand for a whole text, whatever its case and spacing. Null counts as empty.

    A text with fewer words than a shingle, or none, is one shingle.
    """

    def hashes(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        return transform(
            starts,
            lambda at: shiftrightunsigned(
                xxhash64(F.slice(words, at, shingle_words)), 1
            ),
        )

    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)
    return _select_sketch_hashes(bind(words, hashes), scale)


def merge(one: Column, other: Column, scale: int = SCALE) -> Column:
    """The sketch of two texts' shingles together. A larger `scale` than theirs also thins it out."""
    return _select_sketch_hashes(concat(one, other), scale)


def estimate_jaccard_similarity(one: Column, other: Column) -> Column:
    """The estimated Jaccard similarity of two sketched texts: 1 for equal texts, 0 for unrelated ones."""
    return bind(
        size(array_intersect(one, other)),
        lambda both: both / (size(one) + size(other) - both),
    )


def containment(part: Column, whole: Column, scale: int = SCALE) -> Column:
    """The estimated share of one text's shingles that another holds; null if the first is too short to tell."""
    return bind(
        _filter_hashes_by_scale(part, scale),
        lambda kept: try_divide(size(array_intersect(kept, whole)), size(kept)),
    )


def sketch_to_hex(hashes: Column) -> Column:
    """A sketch as one string of 16 hex digits a hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def fingerprint_documents(
    documents: DataFrame,
    *,
    text_column: str = "text",
    into: str = "sketch",
    shingle_words: int = SHINGLE_WORDS,
    scale: int = SCALE,
) -> DataFrame:
    """Add each document's sketch, without a shuffle.

    Null and empty texts share one sketch, a long text is sketched whole, and repeated rows stay. Other
    columns pass through, except that one named like `into` is replaced. No rows give no rows.
    """
    return documents.withColumn(into, sketch(named(text_column), shingle_words, scale))


def merge_sketches(sketched: DataFrame, scale: int = SCALE) -> DataFrame:
    """The sketch of a whole collection, as a table of `hash`: it can be far too long for one array."""
    return sketched.select(
        explode(_filter_hashes_by_scale(col("sketch"), scale)).alias("hash")
    ).distinct()


def estimate_containment(
    sketched: DataFrame,
    collection: DataFrame,
    *,
    id_column: str = "doc_id",
    scale: int = SCALE,
) -> DataFrame:
    """For each id, the estimated share of its shingles found in a `merge_all` sketch; null if too short."""
    hashes = sketched.select(
        named(id_column).alias("id"),
        explode_outer(_filter_hashes_by_scale(col("sketch"), scale)).alias("hash"),
    )
    return (
        hashes.join(
            prepare_for_skew_join(collection.withColumn("found", lit(True))),
            "hash",
            "left",
        )
        .groupBy(col("id").alias(id_column))
        .agg(try_divide(count("found"), count("hash")).alias("containment"))
    )


def _filter_hashes_by_scale(hashes: Column, scale: int) -> Column:
    highest = (1 << _HASH_BITS) // scale - 1
    return F.filter(hashes, lambda value: value <= highest)


def _select_sketch_hashes(hashes: Column, scale: int) -> Column:
    # The smallest hash is among the low ones whenever there are any.
    return sort_array(
        bind(
            hashes,
            lambda every: array_union(
                _filter_hashes_by_scale(every, scale), array(array_min(every))
            ),
        )
    )
