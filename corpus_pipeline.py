"""Build packed training sequences from raw documents: quality filtering, two deduplication passes, mixing and packing.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
preserve the input columns. Every stage passes through null ids, sources and other values, preserves extra
columns regardless of name, handles texts of any length without truncation, and returns no rows for empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length, lit, octet_length, regexp_count

from dockledger.llm.frames import WORD_PATTERN
from dockledger.llm.mixing import mix_documents
from dockledger.llm.packing import pack_pieces
from dockledger.llm.quality import drop_low_quality
from dockledger.llm.queries import (
    SEQUENCE_TOKENS,
    TRAINING_MIX,
    tokenize_documents,
    read_table,
)
from dockledger.llm.simhash import drop_near_duplicates
from dockledger.llm.substring_dedup import SubstringDedupConfig, remove_duplicate_spans
from dockledger.sources.workspace import resolve_output_folder

# A duplicate span counts as a passage if it has at least this many words or, for text without spaces, bytes.
MIN_PASSAGE_WORDS = 51
MIN_PASSAGE_BYTES = 400

# The window is the byte length of the shortest possible passage: one-byte words with one-byte separators.
PASSAGE_SEARCH = SubstringDedupConfig(window=2 * MIN_PASSAGE_WORDS - 1)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the weak-label classifier, including null and empty texts.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id per group. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a duplicate passage and drop documents that become empty. Null texts are kept."""
    return _update_char_counts(
        remove_duplicate_spans(docs, PASSAGE_SEARCH, only=_meets_min_passage_length)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its word budget. A document sampled twice yields two rows; one with no words is dropped."""
    return _update_char_counts(mix_documents(docs, TRAINING_MIX))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token ids, sequence and offset. A null text is one token."""
    return pack_pieces(tokenize_documents(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each writes a new `<output>/<name>` folder for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = resolve_output_folder(spark, output)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{output_dir}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _meets_min_passage_length(text: Column) -> Column:
    return (octet_length(text) >= MIN_PASSAGE_BYTES) | (
        regexp_count(text, lit(WORD_PATTERN)) >= MIN_PASSAGE_WORDS
    )


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute n_chars from the updated text, if the column exists."""
    dtype = dict(docs.dtypes).get("n_chars")
    return docs.withColumn("n_chars", length("text").cast(dtype)) if dtype else docs
