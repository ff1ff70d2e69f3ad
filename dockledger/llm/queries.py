"""Jobs that run the corpus operators on a data directory with production settings and return compact results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from dockledger.llm.embedding_dedup import cluster_embeddings
from dockledger.llm.extraction import extract_main_text
from dockledger.llm.frames import null_to_empty
from dockledger.llm.language_model import score_documents
from dockledger.llm.mixing import MixConfig, plan_mix
from dockledger.llm.packing import pack_pieces
from dockledger.llm.quality import classify_quality
from dockledger.llm.sharding import write_shards
from dockledger.llm.simhash import simhash_groups
from dockledger.llm.substring_dedup import find_duplicate_spans
from dockledger.llm.tokens import tokenize_into_pieces
from dockledger.sources.workspace import resolve_output_folder

TRAINING_MIX = MixConfig(weights=(3, 1, 2), total_share=1.5, most_epochs=2)
PASSAGE_WORDS = 51
SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 0
NUM_SHARDS = 24
FOLDS, HELD_OUT_FOLD = 7, 2

_ID_BYTES = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing host-level boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.95, and keep one per cluster."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a weakly supervised classifier and flag the ones to keep."""
    return classify_quality(_read_document_texts(spark, data_dir)).drop("text")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by SimHash fingerprints within a Hamming distance of 2."""
    groups = simhash_groups(_read_document_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of at least 400 bytes, and summarize the removed and retained text per document.

    `n_passage_words` and `n_passages` cover duplicate passages of over 50 words, including those too short to remove.
    """
    return find_duplicate_spans(
        _read_document_texts(spark, data_dir), passage_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        _total_span_length("passages").alias("n_passage_words"),
        size("passages").cast("bigint").alias("n_passages"),
    )


def tokenize_documents(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit in a training sequence, and add a checksum of each piece's token ids."""
    pieces = tokenize_into_pieces(documents, SEQUENCE_TOKENS, end_id=EOS_TOKEN_ID)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document pieces into the fewest training sequences the search can find."""
    return pack_pieces(
        tokenize_documents(_read_document_texts(spark, data_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a context-mixing model trained on six of seven folds."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    return score_documents(
        _read_document_texts(spark, data_dir), held_out=fold == HELD_OUT_FOLD
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    return plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)


def shuffled_shards(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Shuffle documents into shards with balanced row counts under `<output>/shards`, and return a manifest."""
    path = f"{resolve_output_folder(spark, output)}/shards"
    return write_shards(
        read_table(spark, data_dir, "documents"), path, NUM_SHARDS
    ).select(
        "doc_id",
        (octet_length(null_to_empty("text")).cast("bigint") + _ID_BYTES).alias("size"),
        crc32(null_to_empty("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _total_span_length(spans_column: str) -> Column:
    return aggregate(
        spans_column,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
