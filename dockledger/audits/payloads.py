"""Audits of report server responses that load without error but cause duplicates or schema drift in a mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    octet_length,
    sha2,
    split,
    when,
)

from dockledger.functions.text import join_sorted_values
from dockledger.ingest.responses import decode_responses, is_loaded, unwrap_responses
from dockledger.marts.from_responses import REPORT_PATH
from dockledger.sources.catalog import SourceTables
from dockledger.sources.schemas import EXTRACT_COLUMNS, RESPONSES


def find_duplicate_payloads(responses: DataFrame) -> DataFrame:
    """Find duplicate payloads per report, regardless of response envelope. Shuffles digests rather than payloads."""
    return (
        unwrap_responses(responses)
        .filter(isnotnull("payload"))
        .groupBy(
            "report_path",
            sha2("payload", 256).alias("payload_sha256"),
            octet_length("payload").cast("bigint").alias("payload_bytes"),
        )
        .agg(
            count("*").alias("copies"),
            F.min("response_id").alias("first_response_id"),
            F.max("response_id").alias("last_response_id"),
        )
        .filter(col("copies") > 1)
    )


def detect_schema_drift(decoded_responses: DataFrame) -> DataFrame:
    """List each report's combinations of missing and extra columns, with record counts and first/last seen times."""
    expected_columns = coalesce(
        *(
            when(
                col("report_path") == REPORT_PATH.format(report),
                split(lit(",".join(columns).upper()), ","),
            )
            for report, columns in EXTRACT_COLUMNS.items()
        )
    )
    return (
        decoded_responses.filter(is_loaded())
        .withColumn(
            "missing_columns",
            join_sorted_values(array_except(expected_columns, "header"), ", "),
        )
        .withColumn(
            "extra_columns",
            join_sorted_values(array_except("header", expected_columns), ", "),
        )
        .dropna(how="all", subset=["missing_columns", "extra_columns"])
        .groupBy("report_path", "missing_columns", "extra_columns")
        .agg(
            count("*").alias("response_count"),
            F.sum("record_count").alias("record_count"),
            F.min("requested_at").alias("first_seen"),
            F.max("requested_at").alias("last_seen"),
        )
    )


def payload_repeat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payloads ingested more than once, which produce duplicate records in a mart."""
    return find_duplicate_payloads(SourceTables(spark, data_dir)[RESPONSES])


def report_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payload schema drift: missing columns, which a mart loads as null, and extra columns, which it ignores."""
    return detect_schema_drift(
        decode_responses(SourceTables(spark, data_dir)[RESPONSES])
    )
