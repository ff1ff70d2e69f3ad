"""Decode and validate raw responses from the report server.

A valid response is XML whose reportBytes element holds a base64-encoded CSV document. Decoding needs
no shuffle, and an invalid response is labelled with an outcome instead of raising an error.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    forall,
    get,
    isnull,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    size,
    substring,
    try_validate_utf8,
    unbase64,
    when,
)

from dockledger.functions import csv_text
from dockledger.functions.text import extract_json_field
from dockledger.operators.columns import prevent_filter_pushdown
from dockledger.session import run_concurrently
from dockledger.sources.catalog import SourceTables
from dockledger.sources.files import write_parquet
from dockledger.sources.schemas import RESPONSES
from dockledger.sources.workspace import materialize, resolve_output_folder

LOADED = "loaded"

# Fallback message for a failed request whose response has no error detail.
UNKNOWN_ERROR = "Unknown Extraction Error"

# Magic bytes, in hex, that identify non-CSV payloads.
SPREADSHEET_SIGNATURE = "D0CF11E0"
ZIP_SIGNATURE = "504B0304"

_TAG = r"(?:[\w.-]++:)?reportBytes"
_PAYLOAD_ELEMENT = rf"<{_TAG}(?:\s[^>]*?)?(?:/>|>((?:[^<]++|<(?!/{_TAG}\s*+>))*+)</)"
_BASE64 = r"\A[A-Za-z0-9+/]*+={0,2}\z"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def is_successful() -> Column:
    return col("status").eqNullSafe(200)


def is_loaded() -> Column:
    return col("outcome") == LOADED


def error_detail() -> Column:
    """Extract the server's error message from the `detail` field of a JSON body, as text or compact JSON."""
    return coalesce(extract_json_field("body", "detail"), lit(UNKNOWN_ERROR))


def split_failures(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split responses into (successful, failed), adding `error_detail` to the failed ones."""
    failed = responses.filter(~is_successful()).withColumn(
        "error_detail", error_detail()
    )
    return responses.filter(is_successful()), failed


def unwrap_responses(responses: DataFrame) -> DataFrame:
    """Add the decoded `payload` and an `outcome`, which is null if the payload may be CSV."""
    encoded = col("_encoded")
    payload = col("_payload")
    element_text = regexp_replace(
        regexp_extract("body", _PAYLOAD_ELEMENT, 1), r"\s++", ""
    )
    is_valid_base64 = (
        (encoded != "") & (octet_length(encoded) % 4 == 0) & encoded.rlike(_BASE64)
    )
    signature = F.hex(substring(payload, 1, 4))
    outcome = (
        when(~is_successful(), "failed")
        .when(encoded.isNull() | (encoded == ""), "no_payload")
        .when(payload.isNull(), "bad_base64")
        .when(signature == SPREADSHEET_SIGNATURE, "spreadsheet")
        .when(signature == ZIP_SIGNATURE, "zip")
    )
    return (
        responses.withColumn("_encoded", when(is_successful(), element_text))
        .withColumn("_payload", when(is_valid_base64, unbase64(encoded)))
        .select(
            *responses.columns,
            prevent_filter_pushdown(outcome=outcome, payload=payload),
        )
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Decode each response and add its `outcome` and `payload_bytes`. Supports batch and streaming input.

    A loaded response has `header`, an array of column names, and `records`, an array of raw CSV records.
    All other responses keep their `body` instead, for debugging.
    """
    text, csv_rows = col("_text"), col("_table")
    as_utf8 = try_validate_utf8(col("payload").cast("string"))
    header = col("_header")
    is_valid_csv = header.isNotNull() & forall(
        csv_rows, lambda row: csv_text.has_at_most_fields(row, size(header))
    )
    return (
        unwrap_responses(responses)
        .withColumn(
            "_text",
            when(isnull("outcome"), regexp_replace(as_utf8, _BYTE_ORDER_MARK, "")),
        )
        .withColumn(
            "_table",
            when(csv_text.has_valid_quotes(text), csv_text.split_document(text)),
        )
        .withColumn("_header", csv_text.split_record(get(csv_rows, 0)))
        .withColumn("_table", when(is_valid_csv, csv_rows))
        .withColumn("_header", when(csv_rows.isNotNull(), header))
        .select(
            *(name for name in responses.columns if name != "body"),
            prevent_filter_pushdown(
                outcome=coalesce(
                    "outcome", when(csv_rows.isNull(), "bad_csv"), lit(LOADED)
                ),
                payload_bytes=octet_length("payload").cast("bigint"),
                column_count=array_size(header),
                record_count=(array_size(csv_rows) - 1).cast("bigint"),
                header=header,
                records=F.slice(csv_rows, 2, array_size(csv_rows)),
                body=when(csv_rows.isNull(), col("body")),
            ),
        )
    )


def stage_responses(responses: DataFrame) -> DataFrame:
    """Decode once into a staging table, sorted by report to allow data skipping when reading a single report."""
    return materialize(decode_responses(responses).sortWithinPartitions("report_path"))


def bad_responses(decoded: DataFrame) -> DataFrame:
    """Return the responses that failed to load, with their outcome, body and any server error message."""
    return decoded.filter(~is_loaded()).select(
        "response_id",
        "report_path",
        "status",
        "requested_at",
        "outcome",
        "payload_bytes",
        when(~is_successful(), error_detail()).alias("error_detail"),
        "body",
    )


def quarantine_responses(decoded: DataFrame, folder: str) -> DataFrame:
    return write_parquet(bad_responses(decoded), f"{folder}/quarantine/responses")


def report_response_failures(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write successful and failed responses separately, and return the failures with their error messages."""
    folder = resolve_output_folder(spark, output)
    successful, failed = split_failures(SourceTables(spark, data_dir)[RESPONSES])
    _, stored_failures = run_concurrently(
        spark,
        partial(write_parquet, successful, f"{folder}/answered_responses"),
        partial(write_parquet, failed, f"{folder}/failed_responses"),
    )
    return stored_failures.drop("body")
