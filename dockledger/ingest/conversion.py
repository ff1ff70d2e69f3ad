"""Conversion of report payloads and CSV files to typed Parquet."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dockledger.ingest.records import (
    HeaderField,
    get_header_fields,
    infer_types,
    extract_named_fields,
    explode_cells,
)
from dockledger.ingest.responses import is_loaded, quarantine_responses, stage_responses
from dockledger.operators.cleansing import clean_name, deduplicate_names
from dockledger.operators.columns import named
from dockledger.session import run_isolated, run_concurrently
from dockledger.sources.catalog import SourceTables
from dockledger.sources.files import VERSION_COLUMN, read_csv, write_parquet
from dockledger.sources.folders import to_safe_folder_name
from dockledger.sources.schemas import RESPONSES
from dockledger.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

# Spark's planning cost grows with the column count, so wider reports are stored in long format (one row per cell).
MAX_TABLE_COLUMNS = 2000

OUTCOME_COLUMNS = (
    "response_id",
    "report_path",
    "outcome",
    "payload_bytes",
    "column_count",
    "record_count",
)


@dataclass(frozen=True)
class TypedField:
    source: HeaderField
    kind: str


def infer_report_schema(
    decoded: DataFrame, widest_table: int
) -> list[TypedField] | None:
    """Infer one report's schema from all its payloads, in header order.

    Return None if the report has more than `widest_table` columns.
    """
    fields = (
        get_header_fields(decoded)
        .join(infer_types(decoded), ["report_path", "column_name"])
        .orderBy("position", "column_name", "occurrence")
        .take(widest_table + 1)
    )
    schema = [
        TypedField((field.column_name, field.occurrence), field.inferred_type)
        for field in fields
    ]
    return schema if len(schema) <= widest_table else None


def build_typed_records(decoded: DataFrame, schema: list[TypedField]) -> DataFrame:
    """Return one report's typed records with normalized, unique column names.

    Duplicate header names are kept as separate columns.
    """
    clean_names = (clean_name(field.source[0]) or "unnamed" for field in schema)
    fields = dict(
        zip(
            deduplicate_names(
                clean_names, taken=("response_id", "record_no", VERSION_COLUMN)
            ),
            schema,
        )
    )
    raw_df = extract_named_fields(
        decoded, {name: field.source for name, field in fields.items()}
    )
    return raw_df.withColumns(
        {n: named(n).cast(f.kind) for n, f in fields.items() if f.kind != "string"}
    )


def write_reports(decoded: DataFrame, folder: str, widest_table: int) -> None:
    """Overwrite `<folder>/<report>` for each report with a loaded response, leaving other tables unchanged.

    Each report is planned and written independently. A failure is logged and leaves its existing table intact.
    """

    def write_report(report_path: str, max_column_count: int) -> None:
        report_df = decoded.filter(col("report_path") == report_path)
        schema = (
            infer_report_schema(report_df, widest_table)
            if max_column_count <= widest_table
            else None
        )
        if not schema:
            log.warning(
                "%s has over %d columns and is stored as cells",
                report_path,
                widest_table,
            )
        output_df = (
            build_typed_records(report_df, schema)
            if schema
            else explode_cells(report_df)
        )
        write_parquet(output_df, f"{folder}/{to_safe_folder_name(report_path)}")

    reports = (
        decoded.filter(is_loaded())
        .groupBy("report_path")
        .agg(F.max("column_count"))
        .collect()
    )
    run_isolated(
        decoded.sparkSession,
        {report.report_path: partial(write_report, *report) for report in reports},
    )


def convert_responses(
    responses_df: DataFrame, folder: str, widest_table: int = MAX_TABLE_COLUMNS
) -> DataFrame:
    """Write each report's records, quarantine invalid responses and return the outcome of every response."""
    decoded_df = stage_responses(responses_df)
    run_concurrently(
        responses_df.sparkSession,
        partial(write_reports, decoded_df, f"{folder}/reports", widest_table),
        partial(quarantine_responses, decoded_df, folder),
    )
    return decoded_df.select(*OUTCOME_COLUMNS)


def report_payloads_to_parquet(
    spark: SparkSession,
    data_dir: str,
    *,
    widest_table: int = MAX_TABLE_COLUMNS,
    output: str | None = None,
) -> DataFrame:
    """Convert raw responses to one typed Parquet table per report, quarantining invalid payloads.

    Reports with more than `widest_table` columns are stored in full in long format, with one row per cell.
    """
    return convert_responses(
        SourceTables(spark, data_dir)[RESPONSES],
        resolve_output_folder(spark, output),
        widest_table,
    )


def csv_files_to_parquet(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = "converted",
    output: str | None = None,
) -> DataFrame:
    """Convert a folder of CSV files with a shared schema to Parquet, inferring types from all records.

    Mismatched headers raise an error and leave the existing output unchanged.
    """
    df = read_csv(spark, data_dir, infer_types=True)
    return write_parquet(
        df, f"{resolve_output_folder(spark, output)}/{to_safe_folder_name(name)}"
    )
