"""Schema-agnostic extraction of cells, headers and records from decoded responses."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_prepend,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from dockledger.functions.csv_text import split_record
from dockledger.functions.numbers import is_number, parse_integer
from dockledger.functions.text import empty_to_null
from dockledger.ingest.responses import decode_responses, is_loaded
from dockledger.operators.cleansing import clean_header
from dockledger.operators.columns import prevent_filter_pushdown
from dockledger.sources.catalog import SourceTables
from dockledger.sources.schemas import RESPONSES

# A header name and its 1-based occurrence number, which distinguishes duplicate names.
HeaderField = tuple[str, int]

# Inferred types, narrowest first.
_TYPES = ("bigint", "double", "string")


def explode_records(decoded_df: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Explode loaded responses to one row per record: response_id, 1-based record_no, `extra_columns` and fields."""
    loaded_df = decoded_df.filter(is_loaded()).select(
        "response_id", *extra_columns, "records"
    )
    return loaded_df.select(
        *loaded_df.columns[:-1], posexplode("records").alias("_at", "_record")
    ).select(
        "response_id",
        (col("_at") + 1).cast("bigint").alias("record_no"),
        *loaded_df.columns[1:-1],
        prevent_filter_pushdown(fields=split_record(col("_record"))),
    )


def extract_named_fields(
    decoded_df: DataFrame, fields: Mapping[str, HeaderField]
) -> DataFrame:
    """Return records with one string column per entry in `fields`, resolved against each payload's header.

    Positions are looked up once per payload. Missing or empty fields are null.
    """
    positions = array(
        *(_find_header_position(col("header"), *field) for field in fields.values())
    ).cast("array<int>")
    return explode_records(decoded_df, positions.alias("_positions")).select(
        "response_id",
        "record_no",
        *(
            empty_to_null(get("fields", get("_positions", i) - 1)).alias(name)
            for i, name in enumerate(fields)
        ),
    )


def _find_header_position(header: Column, name: str, occurrence: int) -> Column:
    """Return the 1-based header position of the given occurrence of `name`, or 0 or null if not found."""
    if occurrence == 1:
        return array_position(header, name)
    positions = transform(header, lambda field, i: when(field == name, i + 1))
    return get(array_compact(positions), occurrence - 1)


def get_header_fields(decoded_df: DataFrame) -> DataFrame:
    """Return each distinct (name, occurrence) pair in a report's headers, with its minimum position."""
    name = col("column_name")
    position = col("position")
    occurrence = position + 1 - size(array_remove(F.slice("header", 1, position), name))
    return (
        decoded_df.filter(is_loaded())
        .select(
            "report_path",
            "header",
            posexplode("header").alias("position", "column_name"),
        )
        .groupBy("report_path", name, occurrence.alias("occurrence"))
        .agg(F.min(position).alias("position"))
    )


def explode_cells(decoded_df: DataFrame) -> DataFrame:
    """Return one row per response, record and header position. Missing or empty fields are null."""
    return (
        explode_records(decoded_df, "report_path", "header")
        .select("*", posexplode("header").alias("_at", "column_name"))
        .select(
            "response_id",
            "record_no",
            (col("_at") + 1).alias("column_no"),
            "report_path",
            "column_name",
            empty_to_null(get("fields", col("_at"))).alias("cell_text"),
        )
    )


def infer_types(decoded_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values for each report and column name.

    The header is included as record 0, so a single pass also counts responses and captures the columns of
    header-only payloads. Cells are aggregated map-side and never shuffled.
    """
    cell = col("cell")
    is_header = col("record_no") == 0
    is_first_occurrence = array_position("fields", col("column_name")) == col("_at") + 1
    type_rank = (
        when(parse_integer(cell).isNotNull(), _TYPES.index("bigint"))
        .when(is_number(cell), _TYPES.index("double"))
        .when(cell.isNotNull(), _TYPES.index("string"))
    )
    fields = (
        when(is_header, col("header"))
        .otherwise(split_record(col("record")))
        .alias("fields")
    )
    return (
        decoded_df.filter(is_loaded())
        .select(
            "report_path",
            "header",
            posexplode(array_prepend("records", "")).alias("record_no", "record"),
        )
        .select("report_path", "header", "record_no", fields)
        .select(
            "report_path",
            "record_no",
            "fields",
            posexplode("header").alias("_at", "column_name"),
        )
        .withColumn("cell", when(~is_header, empty_to_null(get("fields", col("_at")))))
        .groupBy("report_path", "column_name")
        .agg(
            coalesce(get(lit(list(_TYPES)), F.max(type_rank)), lit("string")).alias(
                "inferred_type"
            ),
            count_if(is_header & is_first_occurrence).alias("response_count"),
            count(cell).alias("filled_count"),
            count_if(~is_header & cell.isNull()).alias("null_count"),
        )
    )


def normalize_headers(decoded_df: DataFrame) -> DataFrame:
    """Return one row per header field, with the normalized, unique name the loader would assign."""
    return (
        decoded_df.filter(is_loaded())
        .select(
            "response_id", "report_path", "header", posexplode(clean_header("header"))
        )
        .select(
            "response_id",
            (col("pos") + 1).alias("column_no"),
            "report_path",
            get("header", col("pos")).alias("raw_name"),
            col("col").alias("clean_name"),
        )
    )


def _load_decoded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_responses(SourceTables(spark, data_dir)[RESPONSES])


def report_payload_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV payloads as strings into a long-format table with one row per cell."""
    return explode_cells(_load_decoded_responses(spark, data_dir))


def report_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each report's column types from all its payloads, with per-column counts that show schema drift."""
    return infer_types(_load_decoded_responses(spark, data_dir))


def report_header_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and deduplicate the column names of every raw payload."""
    return normalize_headers(_load_decoded_responses(spark, data_dir))
