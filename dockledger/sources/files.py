"""Parquet and CSV I/O on any file system that Spark supports.

Each output is stored as a single partition and replaced by dynamic partition overwrite. Spark stages the new
files and commits them only after every task succeeds, so a failed write leaves the previous output intact.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dockledger.functions.times import instant_as_utc
from dockledger.operators.columns import transform_columns
from dockledger.sources.folders import get_last_write_id

VERSION_COLUMN = "stored_edition"
PARQUET_OPTIONS = {"format": "parquet", "compression": "snappy"}

# Escape quotes by doubling them rather than with a backslash, and preserve whitespace.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable across tasks, so limit their size.
CSV_RECORDS_PER_FILE = 1_000_000


def get_current_version_path(path: str) -> str:
    """Return the partition folder that holds the current data files for the output at `path`."""
    return f"{path}/{VERSION_COLUMN}=current"


def overwrite_partitions(
    rows: DataFrame, path: str, partition_column: str, **options
) -> None:
    """Overwrite only the partitions present in `rows`, leaving the others unchanged."""
    rows.write.save(
        path,
        mode="overwrite",
        partitionBy=partition_column,
        partitionOverwriteMode="dynamic",
        **options,
    )


def write_version(
    rows: DataFrame, path: str, *, skip_if_empty: bool = False, **options
) -> bool:
    """Overwrite the output with `rows` and return whether any rows were written."""
    version_path = get_current_version_path(path)
    previous_write_id = get_last_write_id(rows.sparkSession, version_path)
    overwrite_partitions(
        rows.select("*", lit("current").alias(VERSION_COLUMN)),
        path,
        VERSION_COLUMN,
        **options,
    )
    has_rows = get_last_write_id(rows.sparkSession, version_path) != previous_write_id
    if not (has_rows or skip_if_empty):
        rows.limit(0).write.save(version_path, mode="overwrite", **options)
    return has_rows


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the output with a Snappy-compressed Parquet snapshot and read it back."""
    write_version(rows, path, **PARQUET_OPTIONS)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        get_current_version_path(path)
    )


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the output with UTF-8 CSV, including a header, and read it back as string columns."""
    options = {
        "lineSep": "\n",
        "quoteAll": True,
        "maxRecordsPerFile": CSV_RECORDS_PER_FILE,
    }
    write_version(rows, path, format="csv", **_CSV_DIALECT, **options)
    return read_csv(rows.sparkSession, get_current_version_path(path), line_end="\n")


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    infer_types: bool = False,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV with a header, as string columns or with a schema inferred from all records.

    Quoted fields may contain line breaks, empty fields are null, and inferred timestamps are timestamp_ntz
    in UTC. Without `line_end`, the line separator is detected per file. Mismatched headers across files
    raise an error at read time.
    """
    reader = spark.read.options(**_CSV_DIALECT, timeZone="UTC", enforceSchema=False)
    df = reader.csv(path, multiLine=True, inferSchema=infer_types, lineSep=line_end)
    return transform_columns(
        df, {name: instant_as_utc for name, dtype in df.dtypes if dtype == "timestamp"}
    )
