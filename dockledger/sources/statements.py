"""Load and run user-supplied SQL against the source tables."""

import re
from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from dockledger.functions.times import time_literal
from dockledger.sources.catalog import Tables

_COMMENT_PATTERN = r"--[^\n]*+|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|`[^`]*+`"""
# Matches a trailing semicolon. Comments and quoted text are captured so semicolons inside them are preserved.
_TRAILING_SEMICOLON_RE = re.compile(
    rf"({_COMMENT_PATTERN}|{_QUOTED_PATTERN})|;(?=(?>[\s;]|{_COMMENT_PATTERN})*+\Z)",
    re.DOTALL,
)


def strip_trailing_semicolon(statement: str) -> str:
    """Remove the statement's trailing semicolon, even if it is followed by comments."""
    return _TRAILING_SEMICOLON_RE.sub(r"\1", statement)


def run_sql(
    spark: SparkSession,
    tables: Tables,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a single query against the source tables, binding its :named parameters as literals.

    Referenced tables are registered as temporary views. The query runs as a subquery, so statements such as
    INSERT or DROP fail to parse. This guards against mistakes but is not a sandbox for untrusted SQL.
    """
    for name in set(re.findall(r"\w+", statement.lower())).intersection(tables):
        tables[name].createOrReplaceTempView(name)
    bind_values = {
        name: time_literal(value) if isinstance(value, datetime) else value
        for name, value in (parameters or {}).items()
    }
    return spark.sql(
        f"SELECT * FROM (\n{strip_trailing_semicolon(statement)}\n)", args=bind_values
    )


def read_statements(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the contents of each `<name>.sql` file in a folder, keyed by name."""
    files_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.sql").select(
        "_metadata.file_name", "value"
    )
    return {
        name.removesuffix(".sql"): statement for name, statement in files_df.collect()
    }
