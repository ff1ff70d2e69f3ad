"""Shared SQL fragments for the `duckdb_sql` modules.

Those modules define reference queries for each job's output with its default or saved arguments.
Tests compare the job output against them. No job uses them.
"""

import re

from dockledger.sources.schemas import BUNDLE_BY_TABLE, TABLES

IN_PERIOD = "BETWEEN TIMESTAMP '2024-09-01' AND TIMESTAMP '2025-07-31'"
DEDUPLICATED_MOVEMENTS = "(SELECT DISTINCT * FROM inv_material_txns)"

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_ISO = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
)


def with_bundled_tables(query: str) -> str:
    """Wrap a query with a CTE for each bundled table it references."""
    referenced_tables = [
        table for table in BUNDLE_BY_TABLE if re.search(rf"\b{table}\b", query)
    ]
    ctes = ",\n".join(
        f"{table} AS (SELECT {', '.join(TABLES[table])} FROM {BUNDLE_BY_TABLE[table]} WHERE source_table = '{table}')"
        for table in referenced_tables
    )
    return f"WITH {ctes}\nSELECT * FROM ({query})"


def select_status_ids(name: str) -> str:
    return f"""(SELECT wo_status_id FROM wie_wo_statuses_tl
        WHERE language = 'US' AND upper(trim(wo_status_name, ' ')) = '{name}' AND wo_status_id IS NOT NULL)"""


def select_transaction_type_ids(term: str) -> str:
    return f"(SELECT transaction_type_id FROM inv_transaction_types_vl WHERE contains(transaction_type_name, '{term}'))"


def month(moment: str) -> str:
    return f"date_trunc('month', {moment})::DATE"


def hours(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 3.6e9)"


def age_band(age_hours: str) -> str:
    band_index = " + ".join(
        f"({age_hours} >= {threshold})::INTEGER" for threshold in (24, 48, 72, 120, 720)
    )
    return f"['0 Day', '1 Day', '2 Day', '3-5 Days', '5-30 Days', 'more than 30 Days'][1 + {band_index}]"


def format_local_minute(moment: str) -> str:
    return f"strftime({moment} + INTERVAL 7 HOUR, '%y/%m/%d %H:%M')"


def to_second(moment: str) -> str:
    return f"strftime({moment}, '%Y-%m-%d %H:%M:%S')"


def exact_sum(quantity: str) -> str:
    return f"coalesce(sum({quantity}), 0)::DECIMAL(38, 10)"


def digits(decimal: str) -> str:
    return f"rtrim(rtrim({decimal}::VARCHAR, '0'), '.')"


def number(text: str, kind: str = "DOUBLE") -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_NUMBER}') THEN try_cast({text} AS {kind}) END"


def plain(text: str) -> str:
    normalized = digits(f"({number(text, 'DECIMAL(38, 15)')})")
    return f"CASE WHEN contains({text}, '.') THEN coalesce({normalized}, {text}) ELSE {text} END"


def day(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN try_cast({text} AS DATE) END"


def short_time(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d\d/\d\d/\d\d \d\d:\d\d')
        THEN try_strptime('20' || {text}, '%Y/%m/%d %H:%M') END"""


def day_first_time(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d\d/\d\d/\d{{4}} \d\d:\d\d')
        THEN try_strptime({text}, '%d/%m/%Y %H:%M') END"""


def iso_day(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_ISO}') THEN try_cast({text}[:10] AS DATE) END"


def iso_time(text: str) -> str:
    return f"""CASE WHEN NOT regexp_full_match({text}, '{_ISO}') THEN NULL
        WHEN regexp_matches({text}[11:], '[Z+-]')
        THEN make_timestamp(epoch_us(try_cast({text} AS TIMESTAMPTZ))) + INTERVAL 7 HOUR
        ELSE try_cast({text} AS TIMESTAMP) END"""


def cleansed_text(text: str) -> str:
    return rf"""CASE WHEN {text} NOT IN ('nan', 'None', 'NaT')
        AND NOT regexp_full_match({text}, '[\t-\r\x85\pZ]*') THEN {text} END"""


def cleansed(column: str, kind: str) -> str:
    if kind == "timestamp_ntz":
        return f"replace(strftime({column}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"
    if kind.startswith("decimal"):
        return digits(column)
    return cleansed_text(column) if kind == "string" else f"{column}::VARCHAR"


def apply_to_columns(build_expr, columns: str) -> str:
    """Build a select list with `build_expr(c) AS c` for each space-separated column name."""
    return ", ".join(f"{build_expr(column)} AS {column}" for column in columns.split())
