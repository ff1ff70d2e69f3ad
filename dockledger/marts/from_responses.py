"""Refresh marts directly from raw report server responses."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from dockledger import defaults
from dockledger.functions.text import decode_codes, flag_label
from dockledger.ingest.records import extract_named_fields
from dockledger.ingest.responses import is_loaded, quarantine_responses, stage_responses
from dockledger.marts.definitions import APPROVALS, MARTS
from dockledger.marts.mart import Mart, MartSettings
from dockledger.operators.groups import with_every_label
from dockledger.session import run_isolated, run_concurrently
from dockledger.sources.catalog import SourceTables
from dockledger.sources.files import write_parquet
from dockledger.sources.schemas import EXTRACT_COLUMNS, RESPONSES
from dockledger.sources.workspace import resolve_output_folder

REPORT_PATH = "Custom/Supply/{}.xdo"

_RESPONSE_COUNTS = ("loaded_responses", "bad_responses")
_ROW_COUNTS = ("mart_rows", "rejected_rows")


def publish_from_responses(
    mart: Mart, decoded: DataFrame, folder: str, settings: MartSettings
) -> tuple[DataFrame, DataFrame]:
    """Write a report's raw extract from its decoded responses, then parse it and publish the mart.

    The server sends uppercase headers. Columns missing from a payload are null in its records.
    """
    fields = {name: (name.upper(), 1) for name in EXTRACT_COLUMNS[mart.report]}
    report_df = decoded.filter(col("report_path") == REPORT_PATH.format(mart.report))
    extract_df = write_parquet(
        extract_named_fields(report_df, fields), f"{folder}/extracts/{mart.report}"
    )
    return mart.publish(extract_df, folder, settings)


def refresh_marts(
    responses: DataFrame, marts: Sequence[Mart], folder: str, settings: MartSettings
) -> DataFrame:
    """Decode the responses once, refresh the marts concurrently, and return response and row counts.

    A failed mart is logged and reported with null row counts; it does not stop the other refreshes.
    """
    spark = responses.sparkSession
    decoded = _decode_mart_responses(responses, marts)
    refresh_tasks = {
        mart.report: partial(publish_from_responses, mart, decoded, folder, settings)
        for mart in marts
    }
    results, _ = run_concurrently(
        spark,
        partial(run_isolated, spark, refresh_tasks),
        partial(quarantine_responses, decoded, folder),
    )
    return _summarize_refresh(decoded, results)


def _summarize_refresh(
    decoded: DataFrame, results: Mapping[str, tuple[DataFrame, DataFrame] | Exception]
) -> DataFrame:
    """Count responses, published rows and quarantined rows for each report."""
    succeeded = {
        report: result
        for report, result in results.items()
        if not isinstance(result, Exception)
    }
    report_name = decode_codes(
        "report_path", {REPORT_PATH.format(report): report for report in results}
    )
    metric_dfs = [
        decoded.select(report_name, flag_label(is_loaded(), *_RESPONSE_COUNTS))
    ]
    for report, output_dfs in succeeded.items():
        metric_dfs += [
            df.select(lit(report), lit(metric))
            for metric, df in zip(_ROW_COUNTS, output_dfs)
        ]
    return (
        reduce(DataFrame.union, metric_dfs)
        .toDF("report", "counts_as")
        .groupBy("report")
        .agg(
            *(
                count_if(col("counts_as") == metric).alias(metric)
                for metric in _RESPONSE_COUNTS + _ROW_COUNTS
            )
        )
        .transform(with_every_label, "report", list(results))
        .withColumns(
            {
                metric: when(col("report").isin(list(succeeded)), col(metric))
                for metric in _ROW_COUNTS
            }
        )
    )


def _decode_mart_responses(responses: DataFrame, marts: Sequence[Mart]) -> DataFrame:
    paths = [REPORT_PATH.format(mart.report) for mart in marts]
    return stage_responses(responses.filter(col("report_path").isin(paths)))


def refresh_all_marts(
    spark: SparkSession,
    data_dir: str,
    *,
    reports: Sequence[str] = tuple(MARTS),
    as_of: datetime | None = None,
    zone: str = defaults.ZONE,
    all_or_nothing: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Refresh the marts from raw responses in one run, and return response and row counts per report."""
    if not reports or set(reports) - set(MARTS):
        raise ValueError(
            f"reports must be some of {', '.join(MARTS)}; got {list(reports)}"
        )
    responses = SourceTables(spark, data_dir)[RESPONSES]
    marts = [MARTS[report] for report in reports]
    settings = MartSettings(as_of, zone, all_or_nothing=all_or_nothing)
    return refresh_marts(
        responses, marts, resolve_output_folder(spark, output), settings
    )


def approval_mart_from_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Decode raw responses into the approval extract, then refresh the approval aging mart."""
    folder = resolve_output_folder(spark, output)
    decoded = _decode_mart_responses(
        SourceTables(spark, data_dir)[RESPONSES], [APPROVALS]
    )
    (mart_df, _), _ = run_concurrently(
        spark,
        partial(
            publish_from_responses, APPROVALS, decoded, folder, MartSettings(as_of)
        ),
        partial(quarantine_responses, decoded, folder),
    )
    return mart_df
