"""Approval backlog by assignee and approval wait times."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    count,
    count_distinct,
    desc,
    explode_outer,
    isnull,
    percentile_approx,
    split,
    transform,
    trim,
)

from dockledger.functions.times import month_of
from dockledger.marts.definitions import APPROVALS
from dockledger.marts.mart import MartSettings
from dockledger.operators.groups import first_per_group
from dockledger.sources.catalog import SourceTables

WAIT_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def get_latest_steps(approvals: DataFrame) -> DataFrame:
    """Return the latest record for each approval step in the typed mart."""
    latest_first = [desc("extracted_at"), desc("record_id")]
    return first_per_group(
        approvals, ["document_number_id", "running_number"], latest_first
    )


def count_open_steps_by_assignee(approvals: DataFrame) -> DataFrame:
    """Count the open steps in the latest extract. A step counts once for each of its assignees."""
    latest_extract = approvals.select(F.max("extracted_at").alias("extracted_at"))
    assignees = array_distinct(
        array_remove(transform(split("assignees", ","), lambda name: trim(name)), "")
    )
    return (
        get_latest_steps(approvals.join(latest_extract, "extracted_at", "left_semi"))
        .filter(isnull("action_date"))
        .withColumn("assignee", explode_outer(assignees))
        .groupBy("assignee", "duration_days")
        .agg(
            count("*").alias("step_count"),
            count_distinct("document_number_id").alias("document_count"),
            F.max("duration_hours").alias("max_hours"),
        )
    )


def estimate_wait_quantiles(approvals: DataFrame) -> DataFrame:
    """Estimate wait time quantiles of completed steps, using one mergeable sketch per document type and month."""
    quantiles = percentile_approx(
        "duration_hours", list(WAIT_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        get_latest_steps(approvals)
        .dropna(subset=["assigned_date", "action_date"])
        .groupBy("document_type", month_of("action_date").alias("month_start"))
        .agg(
            count("*").alias("step_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(WAIT_QUANTILES))
        )
    )


def _load_typed_approvals(
    spark: SparkSession, data_dir: str, as_of: datetime | None
) -> DataFrame:
    approvals, _ = APPROVALS.split(
        SourceTables(spark, data_dir).extract(APPROVALS.report), MartSettings(as_of)
    )
    return approvals


def approval_backlog_by_assignee(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Count pending approvals by assignee and age band in the latest extract."""
    return count_open_steps_by_assignee(_load_typed_approvals(spark, data_dir, as_of))


def approx_approval_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail wait times of completed approval steps by document type and month."""
    return estimate_wait_quantiles(_load_typed_approvals(spark, data_dir, as_of=None))
