"""Streaming ingestion of report server responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    isnull,
    lit,
    regexp_extract,
    zeroifnull,
)

from dockledger.functions.times import day_of
from dockledger.ingest.records import explode_records
from dockledger.ingest.responses import (
    LOADED,
    bad_responses,
    decode_responses,
    is_loaded,
)
from dockledger.session import create_local_df, run_concurrently
from dockledger.sources.catalog import SourceTables
from dockledger.sources.schemas import RESPONSES, RESPONSE_COLUMNS, to_ddl
from dockledger.streaming.job import StreamJob


def _to_text_records(decoded: DataFrame) -> DataFrame:
    """Explode responses into text records, adding the report's file name as the `report` partition column."""
    report_name = regexp_extract("report_path", r"(\w+)(?:\.\w+)?\z", 1)
    return explode_records(
        decoded, "report_path", report_name.alias("report"), "requested_at", "header"
    )


class ResponseIngest(StreamJob):
    """Writes each response once: to `responses`, with its text in `records`, or otherwise to `quarantine`.

    A report's schema may change between responses, so each record stores its header and fields as
    two arrays. The stream is stateless, and late responses are never dropped.
    """

    name = "response_ingest"
    arrival_column = "requested_at"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return decode_responses(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            run_concurrently(
                batch_df.sparkSession,
                partial(
                    self.table("responses").write,
                    batch_df.filter(is_loaded()).drop("records", "body"),
                    batch_id,
                ),
                partial(
                    self.table("records").write,
                    _to_text_records(batch_df),
                    batch_id,
                    partition_by="report",
                ),
                partial(
                    self.table("quarantine").write, bad_responses(batch_df), batch_id
                ),
            )
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        """Return response, byte and record counts per report, request day and outcome."""
        columns = ["report_path", "requested_at", "outcome", "payload_bytes"]
        responses = (
            self.table("responses")
            .read()
            .select(columns)
            .union(self.table("quarantine").read().select(columns))
        )
        schema = _to_text_records(
            decode_responses(create_local_df(self.spark, [], to_ddl(RESPONSE_COLUMNS)))
        ).schema
        records = (
            self.table("records")
            .read(schema)
            .select(*columns[:2], "record_no", lit(LOADED).alias("outcome"))
        )
        return (
            responses.unionByName(records, allowMissingColumns=True)
            .groupBy(
                "report_path", day_of("requested_at").alias("request_day"), "outcome"
            )
            .agg(
                count_if(isnull("record_no")).alias("response_count"),
                zeroifnull(F.sum("payload_bytes")).alias("payload_bytes"),
                count("record_no").alias("record_count"),
            )
        )


def stream_response_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    every: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Decode incoming report server responses, storing valid payloads and quarantining the rest."""
    return ResponseIngest(spark, output).run(
        SourceTables(spark, data_dir)[RESPONSES], landing, every
    )
