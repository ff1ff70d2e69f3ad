"""Streaming tests that ingest one file at a time. Each micro-batch is written, fails before commit, and is retried."""

import os
import uuid
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from dockledger.session import create_local_df, session_settings
from dockledger.sources import schemas
from dockledger.sources.catalog import SourceTables
from dockledger.streaming.extracts import LANDING_COLUMNS, SalesExtractRefresh
from dockledger.streaming.job import StreamJob
from dockledger.streaming.movements import (
    DailyMovementTotals,
    MovementLog,
    stream_movement_dedup,
)
from dockledger.streaming.responses import ResponseIngest, stream_response_ingest
from dockledger.streaming.returns import ReceiptReturnMatch
from dockledger.streaming.tables import UpsertTable
from dockledger.streaming.work_orders import EarlyCompletionAlerts, WorkOrderState
from tests.payloads import envelope, parse_response, responses
from tests.support import make_arrow_table, assert_same_rows, at, table, collect_tuples

MOVEMENTS = schemas.TABLES["inv_material_txns"]


def to_spark_schema(columns: schemas.Columns) -> StructType:
    return StructType.fromDDL(schemas.to_ddl(columns))


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def deliver(landing, monkeypatch):
    def run_batch(job: StreamJob, columns: schemas.Columns, rows: list[dict]):
        pq.write_table(
            make_arrow_table(columns, rows), landing / f"{uuid.uuid4().hex}.parquet"
        )
        original_write_batch = job.write_batch

        def write_then_fail(batch_df, batch_id):
            original_write_batch(batch_df, batch_id)
            raise InterruptedError("stopped before the commit")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="before the commit"
        ):
            patch.setattr(job, "write_batch", write_then_fail)
            job.start(str(landing), to_spark_schema(columns)).awaitTermination()
        job.start(str(landing), to_spark_schema(columns)).awaitTermination()
        return job.result()

    return run_batch


def test_duplicates_are_dropped_regardless_of_lateness(spark, deliver, out):
    job = MovementLog(spark, str(out))
    old, new = table(
        "transaction_id transaction_date", (1, "2020-01-01"), (2, "2025-01-01")
    )
    deliver(job, MOVEMENTS, [old, old, new])
    assert_same_rows(
        collect_tuples(
            deliver(job, MOVEMENTS, [old, {"transaction_id": 3}]), "transaction_id"
        ),
        [(1,), (2,), (3,)],
    )


def test_backdated_movement_updates_totals_for_its_local_date(spark, deliver, out):
    job = DailyMovementTotals(spark, str(out))
    first, recent, late = table(
        "transaction_id transaction_date transaction_quantity",
        (1, "2025-01-01 17:00", 5),
        (2, "2025-07-01", None),
        (3, "2025-01-02 16:59:59.9", -2),
    )
    deliver(job, MOVEMENTS, [first, recent])
    assert_same_rows(
        deliver(job, MOVEMENTS, [first, late]),
        [(None, None, date(2025, 1, 2), 2, 3), (None, None, date(2025, 7, 1), 1, 0)],
    )


def test_late_event_is_counted_without_overwriting_latest_status(
    spark, deliver, make_data, out
):
    completed, closed = 2, 3
    statuses = table(
        "wo_status_id wo_status_name",
        (completed, "Completed"),
        (closed, "Closed"),
        (closed, "closed "),
        language="US",
    )
    job = WorkOrderState(
        spark, SourceTables(spark, make_data(wie_wo_statuses_tl=statuses)), str(out)
    )
    close, reopen, close_again = table(
        "status_change_date old_status_id new_status_id",
        ("2025-01-01", None, closed),
        ("2025-02-01", closed, completed),
        ("2025-03-01", completed, closed),
        work_order_id=1,
    )
    columns = schemas.TABLES["wie_wo_status_history"]
    deliver(job, columns, [close_again, reopen])
    assert collect_tuples(
        deliver(job, columns, [close, {**reopen, "reason": "sent again"}])
    ) == [(1, closed, at("2025-03-01"), at("2025-01-01"), at("2025-03-01"), 1, 3)]


def test_alert_is_raised_changed_and_withdrawn(spark, deliver, make_data, out):
    issue, completion = 1, 2
    types = table(
        "transaction_type_id transaction_type_name",
        (issue, "Material Issue"),
        (completion, "Product Completion"),
    )
    job = EarlyCompletionAlerts(
        spark, SourceTables(spark, make_data(inv_transaction_types_vl=types)), str(out)
    )

    def ingest_and_get_alerts(*rows: tuple) -> list[tuple]:
        movements = table(
            "transaction_source_id transaction_type_id transaction_date",
            *rows,
            transaction_source_type_id=5,
        )
        return sorted(
            collect_tuples(
                deliver(job, MOVEMENTS, movements), "work_order_id", "days_early"
            )
        )

    initial_rows = [
        row
        for n in (1, 2)
        for row in ((n, completion, "2025-01-01"), (n, issue, "2025-01-09"))
    ]
    assert ingest_and_get_alerts(*initial_rows, (3, completion, "2025-01-01")) == [
        (1, 8),
        (2, 8),
    ]
    assert ingest_and_get_alerts(
        (1, issue, "2025-01-02"), (2, issue, "2025-01-20")
    ) == [(1, 1), (2, 8)]
    assert ingest_and_get_alerts((1, issue, "2025-01-01 23:00")) == [(2, 8)]
    assert_same_rows(
        collect_tuples(
            job.table("alerts").read(), "work_order_id", "changed_in_batch", "change"
        ),
        [(1, 0, "raised"), (2, 0, "raised"), (1, 1, "changed"), (1, 2, "withdrawn")],
    )


def test_return_matches_late_arriving_receipts(spark, deliver, out):
    job = ReceiptReturnMatch(spark, str(out))
    columns = schemas.TABLES["rcv_transactions"]
    returns = table(
        "record_id transaction_date",
        (1, "2025-01-31 12:00"),
        transaction_type="RETURN TO VENDOR",
        shipment_line_id=5,
    )
    receipts = table(
        "record_id transaction_date",
        (2, "2025-01-01 11:59:59.999999"),
        (3, "2025-01-01 12:00"),
        (4, "2025-01-31 12:00"),
        (5, "2025-01-31 12:00:00.000001"),
        (6, None),
        transaction_type="RECEIVE",
        shipment_line_id=5,
    )
    assert deliver(job, columns, returns).isEmpty()
    assert_same_rows(
        collect_tuples(
            deliver(job, columns, receipts), "receipt_record_id", "hours_to_return"
        ),
        [(3, 720.0), (4, 0.0)],
    )


def test_extract_runs_can_span_batches_and_arrive_out_of_order(spark, deliver, out):
    job = SalesExtractRefresh(spark, str(out))

    def ingest_and_get_orders(*rows: tuple) -> set[str]:
        sales = table(
            "extracted_at creation_date2 order_number",
            *rows,
            report="sales_orders",
            customer_name="nan",
        )
        result = deliver(
            job,
            LANDING_COLUMNS,
            [*sales, {**sales[0], "report": "approvals", "order_number": "other"}],
        )
        return {
            row.order_number for row in result.collect() if row.customer_name is None
        }

    oldest = "2025-01-20"
    middle = "2025-02-03"
    newest = "2025-02-17"
    first_batch = [
        (oldest, "2025-01-02", "a"),
        (oldest, "2025-01-10", "b"),
        (newest, "2025-02-01", "c"),
        (newest, "TBD", "x"),
    ]
    assert ingest_and_get_orders(*first_batch) == {"a", "b", "c"}
    # The middle run's only row is already superseded, but the run still clears the day containing order b.
    assert ingest_and_get_orders((middle, "2025-02-02", "d")) == {"a", "c"}
    assert ingest_and_get_orders(
        (newest, "2025-02-01T08:00:00", "e"), (oldest, "2025-01-10", "f")
    ) == {"a", "c", "e"}
    assert collect_tuples(job.table("quarantine").read(), "order_number") == [("x",)]


def test_responses_and_records_are_written_exactly_once(spark, deliver, out):
    job = ResponseIngest(spark, str(out))
    assert deliver(job, schemas.RESPONSE_COLUMNS, responses((500, None))).count() == 1
    result = deliver(
        job, schemas.RESPONSE_COLUMNS, responses(*[envelope("A\n1\n2")] * 2, first_id=2)
    )
    assert_same_rows(
        collect_tuples(result, *result.columns[2:]),
        [("loaded", 2, 10, 4), ("failed", 1, 0, 0)],
    )


def test_replayed_responses_match_reference_parser(spark, rough_data):
    totals = defaultdict(lambda: (0, 0, 0))
    for row in pq.read_table(f"{rough_data}/report_responses.parquet").to_pylist():
        outcome, size, records = parse_response(row["status"], row["body"])
        key = (row["report_path"], row["requested_at"].date(), outcome)
        totals[key] = tuple(
            map(sum, zip(totals[key], (1, size or 0, len((records or [])[1:]))))
        )
    assert_same_rows(
        stream_response_ingest(spark, rough_data),
        [(*key, *sums) for key, sums in totals.items()],
    )


def test_rerun_without_new_files_is_noop(spark, sample_data, landing, out):
    pq.write_table(
        make_arrow_table(MOVEMENTS, [{"transaction_id": 1}]), landing / "a.parquet"
    )
    first, second = (
        stream_movement_dedup(spark, sample_data, landing=str(landing), output=str(out))
        for _ in range(2)
    )
    assert (
        sorted(first.inputFiles()) == sorted(second.inputFiles())
        and second.count() == 1
    )


def test_first_run_without_files_raises_file_not_found(spark, sample_data, landing):
    with pytest.raises(FileNotFoundError, match="nothing has landed"):
        stream_movement_dedup(spark, sample_data, landing=str(landing))


def test_live_stream_resumes_after_replay_and_ingests_file_with_old_mtime(
    spark, make_data, out
):
    data = make_data(inv_material_txns=table("transaction_id", (1,), (2,)))
    landing = out / "movement_log/landing"
    stream_movement_dedup(spark, data, output=str(out))
    with pytest.raises(FileExistsError):
        stream_movement_dedup(spark, data, output=str(out))

    pq.write_table(
        make_arrow_table(MOVEMENTS, table("transaction_id", (2,), (3,))),
        landing / "old.parquet",
    )
    os.utime(landing / "old.parquet", (0, at("2020-01-01").timestamp()))
    log_df = stream_movement_dedup(spark, data, landing=str(landing), output=str(out))
    assert_same_rows(collect_tuples(log_df, "transaction_id"), [(1,), (2,), (3,)])


def test_processing_time_trigger_ingests_files_as_they_arrive(spark, landing, out):
    job = MovementLog(spark, str(out))
    query = job.start(str(landing), to_spark_schema(MOVEMENTS), every="1 second")
    try:
        for transaction_id in (1, 2):
            pq.write_table(
                make_arrow_table(MOVEMENTS, [{"transaction_id": transaction_id}]),
                landing / "_arriving",
            )
            (landing / "_arriving").rename(landing / f"{transaction_id}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(collect_tuples(job.result(), "transaction_id"), [(1,), (2,)])


def test_upsert_table_reads_from_latest_complete_snapshot(spark, out):
    totals = UpsertTable(spark, str(out), ["k"], batches_per_snapshot=2)
    for batch_id, keys in enumerate(["ab", "b", "c", "c"]):
        totals.update(
            create_local_df(
                spark, [(key, batch_id) for key in keys], "k string, v int"
            ),
            batch_id,
        )
    (out / "batch_id=4" / "_temporary").mkdir(parents=True)

    assert_same_rows(
        collect_tuples(totals.read().filter("batch_id = 2"), "k", "v"),
        [("a", 0), ("b", 1), ("c", 2)],
    )
    assert_same_rows(totals.current(), [("a", 0), ("b", 1), ("c", 3)])
    assert_same_rows(totals.current(before_batch=2), [("a", 0), ("b", 1)])
    assert not any("batch_id=0" in file for file in totals.current().inputFiles())


def test_replay_state_partition_count_matches_session_shuffle_partitions(
    spark, make_data, out
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        stream_movement_dedup(
            spark,
            make_data(inv_material_txns=table("transaction_id", (1,))),
            output=str(out),
        )
    assert len(list(out.glob("movement_log/checkpoint/state/0/[0-9]*"))) == 5
