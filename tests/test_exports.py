import csv
import uuid
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException, ParseException

from dockledger.exports.csv_delivery import export_item_search, export_query
from dockledger.exports.paging import sales_orders_sorted_export
from dockledger.loads.scheduled import registry_load_all
from dockledger.reports.duckdb_sql import ITEM_MASTER, OPEN_SALES_ORDER_LINES
from tests.support import (
    assert_same_rows,
    at,
    database,
    list_output_files,
    read_rows_in_file_order,
    table,
    collect_tuples,
)


def test_parameters_are_bound_as_values(spark, make_data, out):
    # The first row's reason simulates a SQL injection attempt.
    sql_injection = "x' OR '1'='1\\"
    history = table(
        "work_order_id reason status_change_date",
        (1, sql_injection, "2025-03-09 02:30:00.5"),
        (2, "other", "2025-03-09 02:30"),
        (3, sql_injection, "2025-03-09 02:29"),
    )
    statement = """
        WITH late AS (FROM WIE_WO_STATUS_HISTORY SELECT * WHERE Status_Change_Date >= :since)
        SELECT Work_Order_Id, work_order_id, status_change_date, NULL AS nothing
        FROM late WHERE reason = :reason AND array_contains(:ids, work_order_id);"""
    parameters = {
        "since": at("2025-03-09 02:30"),
        "reason": sql_injection,
        "ids": [1, 2, 3],
    }
    data = make_data(wie_wo_status_history=history)
    result = export_query(
        spark, data, statement=statement, parameters=parameters, output=str(out)
    )
    assert collect_tuples(result) == [("1", "1", "2025-03-09 02:30:00", None)]
    (file,) = list_output_files(out / "query_result")
    assert next(csv.reader(file.read_text().splitlines())) == [
        "Work_Order_Id",
        "work_order_id_1",
        "status_change_date",
        "nothing",
    ]


def test_output_files_preserve_query_sort_order(spark, sample_data, out):
    export_query(
        spark,
        sample_data,
        statement="SELECT party_id FROM hz_parties ORDER BY 1 DESC",
        output=str(out),
    )
    files = list_output_files(out / "query_result")
    written_ids = [
        int(row["party_id"])
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(written_ids) > 1 and written_ids == sorted(written_ids, reverse=True)


@pytest.mark.parametrize(
    "statement, error",
    [
        ("SELECT nothing FROM hz_parties", AnalysisException),
        ("DROP VIEW hz_parties", ParseException),
    ],
)
def test_invalid_statement_raises_and_writes_no_output(
    spark, sample_data, out, statement, error
):
    with pytest.raises(error):
        export_query(spark, sample_data, statement=statement, output=str(out))
    assert not out.exists()


def test_query_supports_any_dataset_column_aliases_and_trailing_comments(
    spark, sample_data
):
    statement = """
        SELECT (SELECT count(*) FROM Report_Extracts) AS `Extract Rows`, count(*) AS `Orders (All)`, '; --' AS Note
        FROM order_records; -- it's done
        /* ; */"""
    result = export_query(spark, sample_data, statement=statement)
    counts = (
        str(len(database(sample_data).table(name)))
        for name in ("report_extracts", "order_records")
    )
    assert result.columns == [
        "Extract Rows",
        "Orders (All)",
        "Note",
    ] and collect_tuples(result) == [(*counts, "; --")]


def test_item_search_by_class_and_organization(spark, sample_data):
    counts_sql = f"SELECT item_class_name, organization_name, count(*) FROM ({ITEM_MASTER}) GROUP BY ALL ORDER BY 3 DESC"
    item_class, organization, count = (
        database(sample_data).sql(counts_sql).fetchall()[0]
    )
    result = export_item_search(
        spark,
        sample_data,
        item_class=item_class,
        organization=organization,
        organizations=[],
    )
    assert (
        collect_tuples(result, "item_class_name", "organization_name")
        == [(item_class, organization)] * count
    )


def test_paginated_export_contains_all_rows_in_sort_order(spark, rough_data, out):
    pages_df = sales_orders_sorted_export(spark, rough_data, output=str(out))
    columns = pages_df.columns[1:]
    report = database(rough_data).sql(
        f"SELECT {', '.join(columns)} FROM ({OPEN_SALES_ORDER_LINES})"
    )
    assert_same_rows(collect_tuples(pages_df, *columns), report.fetchall())

    written_rows = read_rows_in_file_order(out / "sales_order_pages")
    expected = report.order(
        "order_number DESC NULLS LAST, creation_date NULLS LAST, line_number NULLS LAST"
    ).fetchall()
    assert len(list_output_files(out / "sales_order_pages")) > 1
    assert [tuple(row.values())[:4] for row in written_rows] == [
        (n, *row[:3]) for n, row in enumerate(expected, 1)
    ]


ORDERS = [
    (
        2**62,
        " Größe ",
        Decimal("-123456789012345678.0000000001"),
        at("2025-03-09 02:30:00.000001"),
    ),
    (None, None, None, None),
    *((n, "", Decimal(n), at("2025-01-01")) for n in range(-3, 20)),
]
