import random
import re
from collections import defaultdict
from itertools import zip_longest

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import transform

from dockledger.functions.csv_text import split_record
from dockledger.ingest.conversion import (
    csv_files_to_parquet,
    report_payloads_to_parquet,
)
from dockledger.ingest.records import (
    report_header_normalize,
    report_payload_cells,
    report_schema_inference,
)
from dockledger.ingest.responses import decode_responses, report_response_failures
from dockledger.operators.cleansing import clean_name, deduplicate_names
from dockledger.sources.catalog import SourceTables
from dockledger.sources.files import get_current_version_path
from dockledger.sources.folders import to_safe_folder_name
from tests.payloads import envelope, parse_response, responses
from tests.support import assert_same_rows, read_rows_in_file_order, collect_tuples

ADHOC_FOLDER = to_safe_folder_name("Custom/Supply/adhoc.xdo")
XLS_MAGIC_BYTES = bytes.fromhex("D0CF11E0")


@pytest.fixture(scope="module")
def answers(rough_data):
    rows = pq.read_table(f"{rough_data}/report_responses.parquet").to_pylist()
    return [
        (
            row["response_id"],
            row["report_path"],
            *parse_response(row["status"], row["body"]),
        )
        for row in rows
    ]


@pytest.fixture(scope="module")
def loaded(answers):
    return [
        (response_id, path, records[0], records[1:])
        for response_id, path, _, _, records in answers
        if records
    ]


def collect_decoded_responses(spark, data_dir):
    decoded_df = decode_responses(SourceTables(spark, data_dir)["report_responses"])
    return sorted(
        decoded_df.withColumn("records", transform("records", split_record)).collect()
    )


def test_decode_responses_classifies_outcomes(spark, make_data):
    # All of these responses are synthetic, and most are deliberately malformed.
    cases = {
        envelope("A,B\n1,2"): "loaded",
        envelope("\ufeffA\r\n\r\n", tag="reportBytes"): "loaded",
        '<reportBytes kind="csv">QQ==</reportBytes><reportBytes>!</reportBytes>': "loaded",
        (500, envelope("A")): "failed",
        (None, envelope("A")): "failed",
        None: "no_payload",
        "<reportBytesTotal>QQ==</reportBytesTotal>": "no_payload",
        "<reportBytes> \n</reportBytes>": "no_payload",
        "<a:reportBytes/><reportBytes>QQ==</reportBytes>": "no_payload",
        "<reportBytes>QQ==": "no_payload",
        "<reportBytes>QQ</reportBytes>": "bad_base64",
        "<reportBytes>QQ==QQ==</reportBytes>": "bad_base64",
        "<reportBytes>Q<b/>Q==</reportBytes>": "bad_base64",
        envelope(XLS_MAGIC_BYTES): "spreadsheet",
        envelope(b"PK\x03\x04A"): "zip",
        envelope(b"A\n\xff"): "bad_csv",
        envelope(b"A\n\xed\xa0\x80"): "bad_csv",
        envelope("\ufeff\n\n"): "bad_csv",
        envelope('A\n"open'): "bad_csv",
        envelope('A\n"x"y'): "bad_csv",
        envelope("A\n1,"): "bad_csv",
    }
    rows = collect_decoded_responses(
        spark, make_data(report_responses=responses(*cases))
    )
    assert dict(zip(cases, (row.outcome for row in rows))) == cases


def test_decoding_random_csv_matches_reference_parser(spark, make_data):
    rng = random.Random(8)
    tokens = [
        "a",
        "é",
        " ",
        ",",
        ",",
        '"',
        '""',
        '"x,\n"',
        "\n",
        "\r\n",
        "\r",
        "\\",
        "\x00",
        "\u2028",
        "😀",
    ]
    payloads = [
        rng.choice(["", "A,B,C\n"]) + "".join(rng.choices(tokens, k=rng.randint(1, 9)))
        for _ in range(3000)
    ]
    payloads += ['A\n"' + 'x""\n' * 100_000 + '"', "A,B\n" + '1,"2"\n' * 50_000]
    bodies = list(map(envelope, payloads))
    for row, body in zip(
        collect_decoded_responses(
            spark, make_data(report_responses=responses(*bodies))
        ),
        bodies,
        strict=True,
    ):
        assert (
            row.outcome,
            row.payload_bytes,
            row.header and [row.header, *row.records],
        ) == parse_response(200, body)


def test_conversion_accounts_for_every_response_and_record(
    spark, rough_data, answers, loaded, out
):
    assert_same_rows(
        report_payloads_to_parquet(spark, rough_data, output=str(out)),
        [
            (*metadata, records and len(records[0]), records and len(records) - 1)
            for *metadata, records in answers
        ],
    )
    assert_same_rows(
        spark.read.schema("response_id bigint, record_no bigint").parquet(
            f"{out}/reports/*/*"
        ),
        [
            (response_id, n + 1)
            for response_id, _, _, records in loaded
            for n in range(len(records))
        ],
    )
    assert_same_rows(
        collect_tuples(
            spark.read.parquet(f"{out}/quarantine/responses"), "response_id", "outcome"
        ),
        [
            (response_id, outcome)
            for response_id, _, outcome, _, _ in answers
            if outcome != "loaded"
        ],
    )


def test_output_columns_are_matched_by_name_with_inferred_types(spark, make_data, out):
    payloads = [
        "Qty,QTY,Qty,Response ID,a.b\n1,x,2,007,\n3",
        "QTY,,Qty\ny,z,2.5",
        "Unused",
    ]
    report_payloads_to_parquet(
        spark,
        make_data(report_responses=responses(*map(envelope, payloads))),
        output=str(out),
    )
    output_df = spark.read.parquet(
        get_current_version_path(f"{out}/reports/{ADHOC_FOLDER}")
    )
    assert dict(output_df.drop("response_id", "record_no").dtypes) == {
        "qty": "string",
        "qty_1": "double",
        "unused": "string",
        "unnamed": "string",
        "qty_2": "double",
        "response_id_1": "bigint",
        "a.b": "string",
    }
    assert_same_rows(
        collect_tuples(
            output_df,
            "response_id",
            "record_no",
            "qty",
            "qty_1",
            "qty_2",
            "response_id_1",
            "unnamed",
        ),
        [
            (1, 1, "x", 1.0, 2.0, 7, None),
            (1, 2, None, 3.0, None, None, None),
            (2, 1, "y", 2.5, None, None, "z"),
        ],
    )


def test_too_wide_or_unwritable_report_does_not_block_other_reports(
    spark, make_data, out
):
    payloads = {
        "healthy": ["A\n1"],
        "wide": ["A,B,C\n1,2,3"],
        "drifting": ["A,B\n1,2", "C\n3"],
        "blocked": ["A\n1"],
    }
    response_rows = [
        row
        for name, texts in payloads.items()
        for row in responses(*map(envelope, texts), report=name)
    ]
    report_dirs = {
        name: out / "reports" / to_safe_folder_name(f"Custom/Supply/{name}.xdo")
        for name in payloads
    }
    report_dirs["blocked"].parent.mkdir(parents=True)
    report_dirs["blocked"].write_text("a file where the table should go")
    report_payloads_to_parquet(
        spark,
        make_data(report_responses=response_rows),
        widest_table=2,
        output=str(out),
    )
    assert [row["a"] for row in read_rows_in_file_order(report_dirs["healthy"])] == [1]
    for name in ("wide", "drifting"):
        cells = {
            row["column_name"]: row["cell_text"]
            for row in read_rows_in_file_order(report_dirs[name])
        }
        assert cells == {"A": "1", "B": "2", "C": "3"}


def test_report_payload_cells(spark, rough_data, loaded):
    expected = [
        (response_id, record_no, column_no, path, name, cell or None)
        for response_id, path, header, records in loaded
        for record_no, record in enumerate(records, 1)
        for column_no, (name, cell) in enumerate(zip_longest(header, record), 1)
    ]
    assert_same_rows(report_payload_cells(spark, rough_data), expected)


def test_report_schema_inference(spark, rough_data, loaded):
    cells_by_column = defaultdict(list)
    response_ids_by_column = defaultdict(set)
    for response_id, path, header, records in loaded:
        for position, name in enumerate(header):
            response_ids_by_column[path, name].add(response_id)
            cells_by_column[path, name] += [
                record[position] if position < len(record) else "" for record in records
            ]

    def infer_type(non_empty_cells: list[str]) -> str:
        if non_empty_cells and all(
            re.fullmatch(r"[+-]?[0-9]+", cell) and -(2**63) <= int(cell) < 2**63
            for cell in non_empty_cells
        ):
            return "bigint"
        numeric_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        return (
            "double"
            if non_empty_cells
            and all(re.fullmatch(numeric_pattern, cell) for cell in non_empty_cells)
            else "string"
        )

    expected = [
        (
            *key,
            infer_type(list(filter(None, values))),
            len(response_ids_by_column[key]),
            len(values) - values.count(""),
            values.count(""),
        )
        for key, values in cells_by_column.items()
    ]
    assert_same_rows(report_schema_inference(spark, rough_data), expected)


def test_report_header_normalize(spark, rough_data, loaded):
    expected = [
        (response_id, column_no, path, *names)
        for response_id, path, header, _ in loaded
        for column_no, names in enumerate(
            zip(header, deduplicate_names(map(clean_name, header))), 1
        )
    ]
    assert_same_rows(report_header_normalize(spark, rough_data), expected)


def test_failures_include_server_error_detail(spark, make_data, out):
    unrecognized_bodies = [
        None,
        "<html/>",
        '{"Detail": "x"}',
        '{"detail": null}',
        '[{"detail": "x"}]',
        '{"detail": "x"} y',
        "{'detail': 1}",
        '{"detail": 1.2.3}',
    ]
    cases = {
        '{"detail": " a \\"b\\" \\u00e4"}': ' a "b" ä',
        '{"detail": [{"z": 1, "a": null}]}': '[{"z":1,"a":null}]',
        '{"detail": ""}': "",
        '{"n": 1, "detail": 300000012345678901.25}': "300000012345678901.25",
        '{"detail": {"a 1": [1e400, -0.10], "b": [0, "2"]}}': '{"a 1":[1e400,-0.10],"b":[0,"2"]}',
        '{"n": 1, "detail": "[0,\\"2\\"] 3"}': '[0,"2"] 3',
        '{"detail": false}': "false",
        **dict.fromkeys(unrecognized_bodies, "Unknown Extraction Error"),
    }
    data_dir = make_data(
        report_responses=responses(
            *((500, body) for body in cases), '{"detail": "fine"}'
        )
    )
    failures = sorted(
        report_response_failures(spark, data_dir, output=str(out)).collect()
    )
    assert [row.error_detail for row in failures] == list(cases.values())
    assert collect_tuples(
        spark.read.parquet(f"{out}/answered_responses"), "response_id"
    ) == [(len(cases) + 1,)]


def test_csv_conversion_requires_matching_headers(spark, tmp_path, out):
    (csv_dir := tmp_path / "csv").mkdir()
    (csv_dir / "a.csv").write_text("qty,price\n1,2.5\n")
    csv_files_to_parquet(spark, str(csv_dir), name="lines", output=str(out))
    (csv_dir / "b.csv").write_text("price,qty\n200,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        csv_files_to_parquet(spark, str(csv_dir), name="lines", output=str(out))
    assert read_rows_in_file_order(out / "lines") == [{"qty": 1, "price": 2.5}]
