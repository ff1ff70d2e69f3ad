from datetime import date, timezone
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from dockledger.operators.columns import SchemaMismatch
from dockledger.session import create_local_df, run_isolated, session_settings
from dockledger.sources.catalog import SourceTables, conform_to_schema
from dockledger.sources.files import read_csv, write_csv, write_parquet
from dockledger.sources.folders import to_safe_folder_name
from dockledger.sources.targets import (
    KeyedTable,
    read_snapshot,
    overwrite_days,
    overwrite_snapshot,
)
from dockledger.sources.workspace import materialize, get_shared_folder
from tests.support import assert_same_rows, at, collect_tuples

DAYS = [date(2025, 1, n) for n in (1, 2, 3, 4)]


def test_declared_tables_are_readable_and_names_are_case_insensitive(
    spark, sample_data
):
    tables = SourceTables(spark, sample_data)
    assert all(tables[name].columns for name in tables)
    assert tables["EGP_SYSTEM_ITEMS_B"] is tables["egp_system_items"]
    assert "HZ_PARTIES" in tables and "nothing" not in tables


def test_conform_to_schema_reports_missing_columns_and_type_mismatches(spark):
    df = create_local_df(spark, [("1",)], "id string")
    with pytest.raises(SchemaMismatch, match="orders lacks columns: day"):
        conform_to_schema(df, {"id": "string", "day": "date"}, "orders")
    with pytest.raises(SchemaMismatch, match="orders: id is string, not bigint"):
        conform_to_schema(df, {"id": "bigint"}, "orders")


def test_conform_to_schema_widens_ints_and_casts_timestamps_to_ntz(spark):
    timestamp = at("2025-03-09 02:30:00.000001")
    df = create_local_df(
        spark,
        [(1, timestamp.replace(tzinfo=timezone.utc), "")],
        "id int, t timestamp, more string",
    )
    conformed_df = conform_to_schema(
        df, {"id": "bigint", "t": "timestamp_ntz"}, "orders"
    )
    assert conformed_df.dtypes == [("id", "bigint"), ("t", "timestamp_ntz")]
    assert collect_tuples(conformed_df) == [(1, timestamp)]


def test_csv_round_trip_preserves_edge_case_strings(spark, out):
    values = [
        " a ",
        '"',
        'x""y',
        ",",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\\",
        'a\\"b',
        "#c",
        "nan",
        "ü€😀",
        "z" * 50_000,
    ]
    rows = [(value, value) for value in values]
    stored_df = write_csv(
        create_local_df(spark, [*rows, ("", None)], "a string, `b, c` string"), str(out)
    )
    assert stored_df.columns == ["a", "b, c"]
    assert_same_rows(stored_df, [*rows, (None, None)])


def test_csv_preserves_null_rows_and_header_of_empty_result(spark, out):
    assert (
        collect_tuples(
            write_csv(
                create_local_df(spark, [(None,), (None,)], "a string"),
                str(out / "nulls"),
            )
        )
        == [(None,)] * 2
    )
    empty_df = write_csv(
        create_local_df(spark, [], "a string, b string"), str(out / "empty")
    )
    assert empty_df.columns == ["a", "b"] and empty_df.isEmpty()


@pytest.mark.parametrize("write", [write_parquet, write_csv])
def test_failed_write_preserves_output_and_empty_write_overwrites_it(spark, out, write):
    df = materialize(create_local_df(spark, [("good",)], "v string"))
    stored_df = write(df, str(out))
    with pytest.raises(Exception, match="lost"):
        write(df.withColumn("v", raise_error("lost").cast("string")), str(out))
    assert collect_tuples(stored_df) == [("good",)]
    assert write(df.filter("v = 'other'"), str(out)).isEmpty()


def test_csv_types_are_inferred_from_every_record(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'id,qty,note\r\n1,2,"two\nlines"\r\n2,2.5,\r\n')
    df = read_csv(spark, str(tmp_path), infer_types=True)
    assert collect_tuples(df) == [(1, 2.0, "two\nlines"), (2, 2.5, None)]


@given(st.text(), st.text())
def test_folder_names_are_safe_and_distinct(name, other_name):
    assert to_safe_folder_name(name)[0].isalnum() and not set(
        to_safe_folder_name(name)
    ) & set("/.*=:%")
    assert (to_safe_folder_name(name) == to_safe_folder_name(other_name)) == (
        name == other_name
    )


def make_load_day_df(spark, *rows):
    return create_local_df(spark, rows, "v string, load_day date")


def test_overwrite_days_clears_stale_partitions_and_preserves_others(spark, out):
    assert overwrite_days(
        make_load_day_df(spark, *(("old", day) for day in DAYS[:3])), str(out), DAYS
    )
    first_day_files = list((out / "load_day=2025-01-01").iterdir())

    assert overwrite_days(
        make_load_day_df(spark, ("new", DAYS[2]), ("new", DAYS[3])), str(out), DAYS[1:]
    )
    assert not overwrite_days(make_load_day_df(spark), str(out), DAYS)
    assert_same_rows(
        spark.read.parquet(str(out)),
        [("old", DAYS[0]), ("new", DAYS[2]), ("new", DAYS[3])],
    )
    assert list((out / "load_day=2025-01-01").iterdir()) == first_day_files


def test_failed_write_preserves_existing_day_partitions(spark, out):
    overwrite_days(make_load_day_df(spark, ("old", DAYS[0])), str(out), DAYS)
    failing_df = materialize(make_load_day_df(spark, ("new", DAYS[0]))).withColumn(
        "v", raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        overwrite_days(failing_df, str(out), DAYS)
    assert collect_tuples(spark.read.parquet(str(out))) == [("old", DAYS[0])]


def test_empty_and_failed_loads_preserve_snapshot(spark, out):
    old_df, new_df = (
        materialize(make_load_day_df(spark, (value, None))) for value in ("old", "new")
    )
    assert overwrite_snapshot(old_df, str(out)) and overwrite_snapshot(new_df, str(out))
    assert not overwrite_snapshot(make_load_day_df(spark), str(out))
    with pytest.raises(Exception, match="lost"):
        overwrite_snapshot(
            old_df.withColumn("v", raise_error("lost").cast("string")), str(out)
        )
    assert collect_tuples(read_snapshot(spark, str(out), new_df.schema)) == [
        ("new", None)
    ]


def test_merge_rewrites_only_affected_buckets(spark, out):
    table = KeyedTable(str(out), "k", ids_per_stretch=100)

    def merge(*rows):
        return table.merge(
            create_local_df(spark, rows, "k string, v int"),
            lambda df: df.groupBy("k").agg(F.max("v").alias("v")),
        )

    merge(("1", 1), ("150", 1), ("151", 1), ("n/a", 1))
    old_bucket_files = list((out / "key_bucket=0").iterdir())
    assert_same_rows(
        merge(("150", 2), ("152", 2)),
        [("1", 1), ("150", 2), ("151", 1), ("152", 2), ("n/a", 1)],
    )
    assert list((out / "key_bucket=0").iterdir()) == old_bucket_files


def test_merge_writes_one_file_per_bucket(spark, out):
    df = create_local_df(spark, [(str(n),) for n in range(200)], "k string")
    assert (
        KeyedTable(str(out), "k", ids_per_stretch=10)
        .merge(df, lambda merged: merged.repartition(4))
        .count()
        == 200
    )
    assert len(list(out.glob("key_bucket=*/part-*"))) == 20


def test_materialize_writes_to_shared_folder(spark):
    file, *_ = materialize(spark.range(3)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_stub = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark_stub)


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.dockledger.unset": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.dockledger.unset", None) is None


def test_run_isolated_continues_after_failure(spark):
    results = run_isolated(spark, {"bad": lambda: 1 / 0, "good": spark.range(3).count})
    assert isinstance(results["bad"], ZeroDivisionError) and results["good"] == 3
