from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from dockledger.session import build_session, session_settings
from tests.support import DATASETS, LARGE_TABLE_SETTINGS, get_data_folder, write_tables

_NON_NULLABLE_COLUMNS = {
    "source_table",
    "report",
    "extracted_at",
    "report_path",
    "requested_at",
}


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Far from both UTC and the local zone, to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Plan queries as if every table were too large to broadcast."""
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture
def make_data(tmp_path):
    return partial(write_tables, tmp_path / "data")


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture(scope="session")
def sample_data():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def rough_data(sample_data, tmp_path_factory):
    """Write shuffled copies of the sample tables, injecting nulls and duplicate rows where a table allows it."""
    folder = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for name in DATASETS:
        table = pq.read_table(f"{sample_data}/{name}.parquet")
        key_column = table.column_names[0]
        if name == "inv_material_txns":
            table = table.group_by(table.column_names, use_threads=False).aggregate([])
        for position, column in enumerate(table.column_names):
            if column != key_column and column not in _NON_NULLABLE_COLUMNS:
                with_nulls = pc.if_else(
                    rng.random(len(table)) < 0.01, None, table[column]
                )
                table = table.set_column(position, column, with_nulls)
        row_indices = np.arange(len(table))
        if name not in ("wie_work_orders_b", "egp_system_items"):
            row_indices = np.concatenate(
                [row_indices, rng.choice(row_indices, len(row_indices) // 20)]
            )
        table = table.take(rng.permutation(row_indices))
        if key_column in ("record_id", "response_id", "delivery_detail_id"):
            table = table.set_column(0, key_column, pa.array(np.arange(len(table)) + 1))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
