"""Partition source tables by day so that reports and loads benefit from partition pruning."""

from pyspark.sql import DataFrame, SparkSession

from dockledger.functions.times import day_of
from dockledger.sources.catalog import SourceTables, get_day_partition_column
from dockledger.sources.targets import rebalance_for_write, read_stored
from dockledger.sources.workspace import resolve_output_folder


def partition_source_by_day(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = "inv_material_txns",
    date_column: str = "transaction_date",
    output: str | None = None,
) -> DataFrame:
    """Copy a source table into another data folder, partitioned by day. Fails if the target already exists."""
    partition_column = get_day_partition_column(date_column)
    path = f"{resolve_output_folder(spark, output)}/{source.lower()}.parquet"
    df = SourceTables(spark, data_dir)[source].withColumn(
        partition_column, day_of(date_column)
    )
    rebalance_for_write(df, partition_column).write.parquet(
        path, partitionBy=partition_column, compression="snappy"
    )
    return read_stored(spark, path, df.schema)
