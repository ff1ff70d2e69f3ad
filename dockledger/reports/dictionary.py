"""Search the ERP data dictionary to find which table stores a field."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockledger.functions.filters import equals, like, combine_optional_filters
from dockledger.reports.publish import publish
from dockledger.sources.catalog import SourceTables, Tables


def dictionary_rows(tables: Tables) -> DataFrame:
    """Left join table metadata to column metadata. Filtering on column metadata drops tables with no columns."""
    return (
        tables["fnd_tables"]
        .withColumnRenamed("description", "table_desc")
        .join(tables["fnd_columns"], "table_id", "left")
        .select(
            "application_short_name",
            "table_name",
            "table_desc",
            "table_type",
            "tablespace_type",
            "last_update_date",
            col("column_name").alias("fc_column"),
            "column_type",
            "description",
            col("column_sequence").alias("_sequence"),
        )
    )


def dictionary_search(
    spark: SparkSession,
    data_dir: str,
    *,
    table_like: str | None = "%USER%",
    tablespace: str | None = "TRANSACTION_TABLES",
    column_description_like: str | None = "%name%",
    application: str | None = None,
    table_description_like: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Search the data dictionary for columns. An empty argument disables its filter."""
    predicate = combine_optional_filters(
        ("table_name", like, table_like),
        ("tablespace_type", equals, tablespace),
        ("description", like, column_description_like),
        ("application_short_name", equals, application),
        ("table_desc", like, table_description_like),
    )
    df = dictionary_rows(SourceTables(spark, data_dir)).filter(predicate)
    return publish(df, output, "dictionary_search", ["table_name", "_sequence"])
