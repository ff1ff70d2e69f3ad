"""DataFrame and Column helpers shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    struct,
    to_json,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.types import DataType

from dockledger.llm.arrays import split_by_weight
from dockledger.operators.columns import prevent_filter_pushdown, named
from dockledger.session import session_settings
from dockledger.sources.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Approximate bytes of text per batch. Vectorised code needs many times its input size in memory.
SLICE_BYTES = 4 << 20

_MATERIALIZE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to a scratch table on shared storage and let Spark clean up the upstream shuffle files."""
    with session_settings(df.sparkSession, _MATERIALIZE_SETTINGS):
        return materialize(df)


def null_to_empty(column: str) -> Column:
    """Replace nulls in a text column with empty strings."""
    return coalesce(named(column), lit(""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it inside a higher-order function."""
    return transform(array(value), func)[0]


def split_text_batches(texts: pa.Array) -> list[slice]:
    return split_by_weight(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: DataType | str, text: Column
) -> Column:
    """Apply an Arrow array function to the UTF-8 bytes of whole texts, in row batches. Null is treated as empty."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null(b"")
        return pa.concat_arrays(
            [func(texts[batch]) for batch in split_text_batches(texts)]
        )

    return arrow_udf(apply_in_batches, return_type)(text.cast("binary"))


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Return a seeded 64-bit hash of all columns that is pseudorandom but deterministic across runs and retries."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        is_unhashable = "map<" in dtype or "variant" in dtype
        hash_inputs += [
            named(name).isNull(),
            to_json(named(name)) if is_unhashable else named(name),
        ]
    return xxhash64(lit(seed), *hash_inputs)


def row_key(df: DataFrame) -> Column:
    """Return a 128-bit content hash that identifies a row even when ids are null or duplicated."""
    return unhex(concat(F.hex(row_hash(df, 1)), F.hex(row_hash(df, 2))))


def to_keyed_rows(df: DataFrame) -> DataFrame:
    """Nest each row as (key, row) so that columns added by an operator cannot collide with the caller's."""
    # As a plain projection, the key would make the optimiser derive a constraint for every subset of the columns.
    return df.select(
        prevent_filter_pushdown(key=row_key(df), row=struct(*map(named, df.columns)))
    )


def deduplicate_by_key(keyed: DataFrame) -> DataFrame:
    """Keep one row per content key. Each task drops its local duplicates before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return keyed.withColumn("_copy", row_number).filter(col("_copy") == 1).drop("_copy")


def unpack_rows(keyed: DataFrame, replacements: dict[str, Column]) -> DataFrame:
    """Restore the original columns from `to_keyed_rows` output, overriding those in `replacements`."""
    column_names = keyed.schema["row"].dataType.names
    return keyed.select(
        *(replacements.get(name, col("row")[name]).alias(name) for name in column_names)
    )
