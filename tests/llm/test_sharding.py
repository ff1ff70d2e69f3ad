from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import least, lit, spark_partition_id

from dockledger.llm.sharding import shuffle_into_shards, write_shards
from dockledger.session import get_shuffle_partitions
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_same_rows, collect_tuples


def test_written_shards_contain_each_row_once_in_contiguous_slots(spark, out):
    rows = [*((n, "copy", "a") for n in range(50)), *make_edge_case_rows()]
    written_df = write_shards(
        documents(spark, rows).withColumn("Shard", lit("old")),
        str(out),
        7,
        bucket_bytes=20_000,
    )
    assert_same_rows(collect_tuples(written_df, "doc_id", "text", "source"), rows)
    assignments = sorted(collect_tuples(written_df, "shard", "slot"))
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert set(shard_sizes.values()) == {8, 9}
    assert assignments == [
        (shard, slot) for shard in range(7) for slot in range(shard_sizes[shard])
    ]
    with pytest.raises(AnalysisException):
        write_shards(documents(spark, rows), str(out), 7)


def test_shuffle_order_is_random_and_depends_only_on_rows_and_seed(spark):
    def get_shuffled_ids(num_partitions: int, seed: int) -> list[int]:
        # A third of the rows are identical.
        input_df = spark.range(0, 3000, 1, num_partitions).select(
            least("id", lit(2000)).alias("id")
        )
        assignments = collect_tuples(
            shuffle_into_shards(input_df, 4, seed=seed, bucket_bytes=1000),
            "shard",
            "slot",
            "id",
        )
        return [row_id for _, _, row_id in sorted(assignments)]

    baseline = get_shuffled_ids(2, 0)
    assert baseline == get_shuffled_ids(5, 0) != get_shuffled_ids(2, 1)
    assert (
        abs(np.corrcoef(baseline, range(3000))[0, 1]) < 0.06
        and abs(np.corrcoef(baseline[1:], baseline[:-1])[0, 1]) < 0.06
    )


def test_buckets_are_evenly_distributed_across_partitions(spark):
    num_partitions = get_shuffle_partitions(spark)
    rows_per_bucket = 1000
    input_df = spark.range(2 * num_partitions * rows_per_bucket - 1)
    sharded_df = shuffle_into_shards(input_df, 4, bucket_bytes=8 * rows_per_bucket)
    partition_sizes = Counter(
        collect_tuples(sharded_df.select(spark_partition_id().alias("task")), "task")
    )
    assert list(partition_sizes.values()) == pytest.approx(
        [2 * rows_per_bucket] * num_partitions, rel=0.1
    )


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_rows_than_shards(spark, out, count):
    written_df = write_shards(
        documents(spark, make_edge_case_rows()[:count]), str(out), 24
    )
    assert collect_tuples(written_df, "slot") == [(0,)] * count
