"""In-transit stock by lane and order clustering by shared pick batch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when, zeroifnull

from dockledger.functions.numbers import total
from dockledger.functions.rules import fulfillment_status
from dockledger.functions.times import local_today, time_literal
from dockledger.operators.columns import pick
from dockledger.operators.graphs import connected_components
from dockledger.operators.joins import prepare_for_skew_join
from dockledger.sources.catalog import SourceTables
from dockledger.sources.workspace import materialize


def aggregate_by_lane(transfer_lines: DataFrame, today: date) -> DataFrame:
    """Aggregate line counts and open quantity by source, destination and fulfilment status, without joins."""
    open_quantity = zeroifnull("shipped_qty") - zeroifnull("received_qty")
    is_in_transit = open_quantity > 0
    need_by_date = when(is_in_transit, col("need_by_date"))
    return transfer_lines.groupBy(
        "source_organization_id",
        "destination_organization_id",
        fulfillment_status().alias("to_fulfillment_status"),
    ).agg(
        count("*").alias("line_count"),
        count_if(is_in_transit).alias("in_transit_lines"),
        total(when(is_in_transit, open_quantity)).alias("in_transit_qty"),
        count_if(need_by_date < time_literal(today)).alias("overdue_lines"),
        F.min(need_by_date).alias("oldest_need_by"),
    )


def cluster_orders_by_batch(deliveries: DataFrame) -> DataFrame:
    """Assign each order to a cluster, the connected component of orders linked by shared pick batches.

    Orders in a batch are linked only to its leader (the smallest order id) rather than pairwise, so a batch
    of n orders produces n edges. Each batch is also counted once, through its leader.
    """
    order_key = "source_header_id"
    batch_orders = deliveries.select(order_key, "batch_id").dropna().distinct()
    batch_leaders = batch_orders.groupBy("batch_id").agg(
        F.min(order_key).alias("leader")
    )
    edges = materialize(
        batch_orders.join(prepare_for_skew_join(batch_leaders), "batch_id").select(
            order_key, "leader"
        )
    )

    components = connected_components(pick(edges, source=order_key, target="leader"))
    orders = (
        edges.groupBy(order_key)
        .agg(count_if(col(order_key) == col("leader")).alias("batches_led"))
        .join(components.withColumnRenamed("node", order_key), order_key, "left")
        .withColumn("cluster_id", coalesce("component", order_key))
    )
    cluster_sizes = orders.groupBy("cluster_id").agg(
        count("*").alias("order_count"), F.sum("batches_led").alias("batch_count")
    )
    return orders.join(prepare_for_skew_join(cluster_sizes), "cluster_id").select(
        order_key, *cluster_sizes.columns
    )


def in_transit_by_lane(
    spark: SparkSession, data_dir: str, *, today: date | None = None
) -> DataFrame:
    """Sum open transfer quantities by source and destination organisation, without double counting."""
    return aggregate_by_lane(
        SourceTables(spark, data_dir)["inv_transfer_order_lines"],
        today or local_today(),
    )


def pick_wave_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster orders that are connected, directly or transitively, by shared pick batches."""
    return cluster_orders_by_batch(
        SourceTables(spark, data_dir)["wsh_delivery_details"]
    )
