"""Predict work order lead time from release to completion, using features known at release."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, isnotnull, lit, log, when

from dockledger import defaults
from dockledger.functions.times import hours_between, time_literal
from dockledger.models.training import NUM_HASHED_FEATURES, features, fit_and_save
from dockledger.sources.catalog import SourceTables
from dockledger.sources.workspace import resolve_output_folder

# Total L2 penalty: an item needs about this many orders for its own history to carry half the weight.
REGULARIZATION_STRENGTH = 5.0

TYPICAL_QUANTITY = 100
FALLBACK_LEAD_TIME_HOURS = 24.0


def build_order_features(orders: DataFrame) -> DataFrame:
    """Build features for released orders, with `actual_hours` for those that are complete."""
    hours = hours_between("released_date", "actual_completion_date")
    return orders.dropna(subset="released_date").select(
        "work_order_id",
        "released_date",
        "actual_completion_date",
        when(hours > 0, hours).alias("actual_hours"),
        *features(
            {
                "quantity": log(
                    col("planned_start_quantity").cast("double") / TYPICAL_QUANTITY
                )
            },
            {"organization": col("organization_id"), "item": col("inventory_item_id")},
        ),
    )


def predict_lead_times(
    orders: DataFrame, cutoff: date, model_path: str, hashed_features: int
) -> DataFrame:
    """Train on orders completed before `cutoff`, and predict lead times for those released on or after it.

    The target is log(hours), so effects are multiplicative and predictions reflect a typical order
    rather than a mean skewed by a few stalled ones. If the training set is empty, no model is saved.
    """
    features_df = build_order_features(orders)
    train_df = features_df.filter(
        isnotnull("actual_hours")
        & (col("actual_completion_date") < time_literal(cutoff))
    )
    scoring_df = features_df.filter(col("released_date") >= time_literal(cutoff))
    hours = lit(FALLBACK_LEAD_TIME_HOURS)
    if train_size := train_df.count():
        lr = LinearRegression(
            solver="l-bfgs",
            regParam=REGULARIZATION_STRENGTH / train_size,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        model = fit_and_save(
            lr,
            train_df.withColumn("label", log("actual_hours")),
            model_path,
            hashed_features,
        )
        scoring_df = model.transform(scoring_df)
        hours = exp("prediction")
    return scoring_df.select(
        "work_order_id", "actual_hours", hours.alias("predicted_hours")
    )


def work_order_lead_time_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = defaults.TRAINING_CUTOFF,
    hashed_features: int = NUM_HASHED_FEATURES,
    output: str | None = None,
) -> DataFrame:
    """Train on completed work orders and predict release-to-completion lead time for newer orders."""
    model_path = f"{resolve_output_folder(spark, output)}/models/lead_times"
    return predict_lead_times(
        SourceTables(spark, data_dir)["wie_work_orders_b"],
        cutoff,
        model_path,
        hashed_features,
    )
