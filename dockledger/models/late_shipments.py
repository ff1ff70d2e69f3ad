"""Predict the probability that a sales line misses its requested ship date, using features known at order time."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofweek, greatest, lit, log, struct

from dockledger import defaults
from dockledger.analytics.sales import is_shipped_late
from dockledger.functions.times import days_between, time_literal
from dockledger.models.training import NUM_HASHED_FEATURES, features, fit_and_save
from dockledger.operators.joins import prepare_for_skew_join
from dockledger.sources.catalog import SourceTables, Tables
from dockledger.sources.workspace import materialize, resolve_output_folder

# Total (not per-row) L2 penalty, so a rare customer or item is shrunk towards the
# mean by the same amount regardless of training set size.
REGULARIZATION_STRENGTH = 3.0

TYPICAL_LEAD_DAYS = 5


def build_line_features(tables: Tables) -> DataFrame:
    """Build features and the `is_late` label for fulfillment lines with a requested ship date and an order time."""
    header = struct("creation_date", "order_type_code", "sold_to_party_id")
    orders = (
        tables["doo_headers_all"]
        .dropna(subset="creation_date")
        .groupBy("header_id")
        .agg(F.min(header).alias("first"))
        .select("header_id", "first.*")
    )
    lead_days = greatest(days_between("creation_date", "request_ship_date"), lit(0))
    return (
        tables["doo_fulfill_lines_all"]
        .dropna(subset="request_ship_date")
        .join(prepare_for_skew_join(orders), "header_id")
        .select(
            "record_id",
            "fulfill_line_id",
            "creation_date",
            "actual_ship_date",
            is_shipped_late().alias("is_late"),
            *features(
                {"lead_time": log((lead_days + 1) / (TYPICAL_LEAD_DAYS + 1))},
                {
                    "lead_days": lead_days,
                    "weekday": dayofweek("request_ship_date"),
                    "warehouse": col("fulfill_org_id"),
                    "item": col("inventory_item_id"),
                    "order_type": col("order_type_code"),
                    "customer": col("sold_to_party_id"),
                },
            ),
        )
    )


def predict_late_lines(
    tables: Tables, cutoff: date, model_path: str, hashed_features: int
) -> DataFrame:
    """Train on lines ordered and shipped before `cutoff`, and score those ordered on or after it.

    If the training set is empty, every line gets a probability of 0.5 and no model is saved.
    """
    features_df = materialize(build_line_features(tables))
    ordered_before_cutoff = col("creation_date") < time_literal(cutoff)
    train_df = features_df.filter(
        ordered_before_cutoff & (col("actual_ship_date") < time_literal(cutoff))
    )
    scoring_df = features_df.filter(~ordered_before_cutoff)
    probability = lit(0.5)
    if train_size := train_df.count():
        lr = LogisticRegression(
            family="binomial",
            regParam=REGULARIZATION_STRENGTH / train_size,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        labeled_df = train_df.withColumn("label", col("is_late").cast("double"))
        model = fit_and_save(lr, labeled_df, model_path, hashed_features)
        scoring_df = model.transform(scoring_df)
        probability = vector_to_array("probability")[1]
    return scoring_df.select(
        "record_id", "fulfill_line_id", "is_late", probability.alias("late_probability")
    )


def late_shipment_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = defaults.TRAINING_CUTOFF,
    hashed_features: int = NUM_HASHED_FEATURES,
    output: str | None = None,
) -> DataFrame:
    """Train on shipped sales lines and predict which new lines will miss their requested ship date."""
    model_path = f"{resolve_output_folder(spark, output)}/models/late_shipments"
    return predict_late_lines(
        SourceTables(spark, data_dir), cutoff, model_path, hashed_features
    )
