"""Fit a linear model on hashed features, then save and reload it for scoring."""

from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

# Feature hashing fixes the model size regardless of item or customer cardinality. It needs no vocabulary,
# so values unseen in training are scored like any other. Increase this as cardinality grows.
NUM_HASHED_FEATURES = 1 << 16

_FEATURE_PREFIX = "feature_"


def features(
    numeric_cols: Mapping[str, Column], categorical_cols: Mapping[str, Column]
) -> list[Column]:
    """Build feature columns. Null categorical values get their own category; null numeric values are ignored."""
    feature_cols = {
        **{name: column.cast("double") for name, column in numeric_cols.items()},
        **{
            name: coalesce(column.cast("string"), lit("unknown"))
            for name, column in categorical_cols.items()
        },
    }
    return [
        column.alias(_FEATURE_PREFIX + name) for name, column in feature_cols.items()
    ]


def fit_and_save(
    estimator: Estimator, train_df: DataFrame, path: str, hashed_features: int
) -> PipelineModel:
    """Fit on the `features` columns and `label`, save the model to `path`, and return the reloaded model."""
    input_cols = [name for name in train_df.columns if name.startswith(_FEATURE_PREFIX)]
    hasher = FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=hashed_features
    )
    Pipeline(stages=[hasher, estimator]).fit(train_df).write().overwrite().save(path)
    return PipelineModel.load(path)
