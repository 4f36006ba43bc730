"""Product category prediction from dimensions, weight and listing attributes."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.products import LOCAL_CATEGORY, DIMENSION_COLUMNS
from orderloom.errors import JobError

FEATURE_COLUMNS = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    *DIMENSION_COLUMNS,
)
# Products whose id ends in one of these characters are held out for evaluation.
TEST_SPLIT_SUFFIXES = ["0", "1", "2"]
# The model keeps 15 parameters per category in memory. The job fails above this many categories.
MAX_CATEGORIES = 1_000_000
_PREDICTION_COLUMN = "predicted_category"


def suggest_categories(raw_products: DataFrame) -> DataFrame:
    """Return each product with its `data_split` and the category predicted from its seven features.

    The split is 'missing' for products without a category, otherwise 'test' or 'train'. Features
    vary multiplicatively within a category, so they are log-transformed before fitting a Gaussian
    naive Bayes model. The prediction is null only when there is no training data.
    """
    split = (
        F.when(F.isnull(LOCAL_CATEGORY), "missing")
        .when(F.substring("product_id", -1, 1).isin(TEST_SPLIT_SUFFIXES), "test")
        .otherwise("train")
    )
    products = raw_products.withColumn("data_split", split)
    is_training = F.col("data_split") == "train"
    n_categories = (
        products.filter(is_training).select(LOCAL_CATEGORY).distinct().count()
    )
    if n_categories > MAX_CATEGORIES:
        raise JobError(
            f"{n_categories} categories are more than the {MAX_CATEGORIES} that fit."
        )

    if n_categories:
        products = products.withColumn(
            "features", _log_feature_vector(products.filter(is_training))
        )
        train_df = products.filter(is_training)
        label_indexer = StringIndexer(inputCol=LOCAL_CATEGORY, outputCol="label").fit(
            train_df
        )
        model = NaiveBayes(modelType="gaussian").fit(label_indexer.transform(train_df))
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol=_PREDICTION_COLUMN,
            labels=label_indexer.labels,
        )
        products = label_decoder.transform(model.transform(products))
    else:
        products = products.withColumn(_PREDICTION_COLUMN, F.lit(None).cast("string"))
    return products.select(
        "product_id", "data_split", LOCAL_CATEGORY, _PREDICTION_COLUMN
    )


def _log_feature_vector(train_df: DataFrame) -> Column:
    """Build the log feature vector, imputing the training mean for null or non-positive values."""
    log_features = [F.log(name) for name in FEATURE_COLUMNS]
    means = train_df.agg(
        *[F.zeroifnull(F.avg(value)) for value in log_features]
    ).first()
    imputed_features = [
        F.coalesce(value, F.lit(mean)) for value, mean in zip(log_features, means)
    ]
    return array_to_vector(F.array(*imputed_features))
