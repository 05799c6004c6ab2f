"""Predict categories from product names, for order lines that cleaning drops because of a null category."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.storage import checkpoint

# Hold out products whose name length is a multiple of this value, so accuracy can be evaluated from the output.
_HOLDOUT_MODULUS = 5


def build_product_catalogue(orders: DataFrame) -> DataFrame:
    """Return each product's most frequent category (the lowest value on ties) and its count of null-category rows."""
    category_counts = (
        orders.where(F.col("product").isNotNull())
        .groupBy("product", "category")
        .count()
    )
    has_category = F.col("category").isNotNull()
    return category_counts.groupBy("product").agg(
        F.min_by(
            "category", F.when(has_category, F.struct(-F.col("count"), "category"))
        ).alias("known_category"),
        F.sum(F.when(has_category, 0).otherwise(F.col("count"))).alias("missing_rows"),
    )


def category_repair_model(orders: DataFrame, n_features: int = 1 << 14) -> DataFrame:
    """Return the product catalogue with a category predicted from each name by a naive Bayes classifier.

    Products marked ``held_out`` are excluded from training. Predictions are null if there is no training data.
    """
    products = checkpoint(
        build_product_catalogue(orders).withColumn(
            "held_out", F.length("product") % _HOLDOUT_MODULUS == 0
        )
    )
    train_df = products.where(F.col("known_category").isNotNull() & ~F.col("held_out"))
    if train_df.isEmpty():
        return products.withColumn("predicted_category", F.lit(None).cast("string"))

    label_indexer = StringIndexer(inputCol="known_category", outputCol="label").fit(
        train_df
    )
    classifier = Pipeline(
        stages=[
            RegexTokenizer(
                inputCol="product", outputCol="words", pattern=r"\p{L}{2,}", gaps=False
            ),
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=n_features,
                binary=True,
            ),
            NaiveBayes(smoothing=0.05),
        ]
    ).fit(label_indexer.transform(train_df))
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_category",
        labels=label_indexer.labels,
    )
    return label_decoder.transform(classifier.transform(products)).select(
        *products.columns, "predicted_category"
    )
