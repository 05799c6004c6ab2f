"""Customer segmentation using k-means on order count, spend and distinct category count."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.quantities import round_to_cents
from tallywatch.storage import checkpoint

FEATURE_COLUMNS = ("order_count", "total_spent", "categories_bought")

# Convergence tolerance: training stops once no centroid moves more than this many standard deviations.
_TOLERANCE = 0.01


def customer_segments(
    stats: DataFrame, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign a ``segment`` to each ``customer_stats`` row with a non-null customer id and at least a cent of spend.

    Features are log-scaled and standardised. Identical feature vectors are merged into one weighted training
    point, then each customer is assigned to the nearest centroid. Segments are numbered by ascending spend.
    """
    customers = checkpoint(
        stats.where(
            F.col("customer_id").isNotNull() & (round_to_cents("total_spent") >= 0.01)
        )
    )
    features = _standardise_features(customers)
    points = _weighted_points(customers, features)
    n_clusters = min(n_segments, points.count())
    if n_clusters < 2:
        return customers.withColumn("segment", F.lit(0))
    model = KMeans(
        k=n_clusters, weightCol="weight", maxIter=30, tol=_TOLERANCE, seed=seed
    ).fit(points)
    return customers.withColumn("segment", _nearest_centre(model, features))


def _weighted_points(customers: DataFrame, features: list[Column]) -> DataFrame:
    """Return distinct feature vectors weighted by customer count, sorted so training is deterministic per seed."""
    points = (
        customers.groupBy(F.array(*features).alias("point"))
        .agg(F.count("*").alias("weight"))
        .orderBy("point")
    )
    return checkpoint(
        points.select(array_to_vector(F.col("point")).alias("features"), "weight")
    )


def _standardise_features(customers: DataFrame) -> list[Column]:
    log_features = [F.log1p(name) for name in FEATURE_COLUMNS]
    moments = customers.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    return [
        (feature - mean) / stddev if stddev and stddev > 1e-12 else feature * 0.0
        for feature, (mean, stddev) in zip(log_features, moments, strict=True)
    ]


def _nearest_centre(model: KMeansModel, features: list[Column]) -> Column:
    spend_index = FEATURE_COLUMNS.index("total_spent")
    centres = sorted(
        (centre.tolist() for centre in model.clusterCenters()),
        key=lambda centre: centre[spend_index],
    )
    segment_distances = [
        F.struct(
            sum(
                (feature - coord) ** 2
                for feature, coord in zip(features, centre, strict=True)
            ).alias("distance"),
            F.lit(segment).alias("segment"),
        )
        for segment, centre in enumerate(centres)
    ]
    return F.array_min(F.array(*segment_distances))["segment"]
