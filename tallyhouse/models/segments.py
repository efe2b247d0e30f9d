"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tallyhouse.functions.numbers import money_sum
from tallyhouse.functions.times import utc_date
from tallyhouse.operators.frames import cached
from tallyhouse.sources.folders import materialize

RFM_COLUMNS = ("recency_days", "order_count", "lifetime_spend")

# K-means can converge to a poor local optimum, so restart until at most this fraction of the variance is unexplained.
TARGET_COST_RATIO = 0.35
MAX_STARTS = 8

POINTS_PER_TASK = 1_000_000
MIN_TASKS = 8


def compute_rfm_metrics(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute RFM metrics for each customer with orders. Recency is relative to the latest order date overall."""
    last_day = orders.agg(utc_date(F.max("order_ts"))).scalar()
    customer_stats = orders.groupBy("customer_id").agg(
        F.max("order_ts").alias("last_order"),
        F.count("*").alias("order_count"),
        money_sum("total_amount").alias("lifetime_spend"),
    )
    return (
        customer_stats.join(customers, "customer_id", "left_semi")
        .withColumn("recency_days", datediff(last_day, utc_date("last_order")))
        .select("customer_id", *RFM_COLUMNS)
    )


def segment_customers(
    customers: DataFrame, orders: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers on standardised, log-transformed RFM metrics. Segments are numbered by ascending spend."""
    rfm = materialize(compute_rfm_metrics(customers, orders), "measures")
    log_cols = [
        log1p(greatest(F.col(name).cast("double"), lit(0.0))) for name in RFM_COLUMNS
    ]
    count, *moments = rfm.agg(
        F.count("*"), *[struct(avg(col), stddev_pop(col)) for col in log_cols]
    ).first()
    z_scores = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_cols, moments)
        if count and stddev > 1e-12
    ]
    if not z_scores:
        return rfm.withColumn("segment", lit(0))

    points = rfm.withColumn("features", array_to_vector(array(*z_scores)))
    # Initial centroids are sampled by position, so partition and sort deterministically to make input order irrelevant.
    num_partitions = max(MIN_TASKS, count // POINTS_PER_TASK)
    sorted_points = points.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    model = _fit_best_kmeans(
        sorted_points.select("features"),
        num_segments,
        seed,
        TARGET_COST_RATIO * count * len(z_scores),
    )
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment = array_position(lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(points).select(
        *rfm.columns, segment.cast("int").alias("segment")
    )


def _fit_best_kmeans(
    points: DataFrame, num_segments: int, seed: int, target_cost: float
) -> KMeansModel:
    models = []
    with cached(points):
        for attempt in range(MAX_STARTS):
            models.append(
                KMeans(k=num_segments, seed=seed + attempt, maxIter=30, tol=0.01).fit(
                    points
                )
            )
            if models[-1].summary.trainingCost <= target_cost:
                break
    return min(models, key=lambda model: model.summary.trainingCost)
