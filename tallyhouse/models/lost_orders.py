"""Predict the risk that an order is cancelled or refunded, since reported revenue includes such orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    datediff,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    pmod,
    unix_seconds,
)

from tallyhouse.functions.text import strip_lower
from tallyhouse.functions.times import SECONDS_PER_DAY, utc_date
from tallyhouse.operators.joins import lookup_join
from tallyhouse.schemas import LOST_STATUSES
from tallyhouse.sources.folders import materialize, scratch_path

# Item categories and other categorical features are hashed to keep per-order aggregates and the model a fixed size.
CATEGORY_SLOTS = 63
NUM_HASHED_FEATURES = 4096


def order_features(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Build each order's `lost` label and the features known at order time.

    No feature uses any order's status, which avoids target leakage.
    """
    category_bucket = pmod(F.hash(strip_lower("category")), lit(CATEGORY_SLOTS))
    baskets = (
        items.withColumn("slot", category_bucket)
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            expr("bit_or(shiftleft(1L, slot))").alias("slots"),
        )
    )
    accounts = customers.select("customer_id", "signup_date", "country_code")
    enriched_orders = lookup_join(orders, accounts, ["customer_id"], "left").join(
        baskets, "order_id", "left"
    )

    account_age_days = datediff(utc_date("order_ts"), "signup_date")
    categoricals = {
        "currency": col("currency"),
        "country": col("country_code"),
        "hour": floor(pmod(unix_seconds("order_ts"), lit(SECONDS_PER_DAY)) / 3600),
        "account_age": floor(log2(account_age_days + 1)),
    }
    active_buckets_sql = (
        f"filter(sequence(0, {CATEGORY_SLOTS - 1}), slot -> getbit(slots, slot) = 1)"
    )
    categories = expr(f"transform({active_buckets_sql}, slot -> 'category=' || slot)")
    return enriched_orders.select(
        "order_id",
        "order_ts",
        col("status").isin(*LOST_STATUSES).alias("lost"),
        log1p(greatest(col("total_amount").cast("double"), lit(0.0))).alias(
            "log_amount"
        ),
        log1p(coalesce("lines", lit(0))).alias("log_lines"),
        concat(
            array(*[concat_ws("=", lit(n), v) for n, v in categoricals.items()]),
            categories,
        ).alias("traits"),
    )


def train(features: DataFrame, model_path: str) -> None:
    """Fit a logistic regression to rows of `order_features` and save it."""
    train_df = _vectorize_features(features).withColumn(
        "label", col("lost").cast("double")
    )
    LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4).fit(train_df).save(
        model_path
    )


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Score orders with a saved model, returning the actual `lost` label and the predicted `risk`."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _vectorize_features(features)
    )
    return scored.select(
        "order_id", "lost", vector_to_array(col("probability"))[1].alias("risk")
    )


def predict_lost_orders(
    customers: DataFrame, orders: DataFrame, items: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on orders placed before `cutoff` and score those placed at or after it."""
    features = materialize(order_features(customers, orders, items), "features")
    train_df = features.where(col("order_ts") < cutoff)
    test_df = features.where(col("order_ts") >= cutoff)
    num_examples, num_lost = train_df.agg(count("*"), count_if("lost")).first()
    if num_lost in (0, num_examples):
        # The training data has at most one class, so fall back to the Laplace-smoothed base rate.
        return test_df.select(
            "order_id", "lost", lit((num_lost + 1) / (num_examples + 2)).alias("risk")
        )
    model_path = scratch_path(orders.sparkSession, "model")
    train(train_df, model_path)
    return score(test_df, model_path)


def _vectorize_features(features: DataFrame) -> DataFrame:
    hashed = HashingTF(
        inputCol="traits", outputCol="hashed", numFeatures=NUM_HASHED_FEATURES
    ).transform(features)
    return VectorAssembler(
        inputCols=["log_amount", "log_lines", "hashed"], outputCol="features"
    ).transform(hashed)
