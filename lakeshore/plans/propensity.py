"""Loyalty propensity: which customers are likely loyalty members, judged
from how they buy.

Features are per-customer purchase aggregates from the fact (one grouped
aggregation).  A logistic regression from Spark ML is fitted on customers
whose loyalty flag is known, holding out a deterministic share of them (by a
hash of the id) to measure accuracy, and then scores every buying customer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.session import materialize

FEATURES = ("order_count", "revenue", "avg_order_value", "active_days", "distinct_stores",
            "distinct_products", "online_share", "days_since_last")
HOLDOUT_PERCENT = 20


def customer_features(fact: DataFrame) -> DataFrame:
    per = (fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.count(F.lit(1)).cast("double").alias("order_count"),
                F.sum("order_amount").alias("revenue"),
                F.datediff(F.max(F.to_date("order_timestamp")),
                           F.min(F.to_date("order_timestamp"))).cast("double")
                .alias("active_days"),
                F.countDistinct("store_id").cast("double").alias("distinct_stores"),
                F.countDistinct("product_id").cast("double").alias("distinct_products"),
                F.avg((F.col("sales_channel") == "online").cast("double")).alias("online_share"),
                F.max("order_timestamp").alias("_last")))
    # The newest order date as a single scalar: a window over all customers
    # would move every customer into one task.
    as_of = fact.agg(F.date_format(F.max(F.to_date("order_timestamp")), "yyyy-MM-dd")).collect()[0][0]
    return (per.withColumn("avg_order_value", F.col("revenue") / F.col("order_count"))
            .withColumn("days_since_last",
                        F.datediff(F.to_date(F.lit(as_of)), F.to_date("_last")).cast("double"))
            .drop("_last")
            .fillna(0.0, subset=list(FEATURES)))


def is_holdout(key: str = "customer_id") -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(100)) < HOLDOUT_PERCENT


@dataclass
class PropensityModel:
    scored: DataFrame
    holdout_accuracy: float | None
    holdout_rows: int


def fit_propensity(fact: DataFrame, dim_customer: DataFrame) -> PropensityModel:
    # Stored once: fitting, checking and scoring all read these rows.
    features = materialize(customer_features(fact).join(
        dim_customer.select("customer_id", "is_loyalty_member"), "customer_id", "left"),
        "propensity-features")
    labelled = (features.where(F.col("is_loyalty_member").isNotNull())
                .withColumn("label", F.col("is_loyalty_member").cast("double")))
    train = labelled.where(~is_holdout())
    holdout = labelled.where(is_holdout())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(maxIter=50, regParam=0.01, featuresCol="features", labelCol="label"),
    ])
    model = pipeline.fit(train)
    checked = model.transform(holdout).agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        F.count(F.lit(1)).alias("n")).collect()[0]
    scored = model.transform(features).select(
        "customer_id", "is_loyalty_member",
        vector_to_array("probability")[1].alias("propensity"),
        (F.col("prediction") == 1.0).alias("predicted_member"),
        is_holdout().alias("held_out"))
    return PropensityModel(scored, checked.acc, int(checked.n))


def loyalty_propensity(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Every buying customer with a membership probability."""
    return fit_propensity(fact, dim_customer).scored
