"""Learned scoring of orders: which unflagged orders look like bursts. Also the table
of features to train such models on.

The producer marks burst orders with a rescued ``burst_flag`` on their items;
burst prices are cut to a fraction of normal. A logistic regression over
silver order features, trained on the producer's flag, scores the orders the
producer did not flag. Training and scoring are Spark ML jobs; orders are
split into training and holdout sets by a hash of the order id, so the split
is repeatable and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlake.operators import features
from driftlake.plans.common import ingest_run
from driftlake.session import scratch_dir

FEATURES = ["log_item_price", "log_total", "item_count", "freight_share", "installments", "has_payment"]


def order_features(silver: DataFrame) -> DataFrame:
    """Numeric features of silver orders; one without items has zeros."""
    total = F.col("total_value").cast("double")
    mean_price = total / F.greatest("item_count", F.lit(1))
    return (silver
            .select("order_id", F.col("is_burst_event").cast("double").alias("label"),
                    F.log1p(F.greatest(mean_price, F.lit(0.0))).alias("log_item_price"),
                    F.log1p(F.greatest(total, F.lit(0.0))).alias("log_total"),
                    F.col("item_count").cast("double").alias("item_count"),
                    (F.col("freight_value").cast("double") / F.greatest(total, F.lit(0.01))).alias("freight_share"),
                    F.coalesce(F.col("payment_installments").cast("double"), F.lit(0.0)).alias("installments"),
                    F.col("payment_type").isNotNull().cast("double").alias("has_payment")))


def holdout_flag(order_id, share: float = 0.2):
    return (F.abs(F.xxhash64(order_id)) % 1000) < int(share * 1000)


def train(features: DataFrame):
    """Fit the scoring model on the labels of orders that have items."""
    features = features.filter("item_count > 0")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                            weightCol="weight")
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), lr])
    positives = features.agg(F.avg("label")).first()[0] or 0.0
    # Bursts are rare; weight classes so both count equally.
    w = F.when(F.col("label") == 1.0, F.lit(0.5 / max(positives, 1e-6))).otherwise(
        F.lit(0.5 / max(1.0 - positives, 1e-6)))
    return pipeline.fit(features.withColumn("weight", w))


def score(model, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select("order_id", "label", vector_to_array("probability")[1].alias("burst_score"))


def burst_order_classifier(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Scores of the orders the producer did not flag (order_id, burst_score,
    suspicious), from a model trained on the flagged ones."""
    # Training and scoring read the features several times; the landings are ingested once.
    stored = scratch_dir(spark, "burst-features")
    order_features(ingest_run(spark, folder).silver).write.parquet(stored)
    feats = spark.read.parquet(stored)
    model = train(feats.filter(~holdout_flag(F.col("order_id"))))
    unflagged = feats.filter(F.col("label") == 0.0)
    return score(model, unflagged).select("order_id", "burst_score",
                                          (F.col("burst_score") >= threshold).alias("suspicious"))


def point_in_time_features(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every order with its customer's and state's history up to that moment, written under ``root`` as a training table."""
    run = ingest_run(spark, folder)
    root = root or scratch_dir(spark, "features")
    customers = run.table("orders").select("order_id", "customer_id")
    run.silver.join(customers, "order_id").write.parquet(f"{root}/orders")
    features.order_features(spark.read.parquet(f"{root}/orders")).write.parquet(f"{root}/features")
    return spark.read.parquet(f"{root}/features")
