"""Latent-factor rating model: baseline biases plus Spark ML's ALS on what the
biases leave unexplained."""

from __future__ import annotations

import logging

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.operators.ordered import running_total

log = logging.getLogger("flowstats.factors")


def dense_index(values: DataFrame, column: str, out: str) -> DataFrame:
    """Number the distinct values of ``column`` 0, 1, 2, ... in sorted order,
    without moving them to one task (bucketed running count)."""
    distinct = values.select(column).distinct().withColumn("_one", F.lit(1))
    return running_total(distinct, column, "_one", out).select(
        column, (F.col(out) - 1).cast("int").alias(out))


def fit_predict(train: DataFrame, test: DataFrame, rank: int = 8, iterations: int = 15, reg: float = 0.1,
                damping: float = 10.0, model_path: str | None = None, low: float = 1.0, high: float = 5.0):
    """Fit on ``train`` and predict ``test`` (``user_id``, ``item_id``, ``rating``).

    prediction = mean + user bias + item bias + ALS(residual), clipped to
    [low, high]. Biases are damped toward 0 by ``damping`` pseudo-ratings, so
    users and items seen rarely or never fall back to the mean. Returns
    ``(predictions, metrics)`` where metrics holds the test RMSE of the model and of
    the global training mean.
    """
    mean = train.select(F.avg("rating")).first()[0]
    if mean is None:
        # Nothing to learn from: no user has a second rating, so nothing is held out either.
        nothing = test.select("user_id", "item_id", "rating", F.lit(None).cast("double").alias("prediction"))
        none = F.lit(None).cast("double")
        return nothing, nothing.agg(none.alias("rmse"), none.alias("baseline_rmse"), F.count(F.lit(1)).alias("test_rows"))
    item_bias = (train.groupBy("item_id")
                 .agg((F.sum(F.col("rating") - F.lit(mean)) / (F.count(F.lit(1)) + F.lit(damping))).alias("b_i")))
    with_item = train.join(item_bias, "item_id")
    user_bias = (with_item.groupBy("user_id")
                 .agg((F.sum(F.col("rating") - F.lit(mean) - F.col("b_i"))
                       / (F.count(F.lit(1)) + F.lit(damping))).alias("b_u")))
    users = dense_index(train.select("user_id").unionByName(test.select("user_id")), "user_id", "u")
    items = dense_index(train.select("item_id").unionByName(test.select("item_id")), "item_id", "i")

    def prepared(df):
        return (df.join(users, "user_id").join(items, "item_id")
                .join(item_bias, "item_id", "left").join(user_bias, "user_id", "left")
                .withColumn("base", F.lit(mean) + F.coalesce("b_u", F.lit(0.0)) + F.coalesce("b_i", F.lit(0.0))))

    fit_rows = prepared(train).withColumn("residual", F.col("rating") - F.col("base"))
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, userCol="u", itemCol="i", ratingCol="residual",
              coldStartStrategy="nan", seed=7)
    model: ALSModel = als.fit(fit_rows)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(prepared(test))
    raw = F.col("base") + F.when(F.isnan("prediction"), F.lit(0.0)).otherwise(F.col("prediction"))
    predictions = scored.select("user_id", "item_id", "rating",
                                F.least(F.lit(high), F.greatest(F.lit(low), raw)).alias("prediction"))
    metrics = predictions.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(mean) - F.col("rating")) ** 2)).alias("baseline_rmse"),
        F.count(F.lit(1)).alias("test_rows"))
    return predictions, metrics
