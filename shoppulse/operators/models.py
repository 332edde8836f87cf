"""Behaviour models over shop events, trained with Spark MLlib.

Features come from one aggregation per user over the tagged union of the event
tables; MLlib then trains on the per-user rows, which are distributed like any
DataFrame (k-means|| initialisation and iterations, L-BFGS for the regression).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.operators.kpis import known_users
from shoppulse.session import checkpoint_root
from shoppulse.operators.summaries import user_kpi_summary

# Channels and pages the shop uses; anything else is counted as "other".
CHANNELS = ("google", "facebook", "newsletter", "direct")
PAGES = ("home", "product", "cart", "search", "checkout")


def _signed_log(c: Column) -> Column:
    return F.signum(c) * F.log1p(F.abs(c))


def user_behaviour_features(clicks: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """(username, clicks, orders, total_amount, f_clicks, f_orders, f_amount) per known user.

    The f_ columns are log-scaled (sign kept for negative revenue) so that a few
    very active users do not dominate distances.
    """
    s = user_kpi_summary(clicks, orders, payments)
    amount = F.coalesce(F.col("total_amount"), F.lit(0.0))
    return s.select(
        "username",
        "clicks",
        "orders",
        "total_amount",
        F.log1p(F.col("clicks").cast("double")).alias("f_clicks"),
        F.log1p(F.col("orders").cast("double")).alias("f_orders"),
        _signed_log(amount).alias("f_amount"),
    )


def fit_user_segments(
    clicks: DataFrame, orders: DataFrame, payments: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30
) -> tuple[list[list[float]], DataFrame]:
    """Fit k-means on standardised behaviour features.

    Returns the segment centres and (username, segment, clicks, orders,
    total_amount, features) with features as the standardised array.
    """
    # Training passes over the features many times; a reliable checkpoint means a lost
    # executor costs a re-read of the features, not a recomputation from the events.
    checkpoint_root(clicks.sparkSession)
    feats = user_behaviour_features(clicks, orders, payments).checkpoint(eager=True)
    assembler = VectorAssembler(inputCols=["f_clicks", "f_orders", "f_amount"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(feats)
    centres = [[float(x) for x in c] for c in model.stages[-1].clusterCenters()]
    scored = model.transform(feats).select(
        "username", "segment", "clicks", "orders", "total_amount", vector_to_array("features").alias("features")
    )
    return centres, scored


def user_segments(
    clicks: DataFrame, orders: DataFrame, payments: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30
) -> DataFrame:
    """(username, segment, clicks, orders, total_amount, distance): k-means segments of known users.

    distance is the Euclidean distance to the assigned segment's centre in the
    standardised feature space.
    """
    centres, scored = fit_user_segments(clicks, orders, payments, k, seed, max_iter)
    centre_arr = F.array(*[F.array(*[F.lit(x) for x in c]) for c in centres])
    own = F.element_at(centre_arr, F.col("segment") + 1)
    sq = F.zip_with(F.col("features"), own, lambda a, b: (a - b) * (a - b))
    dist = F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x))
    return scored.select("username", "segment", "clicks", "orders", "total_amount", dist.alias("distance"))


def propensity_features(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Per clicking user: click shares by channel and page, log click count, and whether they ordered."""
    ref = F.col("referrer")
    page = F.col("page")
    flags = [F.when(ref == c, 1).otherwise(0).alias(f"ref_{c}") for c in CHANNELS]
    flags.append(F.when(ref.isin(*CHANNELS), 0).otherwise(1).alias("ref_other"))
    flags += [F.when(page == p, 1).otherwise(0).alias(f"page_{p}") for p in PAGES]
    flags.append(F.when(page.isin(*PAGES), 0).otherwise(1).alias("page_other"))
    names = [f"ref_{c}" for c in CHANNELS] + ["ref_other"] + [f"page_{p}" for p in PAGES] + ["page_other"]
    c = known_users(clicks).select("username", F.lit(1).alias("click"), F.lit(0).alias("order"), *flags)
    o = known_users(orders).select(
        "username", F.lit(0).alias("click"), F.lit(1).alias("order"), *[F.lit(0).alias(n) for n in names]
    )
    agg = c.unionByName(o).groupBy("username").agg(
        F.sum("click").alias("clicks"), F.sum("order").alias("orders"), *[F.sum(n).alias(n) for n in names]
    )
    shares = [(F.col(n) / F.col("clicks")).alias(f"share_{n}") for n in names]
    return agg.where(F.col("clicks") > 0).select(
        "username",
        "clicks",
        F.log1p(F.col("clicks").cast("double")).alias("log_clicks"),
        *shares,
        (F.col("orders") > 0).cast("double").alias("label"),
    )


def holdout_flag(username: Column, percent: int = 20) -> Column:
    """Deterministic hold-out split by a hash of the username."""
    return F.pmod(F.xxhash64(username), F.lit(100)) < percent


def conversion_propensity(clicks: DataFrame, orders: DataFrame, holdout_percent: int = 0) -> DataFrame:
    """(username, clicks, ordered, propensity, holdout): logistic-regression score of each clicking user.

    The model is fitted on every clicking user outside the hold-out (by default there
    is none) and every user is scored, so with a hold-out its rows measure accuracy on
    users the model has not seen.
    """
    checkpoint_root(clicks.sparkSession)
    feats = (
        propensity_features(clicks, orders)
        .withColumn("holdout", holdout_flag(F.col("username"), holdout_percent))
        .checkpoint(eager=True)
    )
    inputs = ["log_clicks"] + [c for c in feats.columns if c.startswith("share_")]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    train = feats.where(~F.col("holdout"))
    model = Pipeline(stages=[assembler, lr]).fit(train)
    scored = model.transform(feats)
    return scored.select(
        "username",
        "clicks",
        F.col("label").cast("int").alias("ordered"),
        vector_to_array("probability")[1].alias("propensity"),
        "holdout",
    )
