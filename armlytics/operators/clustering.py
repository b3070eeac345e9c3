"""Customer value segments learned from recency, frequency and mean ticket."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armlytics.operators.common import AMOUNT, in_window, utc
from armlytics.session import stored

FEATURES = ["recency_days", "frequency", "monetary"]


def rfm_features(orders: DataFrame, start: datetime = utc(2018, 12, 1), end: datetime = utc(2019, 2, 1)) -> DataFrame:
    """Per customer: days since the last order before ``end``, distinct orders and mean amount."""
    rows = orders.where(
        in_window("order_created_at", start, end) & F.col("customer_id").isNotNull() & F.col(AMOUNT).isNotNull()
    )
    per = rows.groupBy("customer_id").agg(
        F.max("order_created_at").alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        F.avg(AMOUNT).alias("monetary"),
    )
    micros = F.unix_micros(F.lit(end)) - F.unix_micros(F.col("_last"))
    return per.select("customer_id", (micros / 86_400_000_000.0).alias("recency_days"), "frequency", "monetary")


def _standardized(features: DataFrame) -> DataFrame:
    stats = features.agg(
        *(e for f in FEATURES for e in (F.avg(f).alias(f"{f}_mu"), F.stddev_pop(f).alias(f"{f}_sd")))
    ).select(F.struct("*")).scalar()
    cols = []
    for f in FEATURES:
        sd = stats[f"{f}_sd"]
        cols.append(F.when(sd > 0, (F.col(f) - stats[f"{f}_mu"]) / sd).otherwise(F.lit(0.0)).alias(f"z_{f}"))
    return features.select("*", *cols)


def _nearest(centers: list[list[float]]) -> Column:
    """Index of the nearest centre, as a literal-driven expression (ties to the lower index)."""
    dists = []
    for c in centers:
        d = sum((F.col(f"z_{f}") - F.lit(v)) * (F.col(f"z_{f}") - F.lit(v)) for f, v in zip(FEATURES, c))
        dists.append(d)
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def customer_value_clusters(orders: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Four (or ``k``) customer value clusters over standardised recency, frequency and monetary.

    Spark ML's k-means|| finds the initial solution; Lloyd steps written as
    DataFrame aggregates then run until no customer changes cluster, so every customer
    sits with a nearest centroid and every centroid is its members' mean.
    Clusters are numbered by ascending centroid monetary value. Only the k
    centres (k x 3 numbers) ever reach the driver.
    """
    feats = _standardized(stored(rfm_features(orders), "customer-features"))
    zcols = [f"z_{f}" for f in FEATURES]
    vec = VectorAssembler(inputCols=zcols, outputCol="_v").transform(feats)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=100, tol=0.0).fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    seen = set()
    while True:
        # Rounding could make a customer swing between two centres for ever.
        if (state := tuple(map(tuple, centers))) in seen:
            raise ArithmeticError("the clusters return to an earlier state instead of settling")
        seen.add(state)
        assigned = feats.withColumn("_cl", _nearest(centers))
        means = assigned.groupBy("_cl").agg(*(F.avg(z).alias(z) for z in zcols)).collect()
        new = [list(c) for c in centers]
        for r in means:
            new[r["_cl"]] = [float(r[z]) for z in zcols]
        moved = feats.where(_nearest(centers) != _nearest(new)).limit(1).count()
        centers = new
        if not moved:
            break
    order = sorted(range(len(centers)), key=lambda i: (centers[i][2], i))
    rank = {old: pos for pos, old in enumerate(order)}
    label = F.lit(None).cast("int")
    nearest = _nearest(centers)
    for old, pos in rank.items():
        label = F.when(nearest == old, F.lit(pos)).otherwise(label)
    out = feats.select("customer_id", "recency_days", F.col("frequency").cast("long"), "monetary",
                       label.cast("int").alias("cluster"))
    return out
