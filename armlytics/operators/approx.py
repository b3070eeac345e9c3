"""Approximate and resampling statistics that scale to any data volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armlytics import CONTROL, TARGET
from armlytics.operators.common import AMOUNT, ARM, arm_moments, is_arm

# Relative rank error of percentile_approx is 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_arm(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per arm label."""
    return fact.groupBy(ARM).agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))


def approx_ticket_quantiles_by_arm(fact: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amount per arm."""
    q = F.percentile_approx(AMOUNT, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        fact.where(F.col(ARM).isin(TARGET, CONTROL) & F.col(AMOUNT).isNotNull())
        .groupBy(ARM).agg(F.count("*").alias("n"), q.alias("_q"))
        .select(ARM, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def tier_cut_quantiles(metrics: DataFrame) -> DataFrame:
    """Approximate tertiles of per-customer mean ticket over both arms, as data-driven tier cuts."""
    vals = metrics.where(F.col(ARM).isin(TARGET, CONTROL) & F.col("avg_ticket").isNotNull())
    q = F.percentile_approx("avg_ticket", [1.0 / 3.0, 2.0 / 3.0], QUANTILE_ACCURACY)
    return vals.agg(F.count("*").alias("n_customers"), q.alias("_q")).select(
        "n_customers", F.col("_q")[0].alias("cut_low"), F.col("_q")[1].alias("cut_high")
    )


def _poisson1(u: Column, terms: int = 20) -> Column:
    """Inverse-CDF draw from Poisson(1) for a uniform ``u`` in [0, 1)."""
    import math

    cdf, p = 0.0, math.exp(-1.0)
    expr = None
    for k in range(terms):
        cdf += p
        cond = u < F.lit(cdf)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
        p /= k + 1
    return expr.otherwise(F.lit(terms))


def bootstrap_ticket_interval(metrics: DataFrame, resamples: int = 1000, seed: int = 7,
                              level: float = 0.95, blocks: int = 10_000) -> DataFrame:
    """Bootstrap interval for the target-minus-control difference in per-customer mean ticket.

    A blocked Poisson bootstrap. One pass sums each arm's values into
    ``blocks`` random blocks of customers (by a hash of customer, arm and
    seed), combining map-side. In resample b each block is drawn Poisson(1)
    times, and an arm's resampled mean is the weighted sum over its blocks
    divided by the weighted count. With random blocks this has the variance
    of resampling customers one by one, but the resampling step touches
    2 x ``blocks`` rows per resample whatever the data volume; with fewer
    customers than blocks it is the customer-level Poisson bootstrap. Draws
    come from hashes, so they do not depend on partitioning and a retried
    task draws the same. ``diff`` is the exact difference of the sample means.
    """
    vals = metrics.where(F.col(ARM).isin(TARGET, CONTROL) & F.col("avg_ticket").isNotNull()) \
        .select("customer_id", ARM, F.col("avg_ticket").alias("x"))
    exact = vals.agg(*arm_moments("x"))
    block = F.pmod(F.xxhash64(F.col("customer_id"), F.col(ARM), F.lit(seed)), F.lit(blocks))
    sums = vals.groupBy(block.alias("block"), ARM).agg(F.sum("x").alias("s"), F.count("x").alias("n"))
    draws = sums.select(ARM, "s", "n", "block",
                        F.explode(F.sequence(F.lit(0), F.lit(resamples - 1))).alias("b"))
    h = F.xxhash64(F.col("block"), F.col(ARM), F.col("b"), F.lit(seed + 1))
    u = (F.shiftrightunsigned(h, 11).cast("double")) / F.lit(float(2 ** 53))
    w = _poisson1(u)
    per_b = draws.withColumn("w", w).groupBy("b").agg(
        *(
            e
            for label in (TARGET, CONTROL)
            for e in (
                F.sum(F.when(is_arm(label), F.col("w") * F.col("s"))).alias(f"{label}_s"),
                F.sum(F.when(is_arm(label), F.col("w") * F.col("n"))).alias(f"{label}_w"),
            )
        )
    )
    # A resample that draws nothing of an arm (likely only with a few customers) counts with the arm's sample mean.
    sample = exact.select(F.struct("*")).scalar()
    drawn = {a: F.coalesce(F.try_divide(f"{a}_s", f"{a}_w"), sample[f"{a}_mean"]) for a in (TARGET, CONTROL)}
    diffs = per_b.select((drawn[TARGET] - drawn[CONTROL]).alias("d"))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    bounds = diffs.agg(F.percentile("d", [lo, hi]).alias("q")).select(F.struct("*")).scalar()
    ok = (F.col(f"{TARGET}_n") >= 2) & (F.col(f"{CONTROL}_n") >= 2)
    return exact.select(
        F.when(ok, F.col(f"{TARGET}_mean") - F.col(f"{CONTROL}_mean")).alias("diff"),
        F.when(ok, bounds["q"][0]).alias("ci_low"),
        F.when(ok, bounds["q"][1]).alias("ci_high"),
        F.lit(resamples).cast("int").alias("resamples"),
    )
