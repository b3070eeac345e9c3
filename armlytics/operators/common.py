"""Shared building blocks: arm filters, time windows and per-arm moments."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armlytics import CONTROL, TARGET
from armlytics.functions.stats import welch

ARM = "is_target"
AMOUNT = "order_total_amount"


def utc(*args: int) -> datetime:
    """A UTC instant, for window bounds that must not depend on the session time zone."""
    return datetime(*args, tzinfo=timezone.utc)


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def in_window(ts: str, start: datetime | None, end: datetime | None) -> Column:
    """start <= ts < end; either bound may be None."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(ts) < F.lit(end))
    return cond


def days_between(earlier, later) -> Column:
    """Time from one instant to another in periods of 24 hours, with fractions; independent of the session time zone."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(86_400_000_000)


def apart(key: str) -> Column:
    """A computed copy of a join key.

    An aggregate on the copy shuffles its partial results instead of leaning on
    the join's partitioning, so adaptive execution can split the join of a hot key.
    """
    return F.concat(F.col(key), F.lit("")).alias(key)


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Orders reduced to distinct (order_id, customer_id, order_created_at, order_total_amount)."""
    return orders.select("order_id", "customer_id", "order_created_at", AMOUNT).distinct()


def is_arm(label: str, arm: str = ARM) -> Column:
    """Exact, case-sensitive arm match; NULL and other labels match neither arm."""
    return F.col(arm) == F.lit(label)


def arm_moments(value: str, arm: str = ARM, absent_as_null: bool = False) -> list[Column]:
    """Aggregate columns with count, mean and sample variance of ``value`` per arm.

    Output names: target_n, target_mean, target_var, control_n, control_mean,
    control_var. NULL values are skipped. With ``absent_as_null`` an arm with no
    rows in the group gets n NULL instead of 0.
    """
    cols = []
    for label in (TARGET, CONTROL):
        hit = is_arm(label, arm)
        x = F.when(hit, F.col(value))
        n = F.count(x)
        if absent_as_null:
            n = F.when(F.count_if(hit) > 0, n)
        cols += [
            n.alias(f"{label}_n"),
            F.avg(x).alias(f"{label}_mean"),
            F.var_samp(x).alias(f"{label}_var"),
        ]
    return cols


def with_welch(df: DataFrame, drop_var: bool = True) -> DataFrame:
    """Append Welch t_stat, df and p_value to a table of per-arm moments."""
    w = welch("target_n", "target_mean", "target_var", "control_n", "control_mean", "control_var")
    out = df.withColumns(w)
    if drop_var:
        out = out.drop("target_var", "control_var")
    return out


WELCH_COLUMNS = ["target_n", "control_n", "target_mean", "control_mean", "t_stat", "df", "p_value"]
