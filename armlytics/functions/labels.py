"""Segment labels for the experiment's customer segmentation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default ticket-tier cut points in reais: bronze below 40, silver from 40 up
# to 70, gold from 70.
TIER_CUTS = (40.0, 70.0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def activity_from_flag(flag="active") -> Column:
    """'active' when the consumer's account flag is true; false, NULL or no profile is 'inactive'."""
    return F.when(_col(flag), F.lit("active")).otherwise(F.lit("inactive"))


def ticket_tier(amount="order_total_amount", cuts=TIER_CUTS) -> Column:
    """Tier of one amount: gold at or above the high cut, silver at or above the low cut, else bronze.

    A NULL amount falls through to bronze, as the per-order segmentation has
    always coded it.
    """
    low, high = cuts
    a = _col(amount)
    return F.when(a >= high, F.lit("gold")).when(a >= low, F.lit("silver")).otherwise(F.lit("bronze"))


def ticket_tier_or_null(amount, cuts=TIER_CUTS) -> Column:
    """Like :func:`ticket_tier` but NULL when the amount is NULL (no history)."""
    a = _col(amount)
    return F.when(a.isNotNull(), ticket_tier(a, cuts))


def recency_activity(has_recent_order) -> Column:
    """'active' when the customer ordered in the look-back window, else 'inactive'."""
    return F.when(_col(has_recent_order), F.lit("active")).otherwise(F.lit("inactive"))
