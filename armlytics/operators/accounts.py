"""People behind the accounts: who has several, and what the published data may say about them."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armlytics import CONTROL, TARGET
from armlytics.operators.common import AMOUNT, ARM, utc_date
from armlytics.operators.components import connected_components
from armlytics.operators.effects import arm_of_customer
from armlytics.operators.quality import assignment_status, upper_label
from armlytics.session import stored

_BLOCK = 64


def linked_accounts(orders: DataFrame, assignments: DataFrame, coupons: DataFrame) -> DataFrame:
    """The person behind each ordering account, with the person's accounts, sent coupons and arms.

    Accounts that ever ordered under the same tax number belong to one person,
    also through other accounts. Only numbers of 11 digits count, whatever
    their punctuation. Each account links to the first one with its number, so a
    number that very many accounts share adds one link an account, not one a pair.
    """
    used = stored(orders.where(F.col("customer_id").isNotNull()).select("customer_id", F.regexp_replace("cpf", "[^0-9]", "").alias("tax")).distinct(), "tax-numbers")
    valid = used.where(F.length("tax") == 11)
    links = valid.join(valid.groupBy("tax").agg(F.min("customer_id").alias("b")), "tax").select(F.col("customer_id").alias("a"), "b")
    people = connected_components(links).select(F.col("node").alias("customer_id"), "component")
    sent = coupons.where(F.col("coupon_sent_at").isNotNull()).groupBy("customer_id").agg(F.count("*").alias("sent"))
    arms = assignment_status(assignments).select("customer_id", *(
        ((F.col("arm") == arm) | (F.col("status") == "conflict")).alias(arm) for arm in (TARGET, CONTROL)))
    accounts = stored(
        used.select("customer_id").distinct().join(people, "customer_id", "left").join(sent, "customer_id", "left").join(arms, "customer_id", "left")
        .withColumn("person_id", F.coalesce("component", "customer_id")), "accounts")
    target, control = (F.coalesce(F.max(arm), F.lit(False)) for arm in (TARGET, CONTROL))
    persons = accounts.groupBy("person_id").agg(
        F.count("*").alias("accounts"), F.coalesce(F.sum("sent"), F.lit(0)).alias("coupons"),
        F.when(target & control, "both").when(target, TARGET).when(control, CONTROL).alias("arms"),
    )
    return accounts.select("customer_id", "person_id").join(persons, "person_id").select("customer_id", "person_id", "accounts", "coupons", "arms")


def keyed_code(value: str, secret: str) -> Column:
    """HMAC-SHA256 of a text column as lowercase hex; NULL stays NULL.

    The query plan holds keys derived from ``secret``, so treat Spark's event
    logs and ``explain`` output as confidential.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.col(value).cast("binary")), 256))), 256)


def anonymous_orders(orders: DataFrame, assignments: DataFrame, secret: str, out_path: str | None = None, least: int = 10) -> DataFrame:
    """The experiment's orders without personal data, for publication.

    Customers appear as codes that only ``secret`` ties to their ids, and days
    as weeks. Every published combination of arm, week and state holds at least
    ``least`` customers: smaller ones lose their state first, and orders that
    are still too few are left out. With ``out_path`` the rows are written there.
    """
    group = [ARM, "order_week"]
    state = upper_label("delivery_address_state").alias("state")
    known = orders.select("order_id", "customer_id", "order_created_at", AMOUNT, state).distinct().join(arm_of_customer(assignments), "customer_id")
    rows = stored(known.select(keyed_code("customer_id", secret).alias("customer_code"), ARM, F.trunc(utc_date("order_created_at"), "week").alias("order_week"),
                               "state", AMOUNT), "coded-orders")
    # Distinct customers are counted in two steps, so that no task holds all those of a large group.
    sizes = rows.where(F.col("state").isNotNull()).select(*group, "state", "customer_code").distinct().groupBy(*group, "state").agg(F.count("*").alias("size"))
    enough = sizes.where(F.col("size") >= least).select(*group, "state", F.col("state").alias("shown"))
    masked = stored(rows.join(enough, [*group, "state"], "left").select("customer_code", *group, F.col("shown").alias("state"), AMOUNT), "masked-orders")
    rest = masked.where(F.col("state").isNull()).select(*group, "customer_code").distinct().groupBy(*group).agg(F.count("*").alias("size"))
    few = rest.where(F.col("size") < least).select(*group, F.lit(True).alias("few"))
    published = masked.join(few, group, "left").where(F.col("state").isNotNull() | F.col("few").isNull()).select("customer_code", *group, "state", AMOUNT)
    if out_path:
        published.write.mode("errorifexists").parquet(out_path)
        return published.sparkSession.read.schema(published.schema).parquet(out_path)
    return published
