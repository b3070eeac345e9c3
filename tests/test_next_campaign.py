"""Redeemed orders as a stream, the draw of the next experiment, uplift models and adjusted p-values."""

import random
from collections import defaultdict

import pytest

from armlytics import schemas
from armlytics.operators import effects
from armlytics.operators.common import utc
from armlytics.sources.tables import read_table
from armlytics.streaming.redemptions import MATCH, file_stream, redeemed_orders_stream
from conftest import data_dir
from helpers import assert_same_rows, duckdb_views, frame


@pytest.mark.parametrize("late", ["coupon_redemptions", "delivery_orders"])
def test_matches_once_whichever_side_comes_first(spark, scratch, late):
    """Half of one side arrives only after a stop, with some rows a second time."""
    base = data_dir("odd")
    tables = {name: read_table(spark, base, name) for name in ("coupon_redemptions", "delivery_orders")}
    first, second = tables[late].randomSplit([0.5, 0.5], seed=3)
    for name, df in tables.items():
        (first if name == late else df).repartition(3).write.parquet(f"{scratch}/{name}")

    def run():
        streams = (file_stream(spark, f"{scratch}/{name}", name, batch_size=1) for name in tables)
        redeemed_orders_stream(*streams, f"{scratch}/matches", f"{scratch}/checkpoint")
        return spark.read.schema(MATCH).parquet(f"{scratch}/matches").collect()

    before = run()
    second.union(first.limit(50)).repartition(2).write.mode("append").parquet(f"{scratch}/{late}")
    after = run()
    assert 0 < len(before) < len(after)
    uses, orders = ({tuple(r[c] for c in columns) for r in tables[name].collect()} for name, columns in (
        ("coupon_redemptions", schemas.COUPON_REDEMPTIONS.fieldNames()), ("delivery_orders", ["order_id", "customer_id", "order_total_amount"])))
    by_order = defaultdict(list)
    for order_id, *rest in orders:
        by_order[order_id].append(rest)
    assert_same_rows(after, [(*use, *rest) for use in uses for rest in by_order[use[2]]])


def _orders(spark, spends):
    """Orders of made-up customers, from ``{customer: (earlier amounts, campaign amounts)}``."""
    rows = [
        {"order_id": f"{c}-{month}-{i}", "customer_id": c, "order_created_at": utc(2018 + month, 12 - 11 * month, 5), "order_total_amount": amount}
        for c, periods in spends.items() for month, amounts in enumerate(periods) for i, amount in enumerate(amounts)
    ]
    return frame(spark, schemas.ORDERS, rows)


def test_uplift_scores_follow_exact_models(spark):
    arms = {f"{arm}{i}": arm for arm in ("target", "control") for i in range(4)}
    earlier = {f"{arm}{i}": amounts for arm in ("target", "control") for i, amounts in enumerate([[], [10.1, 20.2, 30.3], [30.3, 10.1], [5.0]])}
    value = lambda arm, a, b: 7.0 + a + 2 * b if arm == "target" else 3.0 + 4 * a + b
    spends = {c: (earlier[c], [value(arm, len(earlier[c]), sum(earlier[c]))]) for c, arm in arms.items()}
    labels = frame(spark, schemas.ASSIGNMENTS, [{"customer_id": c, "is_target": arm} for c, arm in arms.items()])
    for r in effects.coupon_uplift_scores(_orders(spark, spends), labels).collect():
        assert r.target_spend == pytest.approx(value("target", r.pre_orders, r.pre_spend))
        assert r.control_spend == pytest.approx(value("control", r.pre_orders, r.pre_spend))
    # Every earlier order costs the same, so number and value can't be told apart.
    same = {c: ([12.3] * i, [1.0]) for i, c in enumerate(arms)}
    got = effects.coupon_uplift_scores(_orders(spark, same), labels).collect()
    assert len(got) == 8 and all(r.target_spend is None and r.control_spend is None and r.uplift is None for r in got)
    assert effects.coupon_uplift_scores(_orders(spark, same), labels.limit(0)).count() == 0


def test_effect_needs_two_customers_an_arm(spark):
    # Made up: one control customer only.
    labels = frame(spark, schemas.ASSIGNMENTS, [{"customer_id": c, "is_target": arm} for c, arm in (("a", "target"), ("b", "target"), ("c", "control"))])
    starts = frame(spark, schemas.COUPON_ASSIGNMENTS, [{"assignment_id": i, "customer_id": c, "assigned_at": utc(2019, 1, 1)} for i, c in enumerate("abc")])
    orders = _orders(spark, {"a": ([1.0], [2.0]), "b": ([3.0], [5.0]), "c": ([1.0], [1.0])})
    assert tuple(effects.adjusted_spend_effect(starts, orders, labels).first()) == (2, 1, *[None] * 6)


def test_adjusted_p_values(spark):
    draw = random.Random(1)
    p_values = [None, None] + [round(draw.random() ** 3, 2) for _ in range(300)]
    rows = [(None if i % 50 == 0 else str(i), i, p) for i, p in enumerate(p_values)]
    got = effects.adjusted_p_values(spark.createDataFrame(rows, "city string, n int, p_value double").repartition(5), ["city", "n"]).collect()
    known = sorted(p for p in p_values if p is not None)
    plain = {p: min(1.0, *(q * len(known) / sum(x <= q for x in known) for q in known if q >= p)) for p in known}
    assert len(got) == len(rows)
    for r in got:
        assert r.q_value == (None if r.p_value is None else pytest.approx(plain[r.p_value]))
