"""Item parsing and the checks built on it, against a direct Python reading of the rules."""

import json
import math

import pyarrow.parquet as pq
import pytest

from armlytics.plans import jobs
from conftest import data_dir


def parse(text):
    """One level of string decoding, then a JSON array, else None."""
    if text is None:
        return None
    try:
        value = json.loads(text)
        if isinstance(value, str):
            value = json.loads(value)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def num(v):
    if v is None:
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def orders(folder):
    return pq.read_table(f"{folder}/delivery_orders.parquet", columns=["order_id", "items", "order_total_amount"]) \
        .to_pylist()


def test_flatten_matches(spark, folder, orders):
    expected = []
    for o in orders:
        items = parse(o["items"])
        for pos, e in enumerate(items or [], start=1):
            garn = e.get("garnish_items") or []
            amount = 0.0
            for g in garn:
                q, p = num(g.get("quantity")), num(g.get("unit_price"))
                if q is not None and p is not None:
                    amount += q * p
            expected.append((o["order_id"], pos, e.get("name"), num(e.get("quantity")), num(e.get("unit_price")),
                             num(e.get("discount")), e.get("external_id"), len(garn), amount))
    got = [tuple(r) for r in jobs.order_items_flatten(spark, folder).collect()]
    assert len(got) == len(expected)
    for g, e in zip(sorted(got, key=lambda r: (r[0], r[1], str(r))), sorted(expected, key=lambda r: (r[0], r[1], str(r)))):
        assert g[:8] == e[:8]
        assert math.isclose(g[8], e[8], abs_tol=1e-9)


def test_bad_items_rule_matches(spark, folder, orders):
    got = jobs.validate_orders(spark, folder).collect()
    flagged = sorted("bad_items" in r.problems for r in got)
    expected = sorted(parse(o["items"]) is None for o in orders)
    assert flagged == expected


def test_items_total_mismatch_matches(spark, folder, orders):
    expected = []
    for o in orders:
        items = parse(o["items"])
        if not items:
            continue
        total = 0.0
        for e in items:
            q = num(e.get("quantity"))
            p = num(e.get("unit_price"))
            d = num(e.get("discount")) or 0.0
            if p is not None:
                total += (q or 0.0) * p - d
            for g in e.get("garnish_items") or []:
                total += (q or 0.0) * (num(g.get("quantity")) or 0.0) * (num(g.get("unit_price")) or 0.0)
        total = round(total, 2)
        amount = o["order_total_amount"]
        if amount is None or abs(amount - total) > 0.01:
            expected.append((o["order_id"], amount, total))
    got = [tuple(r) for r in jobs.items_total_mismatch(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_all_order_rules_match(spark, folder):
    from collections import Counter
    from datetime import datetime, timezone

    cols = ["order_id", "customer_id", "merchant_id", "items", "order_total_amount", "order_created_at",
            "order_scheduled", "order_scheduled_date"]
    rows = pq.read_table(f"{folder}/delivery_orders.parquet", columns=cols).to_pylist()
    merchants = {r["id"] for r in pq.read_table(f"{folder}/merchants.parquet", columns=["id"]).to_pylist()}
    ids = Counter(r["order_id"] for r in rows)
    lo, hi = datetime(2018, 12, 1, tzinfo=timezone.utc), datetime(2019, 2, 1, tzinfo=timezone.utc)
    expected = []
    for r in rows:
        p = set()
        amount, ts = r["order_total_amount"], r["order_created_at"]
        if r["customer_id"] is None:
            p.add("no_customer")
        if amount is None:
            p.add("no_amount")
        elif amount <= 0:
            p.add("nonpositive_amount")
        if ts < lo or ts >= hi:
            p.add("outside_span")
        if parse(r["items"]) is None:
            p.add("bad_items")
        if r["merchant_id"] not in merchants:
            p.add("unknown_merchant")
        if ids[r["order_id"]] > 1:
            p.add("repeated_order_id")
        if (r["order_scheduled"] and r["order_scheduled_date"] is None) or (
                r["order_scheduled"] is False and r["order_scheduled_date"] is not None):
            p.add("schedule_mismatch")
        expected.append((r["order_id"], tuple(sorted(p))))
    got = [(r.order_id, tuple(r.problems)) for r in jobs.validate_orders(spark, folder).collect()]
    assert Counter(got) == Counter(expected)
