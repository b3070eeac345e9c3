"""Accounts linked by tax number, and the published orders, against plain Python."""

import hashlib
import hmac
from collections import Counter, defaultdict

import pytest

from armlytics import schemas
from armlytics.operators.accounts import anonymous_orders, linked_accounts
from armlytics.operators.common import utc
from armlytics.operators.components import connected_components
from armlytics.operators.quality import VALIDATE_ASSIGNMENTS_SQL
from armlytics.plans import coupon_jobs
from conftest import data_dir
from helpers import assert_same_rows, duckdb_views, frame


def _people(rows):
    """The accounts of each account's person, from ``(account, tax number)``."""
    person = {account: {account} for account, _ in rows}
    holder = {}
    for account, tax in rows:
        digits = "".join(c for c in tax or "" if c in "0123456789")
        if len(digits) == 11:
            both = person[account] | person[holder.setdefault(digits, account)]
            for a in both:
                person[a] = both
    return person


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_linked_accounts(spark, folder):
    base = data_dir(folder)
    con = duckdb_views(base)
    person = _people(con.execute("SELECT DISTINCT customer_id, cpf FROM delivery_orders WHERE customer_id IS NOT NULL").fetchall())
    sent = Counter(c for c, in con.execute("SELECT customer_id FROM coupon_assignments WHERE coupon_sent_at IS NOT NULL").fetchall())
    arms = {c: {"ok": {arm}, "conflict": {"target", "control"}, "missing": set()}[status]
            for c, status, arm in con.execute(f"SELECT customer_id, status, arm FROM ({VALIDATE_ASSIGNMENTS_SQL})").fetchall()}
    expected = []
    for account, group in person.items():
        seen = set().union(*(arms.get(a, set()) for a in group))
        expected.append((account, min(group), len(group), sum(sent[a] for a in group), "both" if len(seen) == 2 else next(iter(seen), None)))
    assert_same_rows(coupon_jobs.linked_accounts(spark, base).collect(), expected)


def test_accounts_link_through_others(spark):
    # Made-up accounts and tax numbers: a, b and c form a chain; the short number of d and e links nothing.
    taxes = [("a", "111.222.333-44"), ("b", "11122233344"), ("b", "555.666.777-88"), ("c", " 55566677788 "), ("d", "123"), ("e", "123"), ("f", None), (None, "11122233344")]
    orders = frame(spark, schemas.ORDERS, [{"order_id": str(i), "customer_id": c, "cpf": t} for i, (c, t) in enumerate(taxes)])
    arms = frame(spark, schemas.ASSIGNMENTS, [{"customer_id": "a", "is_target": "target"}, {"customer_id": "c", "is_target": "control"}, {"customer_id": "d", "is_target": "target"}])
    coupons = frame(spark, schemas.COUPON_ASSIGNMENTS, [{"assignment_id": 1, "customer_id": "b", "coupon_sent_at": utc(2019, 1, 1)}, {"assignment_id": 2, "customer_id": "b"}])
    got = {tuple(r) for r in linked_accounts(orders, arms, coupons).collect()}
    assert got == {*((c, "a", 3, 1, "both") for c in "abc"), ("d", "d", 1, 0, "target"), ("e", "e", 1, 0, None), ("f", "f", 1, 0, None)}
    assert linked_accounts(orders.limit(0), arms, coupons).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(200) if i != 120]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame([*chain, (7, 7), (None, 3)], "a long, b long")).collect()}
    assert got == {i: 0 if i <= 120 else 121 for i in range(201)}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("secret", ["made-up test secret", "x" * 100])
def test_published_orders(spark, scratch, folder, secret):
    base = data_dir(folder)
    rows = duckdb_views(base).execute(f"""
        SELECT DISTINCT order_id, order_created_at, customer_id, arm, CAST(date_trunc('week', order_created_at) AS DATE) AS week,
               upper(regexp_replace(delivery_address_state, '^\\s+|\\s+$', '', 'g')) AS state, order_total_amount
        FROM delivery_orders JOIN ({VALIDATE_ASSIGNMENTS_SQL}) USING (customer_id) WHERE status = 'ok'""").fetchall()

    def small():
        customers = defaultdict(set)
        for r in rows:
            customers[r[3:6]].add(r[2])
        return {group for group, members in customers.items() if len(members) < 10}

    hidden = small()
    rows = [(*r[:5], None, r[6]) if r[3:6] in hidden else r for r in rows]
    left_out = small()
    rows = [r for r in rows if r[3:6] not in left_out]
    code = lambda customer: hmac.new(secret.encode(), customer.encode(), hashlib.sha256).hexdigest()
    got = coupon_jobs.anonymous_orders_export(spark, base, secret, scratch)
    assert_same_rows(got.collect(), [(code(r[2]), *r[3:]) for r in rows])
    assert spark.read.parquet(f"{scratch}/orders").count() == len(rows)


def test_small_groups_are_hidden(spark):
    # Made up: nine customers in one state and one in another share a week; alone, neither state may be shown.
    day = utc(2019, 1, 8)
    orders = frame(spark, schemas.ORDERS, [{"order_id": str(i), "customer_id": str(i), "order_created_at": day, "delivery_address_state": " sp" if i else "RJ"} for i in range(10)])
    arms = frame(spark, schemas.ASSIGNMENTS, [{"customer_id": str(i), "is_target": "target"} for i in range(10)])
    assert [r.state for r in anonymous_orders(orders, arms, "made-up").collect()] == [None] * 10
    assert anonymous_orders(orders.where("order_id <> '3'"), arms, "made-up").count() == 0
    assert anonymous_orders(orders.limit(0), arms, "made-up").count() == 0
