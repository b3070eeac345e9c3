"""Item parsing, order validation, assignment cleaning and duplicate checks."""

import json

import pytest
from pyspark.sql import functions as F

from armlytics import schemas
from armlytics.functions.items import items_parse, parse_items
from armlytics.operators import quality
from armlytics.operators.common import utc
from helpers import frame

GOOD = [{"name": "Pastel", "quantity": 2.0, "unit_price": 29.0, "discount": 1.0, "external_id": "a1",
         "garnish_items": [{"name": "Queijo", "quantity": 1.0, "unit_price": 3.5}]}]
QUOTED = '[{"name": "Suco", "quantity": "3", "unit_price": null, "discount": 0, "external_id": "b2"}]'
CASES = {
    "array": (json.dumps(GOOD), True, 1),
    "string_holding_array": (json.dumps(json.dumps(GOOD)), True, 1),
    "empty": ("[]", True, 0),
    "cut_off": ('[{"name": "Pastel", "quantity": 2.0, "unit_pri', False, None),
    "object_not_array": ('{"name": "Pastel"}', False, None),
    "null": (None, False, None),
    "quoted_number": (QUOTED, True, 1),
}


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(k, v[0]) for k, v in CASES.items()], "case string, items string")


def test_parse_and_validity(items):
    rows = {r.case: r for r in items.select("case", parse_items("items").alias("p"),
                                               items_parse("items").alias("ok")).collect()}
    for case, (_, ok, size) in CASES.items():
        assert rows[case].ok is ok, case
        assert (rows[case].p is not None) is ok, case
        if ok:
            assert len(rows[case].p) == size, case
    q = rows["quoted_number"].p[0]
    assert q.quantity == 3.0 and q.unit_price is None and q.discount == 0.0
    g = rows["string_holding_array"].p[0]
    assert g.garnish_items[0].unit_price == 3.5


def test_flatten_and_item_value(spark):
    orders = frame(spark, schemas.ORDERS, [
        {"order_id": "o1", "items": json.dumps(GOOD), "order_total_amount": 60.5},   # 2*29-1 + 2*1*3.5 = 64
        {"order_id": "o2", "items": QUOTED, "order_total_amount": 10.0},              # no priced item: 0
        {"order_id": "o3", "items": "[]", "order_total_amount": 5.0},
        {"order_id": "o4", "items": json.dumps(GOOD), "order_total_amount": 64.0},
    ])
    flat = {(r.order_id, r.item_position): r for r in quality.order_items_flatten(orders).collect()}
    assert set(flat) == {("o1", 1), ("o2", 1), ("o4", 1)}
    assert flat[("o1", 1)].garnish_count == 1 and flat[("o1", 1)].garnish_amount == 3.5
    assert flat[("o2", 1)].garnish_count == 0 and flat[("o2", 1)].garnish_amount == 0.0
    mism = {r.order_id: r.items_amount for r in quality.items_total_mismatch(orders).collect()}
    assert mism == {"o1": 64.0, "o2": 0.0}


def test_validate_orders_rules(spark, scratch):
    base = {"customer_id": "c1", "merchant_id": "m1", "order_total_amount": 10.0, "items": "[]",
            "order_created_at": utc(2019, 1, 5), "order_scheduled": False}
    rows = [
        dict(base, order_id="ok"),
        dict(base, order_id="dup"), dict(base, order_id="dup"),
        dict(base, order_id="bad", customer_id=None, order_total_amount=None, items="[{",
             order_created_at=utc(2000, 1, 1), merchant_id="gone", order_scheduled=True),
        dict(base, order_id="zero", order_total_amount=0.0, order_scheduled_date=utc(2019, 1, 6)),
    ]
    orders = frame(spark, schemas.ORDERS, rows)
    merchants = frame(spark, schemas.MERCHANTS, [{"id": "m1"}])
    out = quality.validate_orders(orders, merchants, f"{scratch}/clean", f"{scratch}/quarantine")
    got = sorted((r.order_id, tuple(r.problems)) for r in out.collect())
    assert got == sorted([
        ("ok", ()), ("dup", ("repeated_order_id",)), ("dup", ("repeated_order_id",)),
        ("bad", ("bad_items", "no_amount", "no_customer", "outside_span", "schedule_mismatch", "unknown_merchant")),
        ("zero", ("nonpositive_amount", "schedule_mismatch")),
    ])
    assert [r.order_id for r in spark.read.parquet(f"{scratch}/clean").collect()] == ["ok"]
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 4


def test_validate_assignments(spark):
    ab = spark.createDataFrame(
        [("a", "target"), ("a", " Target "), ("b", "target"), ("b", "control"), ("c", None), ("c", "x"),
         ("d", "control"), ("d", None)], "customer_id string, is_target string")
    got = {r.customer_id: (r.n_rows, r.status, r.arm) for r in quality.assignment_status(ab).collect()}
    assert got == {"a": (2, "ok", "target"), "b": (2, "conflict", None), "c": (2, "missing", None),
                   "d": (2, "ok", "control")}


def test_repeated_keys_and_dedupe(spark):
    consumers = frame(spark, schemas.CONSUMERS, [
        {"customer_id": "a", "active": True}, {"customer_id": "a", "active": True},
        {"customer_id": "a", "active": None}, {"customer_id": "b", "active": True}])
    merchants = frame(spark, schemas.MERCHANTS, [{"id": "m"}])
    got = [tuple(r) for r in quality.dimension_key_check(consumers, merchants).collect()]
    assert got == [("consumers", "a", 3, 2)]
    assert quality.dedupe_orders(frame(spark, schemas.ORDERS, [{"order_id": "x"}, {"order_id": "x"},
                                                                 {"order_id": "x", "cpf": "1"}])).count() == 2


def test_name_mismatch_ignores_case_padding_and_accent_form(spark):
    fact = spark.createDataFrame([
        ("c1", " José", "JOSÉ"),   # padding, case and decomposed accent: same name
        ("c2", "Ana", "Anna"),
        ("c2", "Ana", "Anna"),
        ("c3", None, "Bia"),
    ], "customer_id string, customer_name string, consumer_customer_name string")
    got = [tuple(r) for r in quality.customer_name_mismatch(fact).collect()]
    assert got == [("c2", "Ana", "Anna", 2)]


@pytest.mark.parametrize("text,valid", [
    ("[1, 2]", True),                       # an array, though not of items
    ("  [ ]\n", True),
    ('"[{\\"name\\": \\"x\\"}]"', True),    # a string holding an array
    ('[{"name": "x"}] trailing', False),
    ('[1], "x":[2]', False),
    ("[1]] , [[2]", False),
    ('[1]} , {"v":[2]', False),
    ('"just text"', False),
    ("null", False),
])
def test_array_rule_edges(spark, text, valid):
    got = spark.createDataFrame([(text,)], "items string").select(items_parse("items")).collect()[0][0]
    assert got is valid


def test_non_object_elements_give_null_fields(spark):
    orders = frame(spark, schemas.ORDERS, [{"order_id": "o1", "items": '[1, {"name": "Suco", "quantity": 2}]'}])
    rows = sorted(quality.order_items_flatten(orders).collect(), key=lambda r: r.item_position)
    assert [(r.item_position, r.name, r.quantity, r.garnish_count, r.garnish_amount) for r in rows] == [
        (1, None, None, 0, 0.0), (2, "Suco", 2.0, 0, 0.0)]


@pytest.mark.parametrize("x", [2.675, 1.005, 0.125, 0.375, -2.675, 123456.785, 64.0])
def test_item_total_rounding_matches_exact_rounding(spark, x):
    got = spark.createDataFrame([(x,)], "x double").select(quality.round2_exact(F.col("x"))).collect()[0][0]
    assert got == round(x, 2)


def test_only_one_whole_array_counts_as_items(spark):
    from armlytics.functions.items import items_parse

    # Made up for the test: text that begins like an item list.
    texts = {"[]": True, "[1]": True, "[] []": False, "[1] , [2]": False, '\t"[]"': True, '[{"name": "x"}]': True, "[1": False}
    got = spark.createDataFrame([(t,) for t in texts], "items string").select("items", items_parse("items").alias("ok")).collect()
    assert {r["items"]: r.ok for r in got} == texts
