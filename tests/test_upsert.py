"""Keyed merges: later rows win, reruns change nothing, daily merges resume."""

from datetime import date

from armlytics import schemas
from armlytics.operators import metrics, upsert
from armlytics.operators.common import utc
from armlytics.sources.batches import write_batch
from helpers import assert_same_rows, frame


def _orders_file(spark, folder, rows):
    frame(spark, schemas.ORDERS, rows).coalesce(1).write.parquet(folder)
    return spark.read.schema(schemas.ORDERS).parquet(folder)


def test_upsert_orders_latest(spark, scratch):
    first = _orders_file(spark, f"{scratch}/a", [
        {"order_id": "o1", "order_total_amount": 1.0}, {"order_id": "o2", "order_total_amount": 2.0},
        {"order_id": "o1", "order_total_amount": 1.5},           # later row of o1 in the same file
    ])
    table = f"{scratch}/table"
    got = {r.order_id: r.order_total_amount for r in upsert.upsert_orders_latest(spark, first, table).collect()}
    assert got == {"o1": 1.5, "o2": 2.0}
    merged = spark.read.parquet(table).count()
    upsert.upsert_orders_latest(spark, first, table)            # same input again
    assert spark.read.parquet(table).count() == merged
    second = _orders_file(spark, f"{scratch}/b", [
        {"order_id": "o2", "order_total_amount": 2.5}, {"order_id": "o3", "order_total_amount": 3.0}])
    got = {r.order_id: r.order_total_amount for r in upsert.upsert_orders_latest(spark, second, table).collect()}
    assert got == {"o1": 1.5, "o2": 2.5, "o3": 3.0}


def test_upsert_consumers_keeps_newest_profile(spark, scratch):
    folder = f"{scratch}/c"
    frame(spark, schemas.CONSUMERS, [
        {"customer_id": "a", "created_at": utc(2018, 1, 2), "active": True},
        {"customer_id": "a", "created_at": utc(2018, 1, 1), "active": False},   # older, later in file
        {"customer_id": "b", "created_at": utc(2018, 1, 1), "active": True},
        {"customer_id": "b", "created_at": utc(2018, 1, 1), "active": None},    # tie: last row wins
    ]).coalesce(1).write.parquet(folder)
    rows = spark.read.schema(schemas.CONSUMERS).parquet(folder)
    table = f"{scratch}/table"
    got = {r.customer_id: r.active for r in upsert.upsert_consumers_latest(spark, rows, table).collect()}
    assert got == {"a": True, "b": None}
    merged = spark.read.parquet(table).count()
    upsert.upsert_consumers_latest(spark, rows, table)
    assert spark.read.parquet(table).count() == merged


def test_incremental_metrics_equal_batch_and_resume(spark, scratch):
    fact = spark.createDataFrame([
        ("c1", "target", 10.0, utc(2019, 1, 1, 5)), ("c1", "target", None, utc(2019, 1, 2, 5)),
        ("c2", None, 7.0, utc(2019, 1, 2, 23, 59)), (None, None, 3.0, utc(2019, 1, 3)),
        ("c1", "target", 2.0, utc(2000, 1, 1)),
    ], "customer_id string, is_target string, order_total_amount double, order_created_at timestamp")
    table = f"{scratch}/m"
    upsert.merge_customer_metrics_day(spark, fact, date(2019, 1, 2), table)       # a run, then a stop
    assert upsert.processed_dates(spark, table) == {date(2019, 1, 2)}
    out = upsert.incremental_customer_metrics(spark, fact, table)                  # resumes the rest
    expected = metrics.customer_metrics(fact).select(
        "customer_id", "is_target", "n_orders", "total_spend", "avg_ticket")
    assert_same_rows(out.select("customer_id", "is_target", "n_orders", "total_spend", "avg_ticket").collect(),
                     expected.collect())
    before = out.collect()
    upsert.merge_customer_metrics_day(spark, fact, date(2019, 1, 1), table)       # a processed date again
    assert_same_rows(upsert.running_customer_metrics(spark, table).collect(), before)
    c1 = next(r for r in before if r.customer_id == "c1")
    assert (c1.n_orders, c1.n_amounts) == (3, 2)


def test_merging_old_rows_again_keeps_the_newer_ones(spark, scratch):
    a = _orders_file(spark, f"{scratch}/a", [{"order_id": "o", "order_total_amount": 1.0}])
    b = _orders_file(spark, f"{scratch}/b", [{"order_id": "o", "order_total_amount": 2.0}])
    for rows in (a, b, a):
        got = upsert.upsert_orders_latest(spark, rows, f"{scratch}/orders").collect()
    assert [r.order_total_amount for r in got] == [2.0]
    for name, active in (("c", True), ("d", False)):
        frame(spark, schemas.CONSUMERS, [{"customer_id": "x", "created_at": utc(2018, 1, 1), "active": active}]) \
            .coalesce(1).write.parquet(f"{scratch}/{name}")
    for name in "cdc":
        rows = spark.read.schema(schemas.CONSUMERS).parquet(f"{scratch}/{name}")
        got = upsert.upsert_consumers_latest(spark, rows, f"{scratch}/consumers").collect()
    assert [r.active for r in got] == [False]


def test_a_later_run_wins_whatever_its_files_are_called(spark, scratch):
    for name, amount in (("m_first", 1.0), ("a_second", 2.0)):
        rows = _orders_file(spark, f"{scratch}/{name}", [{"order_id": "o", "order_total_amount": amount}])
        got = upsert.upsert_orders_latest(spark, rows, f"{scratch}/orders").collect()
        assert [r.order_total_amount for r in got] == [amount]


def test_a_batch_written_again_replaces_itself(spark, scratch):
    for rows in (5, 3):
        write_batch(spark.range(rows), f"{scratch}/t", "part", 0)
        write_batch(spark.range(2), f"{scratch}/t", "part", 1)
    assert spark.read.parquet(f"{scratch}/t").count() == 5
