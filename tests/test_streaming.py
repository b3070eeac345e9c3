"""Streams end equal to the batch results and survive a restart without double counting."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from armlytics.operators import enrich, metrics, segments, upsert
from armlytics.plans import coupon_jobs, jobs
from armlytics.sources.tables import read_inputs, read_table
from armlytics.streaming import streams
from conftest import data_dir
from helpers import assert_same_rows


def _copy_orders(spark, base, folder, parts):
    """The orders split into ``parts`` files, so a stream sees several micro-batches."""
    o = read_table(spark, base, "delivery_orders")
    os.makedirs(folder)
    o.repartition(parts).write.mode("append").parquet(folder + "/files")
    return folder + "/files"


def test_stream_kpis_restart_and_match_batch(spark, scratch):
    base = data_dir("sf0.001")
    src = _copy_orders(spark, base, f"{scratch}/src", 3)
    ab = read_table(spark, base, "ab_test_ref")
    for _ in range(2):   # the second run resumes from the checkpoint and must add nothing
        streams.arm_kpis_stream(streams.order_stream(spark, src, batch_size=1), ab, f"{scratch}/kpis", f"{scratch}/ck")
    got = streams.arm_kpis_result(spark, f"{scratch}/kpis")
    joined = enrich.join_assignments(read_table(spark, base, "delivery_orders"), ab)
    expected = joined.groupBy("is_target").agg(F.count("*").alias("orders"),
                                                F.count_distinct("customer_id").alias("customers"),
                                                F.sum("order_total_amount").alias("revenue"))
    assert_same_rows(got.collect(), expected.collect())


def test_stream_upsert_equals_batch(spark, scratch):
    base = data_dir("sf0.001")
    for _ in range(2):   # the second run resumes from the checkpoint and must add nothing
        streams.upsert_orders_stream(streams.order_stream(
            spark, f"{base}/delivery_orders.parquet*", base_path=base), f"{scratch}/t", f"{scratch}/ck")
    got = streams.latest_orders(spark, f"{scratch}/t")
    batch = upsert.upsert_orders_latest(spark, read_table(spark, base, "delivery_orders"),
                                        f"{scratch}/b")
    assert_same_rows(got.collect(), batch.collect())


def test_stream_conversion_and_moments_equal_batch(spark):
    base = data_dir("sf0.001")
    i = read_inputs(spark, base)
    assert_same_rows(jobs.stream_conversion_by_arm(spark, base).collect(),
                     metrics.conversion_by_arm(i.orders, i.assignments).collect())
    fact = enrich.enrich_orders(i.orders, i.assignments, i.merchants, i.consumers)
    assert_same_rows(jobs.stream_segment_moments(spark, base).collect(),
                     segments.segment_arm_moments(segments.segment_labels(fact)).collect())


def test_stream_ingest_and_fact(spark):
    base = data_dir("odd")
    o = read_table(spark, base, "delivery_orders")
    valid = o.dropDuplicates().where(streams.is_valid_order())
    assert_same_rows(jobs.stream_orders_ingest(spark, base).collect(), valid.collect())
    i = read_inputs(spark, base)
    fact = enrich.enrich_orders(i.orders, i.assignments, i.merchants, i.consumers)
    assert_same_rows(jobs.stream_enrich_orders(spark, base).collect(), fact.collect())


def test_hourly_streams(spark):
    base = data_dir("sf0.001")
    joined = enrich.join_assignments(read_table(spark, base, "delivery_orders"), read_table(spark, base, "ab_test_ref"))
    expected = joined.groupBy(F.window("order_created_at", "1 hour").alias("w"), "is_target").agg(
        F.count("*").alias("orders"), F.sum("order_total_amount").alias("revenue")).select(
        F.col("w.start"), F.col("w.end"), "is_target", "orders", "revenue")
    assert_same_rows(jobs.stream_hourly_arm_orders(spark, base).collect(), expected.collect())
    final = jobs.stream_watermarked_hourly_orders(spark, base)
    # Every emitted hour is final: it equals the batch count for that hour.
    exp = {(r[0], r[2]): r[3] for r in expected.collect()}
    for r in final.collect():
        assert exp[(r.window_start, r.is_target)] == r.orders


def test_stream_upsert_over_several_files(spark, scratch):
    base = data_dir("odd")
    src = _copy_orders(spark, base, f"{scratch}/src", 4)
    streams.upsert_orders_stream(streams.order_stream(spark, src, batch_size=1), f"{scratch}/t", f"{scratch}/ck")
    assert len(glob.glob(f"{scratch}/ck/commits/[0-9]*")) >= 4
    got = streams.latest_orders(spark, f"{scratch}/t")
    files = spark.read.schema(streams.schemas.ORDERS).parquet(src)
    batch = upsert.upsert_orders_latest(spark, files, f"{scratch}/b")
    assert_same_rows(got.collect(), batch.collect())


def test_watermark_drops_rows_beyond_the_lateness_bound(spark, scratch):
    from armlytics import schemas
    from armlytics.operators.common import utc
    from helpers import frame

    # Made-up orders: a first file up to 10:30, then a file with one row inside and one
    # beyond the two-hour bound.
    src = f"{scratch}/src"
    frame(spark, schemas.ORDERS, [
        {"order_id": "a", "customer_id": "c", "order_created_at": utc(2019, 1, 1, 8, 10), "order_total_amount": 1.0},
        {"order_id": "b", "customer_id": "c", "order_created_at": utc(2019, 1, 1, 10, 30), "order_total_amount": 1.0},
    ]).coalesce(1).write.parquet(f"{src}/1")
    ab = spark.createDataFrame([("c", "target")], "customer_id string, is_target string")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    streams.watermarked_hourly_orders_stream(streams.order_stream(spark, f"{src}/*", base_path=src), ab, out, ck)
    frame(spark, schemas.ORDERS, [
        {"order_id": "late", "customer_id": "c", "order_created_at": utc(2019, 1, 1, 7, 50), "order_total_amount": 1.0},
        {"order_id": "ok", "customer_id": "c", "order_created_at": utc(2019, 1, 1, 8, 40), "order_total_amount": 1.0},
        {"order_id": "next", "customer_id": "c", "order_created_at": utc(2019, 1, 1, 14, 0), "order_total_amount": 1.0},
    ]).coalesce(1).write.parquet(f"{src}/2")
    streams.watermarked_hourly_orders_stream(streams.order_stream(spark, f"{src}/*", base_path=src), ab, out, ck)
    got = {(r.window_start.hour, r.orders) for r in spark.read.parquet(out).collect()}
    # 07:00 had only the late row and is never emitted; 08:00 counts the in-time 08:40 row.
    assert (8, 2) in got and all(h != 7 for h, _ in got)


def test_ingest_stream_survives_restart_with_repeats(spark, scratch):
    base = data_dir("odd")
    orders = read_table(spark, base, "delivery_orders")
    src = f"{scratch}/src"
    orders.write.parquet(f"{src}/1")
    out, q, ck = f"{scratch}/valid", f"{scratch}/quarantine", f"{scratch}/ck"
    streams.ingest_orders_stream(streams.order_stream(spark, f"{src}/*", base_path=src), out, q, ck)
    orders.limit(500).write.parquet(f"{src}/2")          # repeats arriving after a restart
    streams.ingest_orders_stream(streams.order_stream(spark, f"{src}/*", base_path=src), out, q, ck)
    streams.ingest_orders_stream(streams.order_stream(spark, f"{src}/*", base_path=src), out, q, ck)
    expected = orders.dropDuplicates().where(streams.is_valid_order())
    assert_same_rows(spark.read.parquet(out).collect(), expected.collect())
    bad = orders.dropDuplicates().where(~streams.is_valid_order())
    assert spark.read.parquet(q).count() == bad.count()
    # The state of each output holds its own rows only.
    for name, rows in (("valid", expected), ("quarantine", bad)):
        assert spark.read.format("statestore").load(f"{ck}/{name}").count() == rows.count()


def test_enrich_stream_appends_each_row_once_across_restarts(spark, scratch):
    from pyspark.sql import functions as F

    base = data_dir("odd")
    i = read_inputs(spark, base)
    src = f"{scratch}/src"
    i.orders.where(F.xxhash64("order_id") % 2 == 0).write.parquet(f"{src}/a")
    args = (i.assignments, i.merchants, i.consumers, f"{scratch}/fact", f"{scratch}/ck")
    streams.enrich_orders_stream(streams.order_stream(spark, f"{src}/*", base_path=src), *args,
                                 dimension_dir=f"{scratch}/dim")
    i.orders.where(F.xxhash64("order_id") % 2 != 0).write.parquet(f"{src}/b")
    for _ in range(2):
        streams.enrich_orders_stream(streams.order_stream(spark, f"{src}/*", base_path=src), *args,
                                     dimension_dir=f"{scratch}/dim")
    expected = enrich.enrich_orders(i.orders, i.assignments, i.merchants, i.consumers)
    got = spark.read.parquet(f"{scratch}/fact").select(*enrich.FACT_COLUMNS)
    assert_same_rows(got.collect(), expected.collect())


def test_orders_a_microsecond_apart_have_different_digests(spark):
    rows = spark.sql("SELECT explode(array(TIMESTAMP'2019-01-01 00:00:00.000001', TIMESTAMP'2019-01-01 00:00:00.000002')) AS at")
    assert rows.select(streams.row_digest(["at"])).distinct().count() == 2


def _micro_batches(spark, scratch, query):
    """The most micro-batches that a stream of ``query`` needs for a backlog of four small files in each streamed table."""
    for name in ("delivery_orders", "coupon_redemptions", "ab_test_ref", "merchants", "consumers"):
        table = read_table(spark, data_dir("sf0.001"), name)
        table.repartition(4 if name in ("delivery_orders", "coupon_redemptions") else 1).write.parquet(f"{scratch}/in/{name}.parquet")
    query(spark, f"{scratch}/in", f"{scratch}/out").count()
    commits = glob.glob(f"{scratch}/out/_checkpoint/**/commits", recursive=True)
    return max(len(glob.glob(f"{c}/[0-9]*")) for c in commits)


@pytest.mark.parametrize("query, batches", [
    (jobs.stream_arm_kpis, 1),
    (jobs.stream_orders_ingest, 1),
    (coupon_jobs.stream_redeemed_orders, 1),
    (jobs.stream_segment_moments, 1),
    (jobs.stream_watermarked_hourly_orders, 2),  # one more without orders writes the hours that are now closed
    (jobs.stream_hourly_arm_orders, 1),
    (jobs.stream_conversion_by_arm, 1),
    (jobs.stream_enrich_orders, 1),
    (jobs.stream_upsert_orders, 1),
])
def test_a_backlog_of_small_files_is_one_micro_batch(spark, scratch, query, batches):
    assert _micro_batches(spark, scratch, query) == batches
