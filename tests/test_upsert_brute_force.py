"""Keyed merges on the given tables against a row-by-row Python replay of the export order."""

import pyarrow.parquet as pq
import pytest

from armlytics.plans import jobs
from conftest import data_dir
from helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_latest_order_rows(spark, scratch, folder):
    base = data_dir(folder)
    latest = {}
    for r in pq.read_table(f"{base}/delivery_orders.parquet").to_pylist():
        latest[r["order_id"]] = r
    got = jobs.upsert_orders_latest(spark, base, f"{scratch}/t")
    expected = [tuple(r[c] for c in got.columns) for r in latest.values()]
    assert_same_rows(got.collect(), expected)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_latest_profiles(spark, scratch, folder):
    base = data_dir(folder)
    best = {}
    for r in pq.read_table(f"{base}/consumers.parquet").to_pylist():
        cur = best.get(r["customer_id"])
        if cur is None or r["created_at"] >= cur["created_at"]:
            best[r["customer_id"]] = r
    got = jobs.upsert_consumers_latest(spark, base, f"{scratch}/c")
    expected = [tuple(r[c] for c in got.columns) for r in best.values()]
    assert_same_rows(got.collect(), expected)
