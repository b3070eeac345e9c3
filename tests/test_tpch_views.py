"""The operators on a second data set: TPC-H tables mapped onto the four inputs.

The mapping (arms from the customer key, activity from the account balance,
merchant state from the supplier's nation, amounts rescaled to cents below
100) gives no treatment effect, unmatched keys in every join, and 100%
all-time conversion. The expected figures were computed independently with
DuckDB over the same mapping.
"""

import pytest
from pyspark.sql import functions as F

from armlytics import schemas
from armlytics.operators import enrich, finance, inference, metrics, segments
from armlytics.operators.common import utc
from conftest import data_dir

EXPECTED = {
    "sf0.001": dict(orders=1500, dims=(147, 10, 142), nulls=(94, 27, 35), tiers=(600, 453, 447),
                    n=(86, 56), means=(49.126904, 50.386723), t=-0.731569, df=122.000665, p=0.465835,
                    x1999=(70, 44), z1999=0.413341, p1999=0.679357, coupons=842, control_mean=50.496312,
                    profit=8503.58, viable=True, literal_rows=195264, kpi_rows=180,
                    fanout=(66, 63, 27), order=(64, 44, 4)),
    "sf0.01": dict(orders=15000, dims=(1470, 100, 1425), nulls=(744, 257, 272), tiers=(5946, 4516, 4538),
                   n=(825, 600), means=(49.840515, 50.600888), t=-1.477934, df=1282.611531, p=0.139671,
                   x1999=(655, 466), z1999=0.785835, p1999=0.431964, coupons=8304, control_mean=50.444157,
                   profit=83777.66, viable=True, literal_rows=1977996, kpi_rows=462,
                   fanout=(156, 156, 51), order=(156, 154, 8)),
}


def _full(df, schema):
    cols = set(df.columns)
    return df.select(*(F.col(f.name).cast(f.dataType) if f.name in cols else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in schema.fields))


def mapped_inputs(spark, base):
    t = {n: spark.read.parquet(f"{base}/{n}.parquet") for n in
         ("customer", "orders", "lineitem", "supplier", "nation", "region")}
    c, o, li, s, n, r = (t[k] for k in ("customer", "orders", "lineitem", "supplier", "nation", "region"))
    assignments = c.where(F.col("c_custkey") % 20 != 0).select(
        F.col("c_custkey").cast("string").alias("customer_id"),
        F.when(F.col("c_custkey") % 20 <= 11, "target").otherwise("control").alias("is_target"))
    consumers = _full(c.where(F.col("c_custkey") % 50 != 7).select(
        F.col("c_custkey").cast("string").alias("customer_id"), F.col("c_name").alias("customer_name"),
        (F.col("c_acctbal") > 2500).alias("active")), schemas.CONSUMERS)
    merchants = _full(s.join(n, F.col("s_nationkey") == F.col("n_nationkey")).select(
        F.col("s_suppkey").cast("string").alias("id"), F.col("n_name").alias("merchant_state")), schemas.MERCHANTS)
    supp = li.groupBy("l_orderkey").agg(F.min("l_suppkey").alias("suppkey"))
    orders = (o.join(c, F.col("o_custkey") == F.col("c_custkey"))
              .join(n, F.col("c_nationkey") == F.col("n_nationkey"))
              .join(r, F.col("n_regionkey") == F.col("r_regionkey"))
              .join(supp, F.col("o_orderkey") == F.col("l_orderkey"), "left")
              .select(F.col("o_orderkey").cast("string").alias("order_id"),
                      F.col("o_custkey").cast("string").alias("customer_id"),
                      F.col("c_name").alias("customer_name"),
                      F.col("suppkey").cast("string").alias("merchant_id"),
                      F.col("o_orderdate").cast("timestamp").alias("order_created_at"),
                      (F.floor(F.col("o_totalprice") / 50).cast("double") / 100).alias("order_total_amount"),
                      F.col("r_name").alias("delivery_address_state"),
                      F.col("n_name").alias("delivery_address_city")))
    return _full(orders, schemas.ORDERS), consumers, merchants, _full(assignments, schemas.ASSIGNMENTS)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def mapped(request, spark):
    orders, consumers, merchants, assignments = mapped_inputs(spark, data_dir(request.param))
    fact = enrich.enrich_orders(orders, assignments, merchants, consumers).cache()
    return dict(sf=request.param, orders=orders, consumers=consumers, merchants=merchants,
                assignments=assignments, fact=fact, labels=segments.segment_labels(fact))


def test_fact_and_tiers(mapped):
    e = EXPECTED[mapped["sf"]]
    f = mapped["fact"]
    assert f.count() == e["orders"]
    assert (mapped["consumers"].count(), mapped["merchants"].count(), mapped["assignments"].count()) == e["dims"]
    r = f.agg(F.count_if(F.col("is_target").isNull()), F.count_if(F.col("merchant_state").isNull()),
              F.count_if(F.col("active").isNull())).collect()[0]
    assert tuple(r) == e["nulls"]
    tiers = {x.tier: x["count"] for x in mapped["labels"].groupBy("tier").count().collect()}
    assert (tiers["bronze"], tiers["silver"], tiers["gold"]) == e["tiers"]


def test_ticket_test(mapped):
    e = EXPECTED[mapped["sf"]]
    r = inference.ticket_welch_test(metrics.customer_metrics(mapped["fact"])).collect()[0]
    assert (r.target_n, r.control_n) == e["n"]
    assert (r.target_mean, r.control_mean) == pytest.approx(e["means"], abs=1e-6)
    assert r.t_stat == pytest.approx(e["t"], abs=1e-6)
    assert r.df == pytest.approx(e["df"], abs=1e-6)
    assert r.p_value == pytest.approx(e["p"], abs=1e-6)


def test_conversion(mapped):
    e = EXPECTED[mapped["sf"]]
    allt = metrics.conversion_ztest(mapped["orders"], mapped["assignments"]).collect()[0]
    assert allt.z_stat is None and allt.p_value is None          # everyone ordered at some time
    w = metrics.conversion_ztest_window(mapped["orders"], mapped["assignments"],
                                        utc(1999, 1, 1), utc(2000, 1, 1)).collect()[0]
    assert (w.target_converted, w.control_converted) == e["x1999"]
    assert w.z_stat == pytest.approx(e["z1999"], abs=1e-6)
    assert w.p_value == pytest.approx(e["p1999"], abs=1e-6)


def test_viability(mapped):
    e = EXPECTED[mapped["sf"]]
    v = finance.campaign_viability(mapped["fact"]).collect()[0]
    assert v.coupons == e["coupons"]
    assert v.control_avg_ticket == pytest.approx(e["control_mean"], abs=1e-6)
    assert v.profit == pytest.approx(e["profit"], abs=0.005)
    assert v.viable is e["viable"]


def test_segments(mapped):
    e = EXPECTED[mapped["sf"]]
    labels = mapped["labels"]
    assert segments.join_segments_fanout(labels).agg(F.sum("weight")).collect()[0][0] == e["literal_rows"]
    assert segments.segment_kpis(labels, "fanout").count() == e["kpi_rows"]
    for grain, key in (("fanout", "fanout"), ("order", "order")):
        t = segments.segment_welch_test(labels, grain)
        r = t.agg(F.count("*"), F.count("p_value"), F.count_if(F.col("p_value") < 0.05)).collect()[0]
        assert tuple(r) == e[key], grain
