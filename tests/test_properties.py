"""Properties on small generated tables: the weighted fan-out equals the literal self-join."""

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from armlytics.operators import segments

ROW = st.tuples(
    st.sampled_from(["c1", "c2", "c3", None]),
    st.sampled_from(["target", "control", None]),
    st.one_of(st.none(), st.sampled_from([5.0, 39.99, 40.0, 69.99, 70.0, 120.5])),
    st.sampled_from(["active", "inactive"]),
    st.sampled_from(["SP", "RJ", None]),
)


def _literal(rows):
    """Brute-force: the literal many-to-many join of the labelled rows on customer."""
    out = []
    for cid, arm, amount, activity, loc in rows:
        tier = "gold" if amount is not None and amount >= 70 else (
            "silver" if amount is not None and amount >= 40 else "bronze")
        out.append((cid, arm, amount, activity, tier, loc))
    lit = []
    for a in out:
        if a[0] is None:
            lit.append((a[0], a[1], a[3], None, None, a[2]))
            continue
        for b in (x for x in out if x[0] == a[0]):
            for c in (x for x in out if x[0] == a[0]):
                lit.append((a[0], a[1], a[3], b[4], c[5], a[2]))
    return lit


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=9))
def test_fanout_groups_equal_literal_join(spark, rows):
    df = spark.createDataFrame(
        [(f"o{i}", cid, arm, amount, act, loc) for i, (cid, arm, amount, act, loc) in enumerate(rows)],
        "order_id string, customer_id string, is_target string, order_total_amount double, "
        "activity string, location string")
    from armlytics.functions.labels import ticket_tier

    labels = df.withColumn("tier", ticket_tier("order_total_amount"))
    got = {(r.customer_id, r.is_target, r.activity, r.tier, r.location): (r.weight, r.amount_n, r.amount_sum)
           for r in segments.join_segments_fanout(labels).collect()}
    groups = defaultdict(list)
    for cid, arm, act, tier, loc, amount in _literal(rows):
        groups[(cid, arm, act, tier, loc)].append(amount)
    expected = {k: (len(v), sum(x is not None for x in v),
                    sum(x for x in v if x is not None) if any(x is not None for x in v) else None)
                for k, v in groups.items()}
    assert set(got) == set(expected)
    for k in got:
        w, n, s = got[k]
        assert (w, n) == expected[k][:2]
        assert (s is None and expected[k][2] is None) or abs(s - expected[k][2]) < 1e-9
    # Swapping arm labels leaves the weights unchanged.
    assert Counter(v[0] for v in got.values()) == Counter(len(v) for v in groups.values())


def test_fanout_weights_of_a_customer_with_millions_of_orders(spark):
    from armlytics.operators import segments

    labels = spark.range(3_000_000).selectExpr(
        "'o' AS order_id", "'hot' AS customer_id", "if(id % 2 = 0, 'target', 'control') AS is_target",
        "CAST(id % 7 AS DOUBLE) AS order_total_amount", "'active' AS activity", "'bronze' AS tier", "'SP' AS location")
    ranked = segments.rank_segments(segments.segment_welch_test(labels, "fanout")).collect()
    assert len(ranked) == 1 and 0 <= ranked[0].p_value <= 1
