"""Comparison helpers shared by the tests."""

import contextlib
import datetime as dt
import decimal
import io
import math
import random


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):+.6e}" if math.isfinite(v) else str(v)))
        else:
            out.append((1, repr(v)))
    return out


def assert_same_rows(actual, expected, rel=1e-7, abs_=1e-8):
    """Rows equal as multisets; floats compared with a tolerance."""
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (ra, re_)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (ra, re_)
            else:
                assert x == y, (ra, re_)


def duckdb_views(base_dir):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("delivery_orders", "consumers", "merchants", "ab_test_ref", "coupon_assignments", "coupon_redemptions"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def frame(spark, schema, rows):
    """A DataFrame of ``schema`` from dicts; columns not given are NULL."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


@contextlib.contextmanager
def small_skew_limits(spark):
    """Let adaptive execution treat the partitions of small test tables as those of large ones."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def plan_text(df, mode=None):
    """What ``explain`` prints; after an action, the plan as it ran."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def edited_versions() -> list[tuple[int, str]]:
    """``(doc_id, text)`` of 12 made-up texts in 25 versions each, every one with 5 of 300 words changed from the one before."""
    draw, rows = random.Random(4), []
    for _ in range(12):
        words = [f"w{draw.randrange(10**6)}" for _ in range(300)]
        for _ in range(25):
            rows.append((len(rows), " ".join(words)))
            for at in draw.sample(range(300), 5):
                words[at] = f"w{draw.randrange(10**6)}"
    return rows
