"""Name comparison against Python's own white-space trimming, NFC normalisation and case folding."""

import unicodedata
from collections import Counter

import pytest

from armlytics.operators import enrich
from armlytics.plans import jobs
from conftest import data_dir
from helpers import duckdb_views


def key(name):
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", name.strip()).casefold())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_name_mismatch_matches_python(spark, folder):
    base = data_dir(folder)
    con = duckdb_views(base)
    rows = con.execute(f"SELECT customer_id, customer_name, consumer_customer_name FROM ({enrich.ENRICH_ORDERS_SQL}) "
                       "WHERE customer_name IS NOT NULL AND consumer_customer_name IS NOT NULL").fetchall()
    expected = Counter((c, a, b) for c, a, b in rows if key(a) != key(b))
    got = {(r.customer_id, r.customer_name, r.consumer_customer_name): r.n_rows
           for r in jobs.customer_name_mismatch(spark, base).collect()}
    assert got == dict(expected)
