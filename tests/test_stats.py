"""Tail probabilities, quantiles and test guards against closed forms."""

import math

import pytest
from pyspark.sql import functions as F

from armlytics.functions.stats import (
    normal_two_sided_p, pooled_ztest, student_t_quantile, student_t_two_sided_p, welch, welch_interval,
)


def _eval(spark, cols, row, schema):
    df = spark.createDataFrame([row], schema)
    return df.select(*(c.alias(str(i)) for i, c in enumerate(cols))).collect()[0]


@pytest.mark.parametrize("t", [0.0, 0.3, 1.0, 2.5, 12.0, 300.0])
def test_t_tail_closed_forms(spark, t):
    r = _eval(spark, [student_t_two_sided_p("t", F.lit(1.0)), student_t_two_sided_p("t", F.lit(2.0))],
              (t,), "t double")
    assert r[0] == pytest.approx(1 - 2 / math.pi * math.atan(abs(t)), rel=1e-12, abs=1e-15)
    assert r[1] == pytest.approx(1 - abs(t) / math.sqrt(2 + t * t), rel=1e-10, abs=1e-15)


def test_t_tail_far_tail_keeps_precision(spark):
    # For df = 1 the tail is 2/pi * atan(1/|t|), about 2 / (pi t) for large t.
    r = _eval(spark, [student_t_two_sided_p("t", F.lit(1.0))], (1e12,), "t double")
    assert r[0] == pytest.approx(2 / math.pi * math.atan(1e-12), rel=1e-9)


@pytest.mark.parametrize("z", [0.0, 0.5, 1.959963984540054, 5.0, 20.0])
def test_normal_tail(spark, z):
    r = _eval(spark, [normal_two_sided_p("z")], (z,), "z double")
    assert r[0] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-12, abs=1e-300)


def test_t_quantile_closed_forms(spark):
    r = _eval(spark, [student_t_quantile(0.975, F.lit(1.0)), student_t_quantile(0.975, F.lit(2.0)),
                      student_t_quantile(0.975, F.lit(1e9))], (1,), "x int")
    assert r[0] == pytest.approx(math.tan(math.pi * 0.475), rel=1e-12)
    p = 0.975
    assert r[1] == pytest.approx((2 * p - 1) / math.sqrt(2 * p * (1 - p)), rel=1e-12)
    assert r[2] == pytest.approx(1.959963984540054, rel=1e-7)


def _welch(spark, n1, m1, v1, n2, m2, v2):
    w = welch("n1", "m1", "v1", "n2", "m2", "v2")
    return _eval(spark, [w["t_stat"], w["df"], w["p_value"]], (n1, m1, v1, n2, m2, v2),
                 "n1 long, m1 double, v1 double, n2 long, m2 double, v2 double")


def test_welch_guards(spark):
    assert tuple(_welch(spark, 5, 1.0, 0.0, 5, 2.0, 0.0)) == (None, None, None)      # both variances zero
    assert tuple(_welch(spark, 1, 1.0, None, 5, 2.0, 1.0)) == (None, None, None)     # one value in an arm
    assert tuple(_welch(spark, None, None, None, 5, 2.0, 1.0)) == (None, None, None)  # empty arm
    t, df, p = _welch(spark, 4, 3.0, 0.0, 4, 1.0, 2.0)                               # one zero variance
    assert t == pytest.approx(2 / math.sqrt(0.5)) and df == pytest.approx(3.0) and 0 < p < 1


def test_welch_swap_negates_t(spark):
    a = _welch(spark, 7, 3.0, 2.0, 11, 2.5, 4.0)
    b = _welch(spark, 11, 2.5, 4.0, 7, 3.0, 2.0)
    assert a[0] == pytest.approx(-b[0]) and a[1] == pytest.approx(b[1]) and a[2] == pytest.approx(b[2])


def test_ztest_guards(spark):
    z = pooled_ztest("x1", "n1", "x2", "n2")
    cols = [z["target_rate"], z["control_rate"], z["z_stat"], z["p_value"]]
    schema = "x1 long, n1 long, x2 long, n2 long"
    assert tuple(_eval(spark, cols, (4, 4, 5, 5), schema)) == (1.0, 1.0, None, None)      # pooled share 1
    assert tuple(_eval(spark, cols, (0, 0, 1, 5), schema))[0] is None                     # empty arm
    r = _eval(spark, cols, (3, 4, 3, 5), schema)
    assert r[2] == pytest.approx(0.474342, abs=1e-6) and r[3] == pytest.approx(0.635256, abs=1e-6)


def test_interval_matches_t_star(spark):
    ci = welch_interval("n1", "m1", "v1", "n2", "m2", "v2")
    r = _eval(spark, [ci["diff"], ci["se"], ci["ci_low"], ci["ci_high"], ci["df"]], (3, 2.0, 1.0, 3, 1.0, 1.0),
              "n1 long, m1 double, v1 double, n2 long, m2 double, v2 double")
    diff, se, lo, hi, df = r
    assert diff == 1.0 and df == pytest.approx(4.0)
    assert hi - diff == pytest.approx(2.7764451051977987 * se, rel=1e-10)  # t*(0.975, 4)
    assert diff - lo == pytest.approx(hi - diff)


def test_student_t_meets_the_normal_distribution_at_large_df(spark):
    from armlytics.functions.stats import student_t_quantile, student_t_two_sided_p

    rows = spark.sql("SELECT explode(array(1e9, 1e10, 1e12, 1e16)) AS df").select(
        student_t_two_sided_p(F.lit(1.959963984540054), "df").alias("p"), student_t_quantile(0.975, "df").alias("q")).collect()
    assert all(abs(r.p - 0.05) < 1e-6 and abs(r.q - 1.959964) < 1e-4 for r in rows)
