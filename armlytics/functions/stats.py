"""Test statistics and tail probabilities as Column expressions.

Spark SQL has no incomplete beta or error function, but Apache Commons Math
ships with Spark, and ``reflect`` calls its static methods on the executors.
``reflect`` is non-deterministic to the optimizer and fails on NULL input, so
every call sits behind an explicit guard and is applied in a projection after
aggregation, never inside an aggregate.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


# From here on Student's t and the normal distribution agree to a relative 1e-6,
# while df / (df + t^2) begins to lose digits.
_NORMAL_DF = 1e10


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return F.reflect(
        F.lit(_BETA), F.lit("regularizedBeta"),
        x.cast("double"), a.cast("double"), b.cast("double"),
    ).cast("double")


def student_t_two_sided_p(t, df) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` (not necessarily whole) degrees of freedom.

    Uses p = I_x(df/2, 1/2) with x = df / (df + t^2), which keeps full
    precision in the far tail where ``1 - cdf`` would round to zero.
    """
    t, df = _col(t), _col(df)
    ok = t.isNotNull() & df.isNotNull() & (df > 0) & ~F.isnan(t) & ~F.isnan(df)
    x = df / (df + t * t)
    return F.when(ok & (df > _NORMAL_DF), normal_two_sided_p(t)).when(ok, _regularized_beta(x, df / 2.0, F.lit(0.5)))


def normal_two_sided_p(z) -> Column:
    """P(|Z| >= |z|) for a standard normal Z, as erfc(|z| / sqrt(2))."""
    z = _col(z)
    ok = z.isNotNull() & ~F.isnan(z)
    arg = (F.abs(z) / F.sqrt(F.lit(2.0))).cast("double")
    return F.when(ok, F.reflect(F.lit(_ERF), F.lit("erfc"), arg).cast("double"))


def student_t_quantile(prob: float, df) -> Column:
    """Quantile ``prob`` (0.5 < prob < 1) of Student's t with ``df`` degrees of freedom.

    Bisects x = df / (df + t^2) on (0, 1], where the two-sided tail
    I_x(df/2, 1/2) increases with x, for 64 halvings (past double precision),
    then maps x back to t. It is one higher-order expression per row.
    """
    if not 0.5 < prob < 1.0:
        raise ValueError("prob must lie in (0.5, 1)")
    df = _col(df)
    tail = F.lit(2.0 * (1.0 - prob))

    def halve(acc, _i):
        mid = (acc["lo"] + acc["hi"]) / 2.0
        below = _regularized_beta(mid, acc["a"], F.lit(0.5)) < tail
        return F.when(
            below, F.struct(mid.alias("lo"), acc["hi"].alias("hi"), acc["a"].alias("a"))
        ).otherwise(F.struct(acc["lo"].alias("lo"), mid.alias("hi"), acc["a"].alias("a")))

    start = F.struct(
        F.lit(0.0).alias("lo"), F.lit(1.0).alias("hi"), (df / 2.0).cast("double").alias("a")
    )
    found = F.aggregate(F.sequence(F.lit(1), F.lit(64)), start, halve)
    x = (found["lo"] + found["hi"]) / 2.0
    normal = F.lit(NormalDist().inv_cdf(prob))
    return F.when(df > _NORMAL_DF, normal).when(df > 0, F.sqrt(df * (1.0 - x) / x))


def welch(n1, m1, v1, n2, m2, v2) -> dict[str, Column]:
    """Welch's unequal-variance t-test from per-arm count, mean and sample variance.

    Returns Columns ``t_stat``, ``df`` and ``p_value`` (two-sided). All three are
    NULL when either n is NULL or below 2, a variance is NULL, or both standard
    errors are zero, so no division by zero is ever evaluated.
    """
    n1, m1, v1, n2, m2, v2 = map(_col, (n1, m1, v1, n2, m2, v2))
    ok = (
        n1.isNotNull() & n2.isNotNull() & (n1 >= 2) & (n2 >= 2)
        & v1.isNotNull() & v2.isNotNull() & m1.isNotNull() & m2.isNotNull()
    )
    a = v1 / n1
    b = v2 / n2
    ok = ok & ((a + b) > 0)
    t = F.when(ok, (m1 - m2) / F.sqrt(a + b))
    dof = F.when(ok, (a + b) * (a + b) / (a * a / (n1 - 1) + b * b / (n2 - 1)))
    return {"t_stat": t, "df": dof, "p_value": student_t_two_sided_p(t, dof)}


def pooled_ztest(x1, n1, x2, n2) -> dict[str, Column]:
    """Two-sided pooled two-proportion z-test without continuity correction.

    Returns Columns ``target_rate`` (x1/n1), ``control_rate`` (x2/n2), ``z_stat``
    and ``p_value``. A rate is NULL for a zero denominator; z and p are NULL
    when either n is 0 or the pooled share is 0 or 1.
    """
    x1, n1, x2, n2 = map(_col, (x1, n1, x2, n2))
    r1 = F.when(n1 > 0, x1 / n1)
    r2 = F.when(n2 > 0, x2 / n2)
    total = n1 + n2
    q = F.when(total > 0, (x1 + x2) / total)
    ok = (n1 > 0) & (n2 > 0) & (q > 0) & (q < 1)
    z = F.when(ok, (r1 - r2) / F.sqrt(q * (1 - q) * (1.0 / n1 + 1.0 / n2)))
    return {"target_rate": r1, "control_rate": r2, "z_stat": z, "p_value": normal_two_sided_p(z)}


def welch_interval(n1, m1, v1, n2, m2, v2, level: float = 0.95) -> dict[str, Column]:
    """Difference of means m1 - m2 with a Welch confidence interval.

    ``diff`` is NULL when either n is 0 or NULL; ``se``, ``ci_low`` and
    ``ci_high`` are NULL when either n is below 2 or the standard error is 0.
    """
    n1, m1, v1, n2, m2, v2 = map(_col, (n1, m1, v1, n2, m2, v2))
    diff = F.when((n1 > 0) & (n2 > 0), m1 - m2)
    ok = (n1 >= 2) & (n2 >= 2) & v1.isNotNull() & v2.isNotNull()
    a = v1 / n1
    b = v2 / n2
    ok = ok & ((a + b) > 0)
    se = F.when(ok, F.sqrt(a + b))
    dof = F.when(ok, (a + b) * (a + b) / (a * a / (n1 - 1) + b * b / (n2 - 1)))
    t_star = student_t_quantile(0.5 + level / 2.0, dof)
    return {
        "diff": diff,
        "se": se,
        "ci_low": F.when(ok, diff - t_star * se),
        "ci_high": F.when(ok, diff + t_star * se),
        "df": dof,
    }
