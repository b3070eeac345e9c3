"""SQL fragments for the independent DuckDB statements that the tests compare queries against.

The statements run over views named like the input tables. DuckDB has no
incomplete beta or error function, so the tail probabilities integrate the
densities over the tail with Simpson's rule (4,000 intervals for t, 2,000 for z); this keeps the
check independent of the Spark method.
"""

from __future__ import annotations

# The order fact: orders left-joined to assignments, merchants and consumers.
FACT_CTE = """fact AS (
  SELECT o.*, a.is_target,
         m.created_at AS merchant_created_at, m.enabled, m.price_range, m.average_ticket, m.delivery_time,
         m.minimum_order_value, m.merchant_zip_code, m.merchant_city, m.merchant_state, m.merchant_country,
         c.language, c.created_at AS consumer_created_at, c.active, c.customer_name AS consumer_customer_name,
         c.customer_phone_area, c.customer_phone_number
  FROM delivery_orders o
  LEFT JOIN ab_test_ref a ON o.customer_id = a.customer_id
  LEFT JOIN merchants m ON o.merchant_id = m.id
  LEFT JOIN consumers c ON o.customer_id = c.customer_id
)"""

# Per-row segment labels: consumer flag, the row's own amount, the merchant's state.
LABELS_CTE = FACT_CTE + """, labels AS (
  SELECT order_id, customer_id, is_target, order_total_amount,
         CASE WHEN active THEN 'active' ELSE 'inactive' END AS activity,
         CASE WHEN order_total_amount >= 70 THEN 'gold' WHEN order_total_amount >= 40 THEN 'silver'
              ELSE 'bronze' END AS tier,
         merchant_state AS location
  FROM fact
)"""

# The literal many-to-many self-join of the labelled rows on customer_id.
FANOUT_CTE = LABELS_CTE + """, lit AS (
  SELECT a.customer_id, a.is_target, a.activity, b.tier, c.location, a.order_total_amount
  FROM labels a
  LEFT JOIN (SELECT customer_id, tier FROM labels) b ON a.customer_id = b.customer_id
  LEFT JOIN (SELECT customer_id, location FROM labels) c ON a.customer_id = c.customer_id
)"""

_SIMPSON_WEIGHT = "CASE WHEN i IN (0, 2000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END"


def t_two_sided_p(t: str, v: str) -> str:
    """Two-sided Student t tail at ``v`` degrees of freedom.

    With x = sqrt(v) tan(theta) the tail is proportional to the integral of
    cos(theta)^(v - 1) from atan(|t| / sqrt(v)) upwards. The tail itself is
    integrated (never 1 minus the body), so very small p-values keep their
    relative precision. The span stops where the integrand has fallen by
    e^-40 or more, and the substitution theta = pi/2 - s^4 removes the
    non-smooth end at pi/2 that small ``v`` would otherwise give.
    """
    lo = f"atan(abs({t}) / sqrt({v}))"
    rate = f"greatest(({v} - 1) * abs({t}) / sqrt({v}), 1e-9)"
    hi = f"least(pi() / 2, {lo} + least(12 / sqrt({v}), 40 / {rate}))"
    s_lo = f"pow(pi() / 2 - {hi}, 0.25)"
    s_hi = f"pow(pi() / 2 - {lo}, 0.25)"
    h = f"(({s_hi} - {s_lo}) / 4000)"
    s = f"({s_lo} + i * {h})"
    return (
        f"CASE WHEN {t} IS NOT NULL AND {v} IS NOT NULL THEN 2 * exp(lgamma(({v} + 1) / 2) - lgamma({v} / 2)) "
        f"/ sqrt(pi()) * {h} / 3 * list_sum([CASE WHEN i IN (0, 4000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END "
        f"* pow(sin(pow({s}, 4)), {v} - 1) * 4 * pow({s}, 3) FOR i IN range(4001)]) END"
    )


def normal_two_sided_p(z: str) -> str:
    """Two-sided standard normal tail, integrating the density over [|z|, |z| + span] by Simpson's rule.

    The span is 12, or 40 decay scales (1/|z|) when that is shorter.
    """
    h = f"(least(12.0, 40 / greatest(abs({z}), 1e-9)) / 2000)"
    return (
        f"CASE WHEN {z} IS NOT NULL THEN 2 / sqrt(2 * pi()) * {h} / 3 * list_sum([{_SIMPSON_WEIGHT} "
        f"* exp(-pow(abs({z}) + i * {h}, 2) / 2) FOR i IN range(2001)]) END"
    )


def arm_moments(value: str, absent_as_null: bool = False) -> str:
    """Select-list items n1, m1, v1 (target) and n2, m2, v2 (control) of ``value``."""
    items = []
    for i, label in ((1, "target"), (2, "control")):
        f = f"FILTER (WHERE is_target = '{label}')"
        n = f"count({value}) {f}"
        if absent_as_null:
            n = f"CASE WHEN count(*) {f} > 0 THEN {n} END"
        items += [f"{n} AS n{i}", f"avg({value}) {f} AS m{i}", f"var_samp({value}) {f} AS v{i}"]
    return ", ".join(items)


def welch_over(moments: str, keys: str = "") -> str:
    """Welch test columns over a relation with n1, m1, v1, n2, m2, v2 (and ``keys``)."""
    k = f"{keys}, " if keys else ""
    return f"""SELECT {k}CAST(n1 AS BIGINT) AS target_n, CAST(n2 AS BIGINT) AS control_n,
       m1 AS target_mean, m2 AS control_mean, t_stat, df, {t_two_sided_p('t_stat', 'df')} AS p_value
FROM (
  SELECT *, CASE WHEN ok THEN (m1 - m2) / sqrt(a + b) END AS t_stat,
         CASE WHEN ok THEN (a + b) * (a + b) / (a * a / (n1 - 1) + b * b / (n2 - 1)) END AS df
  FROM (
    SELECT *, CASE WHEN n1 >= 2 THEN v1 / n1 END AS a, CASE WHEN n2 >= 2 THEN v2 / n2 END AS b,
           coalesce(n1 >= 2 AND n2 >= 2 AND v1 / n1 + v2 / n2 > 0, false) AS ok
    FROM ({moments})
  )
)"""


def ztest_over(counts: str, prefix: str = "") -> str:
    """Pooled z-test columns over a relation with x1, n1, x2, n2."""
    return f"""SELECT {prefix}CASE WHEN n1 > 0 THEN x1 / n1 END AS target_rate,
       CASE WHEN n2 > 0 THEN x2 / n2 END AS control_rate, z AS z_stat, {normal_two_sided_p('z')} AS p_value
FROM (
  SELECT *, CASE WHEN n1 > 0 AND n2 > 0 AND q > 0 AND q < 1
                 THEN (x1 / n1 - x2 / n2) / sqrt(q * (1 - q) * (1 / n1 + 1 / n2)) END AS z
  FROM (SELECT *, CASE WHEN n1 + n2 > 0 THEN (x1 + x2) / (n1 + n2) END AS q
        FROM (SELECT CAST(x1 AS DOUBLE) AS x1, CAST(n1 AS DOUBLE) AS n1, CAST(x2 AS DOUBLE) AS x2,
                     CAST(n2 AS DOUBLE) AS n2, * EXCLUDE (x1, n1, x2, n2) FROM ({counts})))
)"""
