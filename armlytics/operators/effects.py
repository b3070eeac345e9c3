"""The coupon's effect per customer: adjusted for earlier spend, predicted, and by delivery city."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from armlytics import CONTROL, TARGET
from armlytics.functions import sql_snippets as _sql
from armlytics.functions.stats import pooled_ztest, welch
from armlytics.operators.common import AMOUNT, ARM, apart, arm_moments, days_between, distinct_orders, in_window, is_arm, utc, with_welch
from armlytics.operators.quality import VALIDATE_ASSIGNMENTS_SQL, assignment_status, plain_name, upper_label
from armlytics.session import stored

CAMPAIGN = (utc(2019, 1, 1), utc(2019, 2, 1))
#: Below this share of their variances, what two features don't have in common is rounding error.
SINGULAR = 1e-11


def arm_of_customer(assignments: DataFrame) -> DataFrame:
    """``(customer_id, is_target)`` of the customers with exactly one valid arm."""
    return assignment_status(assignments).where(F.col("status") == "ok").select("customer_id", F.col("arm").alias(ARM))


def campaign_spend(orders: DataFrame, start: datetime = CAMPAIGN[0], end: datetime = CAMPAIGN[1]) -> DataFrame:
    """``(customer_id, orders, amounts, revenue)`` of each customer with an order in the campaign.

    Orders are counted by distinct id and amounts by distinct row. Both steps
    combine before the shuffle, so a customer with very many orders stays spread.
    """
    rows = distinct_orders(orders).where(in_window("order_created_at", start, end) & F.col("customer_id").isNotNull())
    per_order = rows.groupBy("customer_id", "order_id").agg(F.count(AMOUNT).alias("amounts"), F.sum(AMOUNT).alias("revenue"))
    return per_order.groupBy("customer_id").agg(F.count("*").alias("orders"), F.sum("amounts").alias("amounts"), F.sum("revenue").alias("revenue"))


def customer_starts(coupons: DataFrame, assignments: DataFrame) -> DataFrame:
    """``(customer_id, start, is_target)``: the earliest assignment of each customer with one valid arm.

    Stored, so that orders meet a plain table, which lets Spark split the join of a hot customer.
    """
    starts = coupons.groupBy("customer_id").agg(F.min("assigned_at").alias("start"))
    return stored(starts.join(arm_of_customer(assignments), "customer_id"), "customer-starts")


def adjusted_spend_effect(coupons: DataFrame, orders: DataFrame, assignments: DataFrame, days: int = 14) -> DataFrame:
    """Effect on spend in the ``days`` after each customer's start, adjusted for spend in as many days before.

    The start is the customer's earliest assignment. The adjustment takes off
    what earlier spend predicts: ``y - theta * (x - mean x)`` with one slope for
    both arms. It needs only means, variances and covariances, which tasks
    compute apart and merge.
    """
    starts = customer_starts(coupons, assignments)
    elapsed = days_between("start", "order_created_at")
    near = distinct_orders(orders).join(starts, "customer_id").where((elapsed >= -days) & (elapsed < days))
    spend = near.select(apart("customer_id"), F.when(elapsed < 0, F.col(AMOUNT)).alias("x"), F.when(elapsed >= 0, F.col(AMOUNT)).alias("y")) \
        .groupBy("customer_id").agg(F.sum("x").alias("x"), F.sum("y").alias("y"))
    values = starts.join(spend, "customer_id", "left").select(ARM, *(F.coalesce(c, F.lit(0.0)).alias(c) for c in "xy"))
    per_arm = [
        f(*(F.when(is_arm(label), F.col(c)) for c in columns)).alias(f"{label}_{name}")
        for label in (TARGET, CONTROL)
        for name, f, columns in (("n", F.count, "y"), ("x", F.avg, "x"), ("y", F.avg, "y"), ("xx", F.var_samp, "x"), ("yy", F.var_samp, "y"), ("xy", F.covar_samp, "xy"))
    ]
    m = values.agg(F.covar_samp("x", "y").alias("xy"), F.var_samp("x").alias("xx"), *per_arm)
    m = m.withColumn("theta", F.when(F.col("xx") > 0, F.col("xy") / F.col("xx")).otherwise(0.0))
    theta = F.col("theta")
    for label in (TARGET, CONTROL):
        x, y, xx, yy, xy = (F.col(f"{label}_{c}") for c in ("x", "y", "xx", "yy", "xy"))
        m = m.withColumns({f"{label}_mean": y - theta * x, f"{label}_var": F.greatest(F.lit(0.0), yy - 2 * theta * xy + theta * theta * xx)})
    known = (F.col("target_n") >= 2) & (F.col("control_n") >= 2)
    error = lambda v: F.sqrt(F.col(f"target_{v}") / F.col("target_n") + F.col(f"control_{v}") / F.col("control_n"))
    results = {
        "theta": theta, "raw_effect": F.col("target_y") - F.col("control_y"), "raw_se": error("yy"),
        "effect": F.col("target_mean") - F.col("control_mean"), "se": error("var"),
        "p_value": welch("target_n", "target_mean", "target_var", "control_n", "control_mean", "control_var")["p_value"],
    }
    return m.select("target_n", "control_n", *(F.when(known, value).alias(name) for name, value in results.items()))


def weekly_retention_curve(coupons: DataFrame, orders: DataFrame, assignments: DataFrame, weeks: tuple[int, int] = (-4, 3),
                           span: tuple[datetime, datetime] = (utc(2018, 12, 1), utc(2019, 2, 1))) -> DataFrame:
    """Share of customers who order, and mean spend, in each week around their own start, per arm.

    Week 0 begins at a customer's start. Customers count in the weeks that lie
    wholly within ``span``, the time that the orders cover. The last columns test
    the difference in shares. Every week has a row.
    """
    starts = customer_starts(coupons, assignments)
    week = F.unix_micros("start") + F.col("week") * F.lit(7 * 86_400_000_000)
    covered = (week >= F.unix_micros(F.lit(span[0]))) & (week + F.lit(7 * 86_400_000_000) <= F.unix_micros(F.lit(span[1])))
    calendar = F.sequence(*map(F.lit, weeks))
    customers = starts.select(ARM, "start", F.explode(calendar).alias("week")).where(covered)
    dated = distinct_orders(orders).join(starts, "customer_id").withColumn("week", F.floor(days_between("start", "order_created_at") / 7).cast("int"))
    spend = dated.where(F.col("week").between(*weeks) & covered).select(apart("customer_id"), ARM, "week", AMOUNT) \
        .groupBy("customer_id", ARM, "week").agg(F.coalesce(F.sum(AMOUNT), F.lit(0.0)).alias("spend"))
    every_week = starts.sparkSession.range(1).select(F.explode(calendar).alias("week"), F.lit(None).cast("string"), F.lit(0), F.lit(0), F.lit(0.0))
    rows = every_week.toDF("week", ARM, "n", "active", "spend").union(customers.select("week", ARM, F.lit(1), F.lit(0), F.lit(0.0))) \
        .union(spend.select("week", ARM, F.lit(0), F.lit(1), "spend"))
    totals = rows.groupBy("week").agg(*(
        F.coalesce(F.sum(F.when(is_arm(arm), F.col(c))), F.lit(0)).alias(f"{arm}_{c}") for arm in (TARGET, CONTROL) for c in ("n", "active", "spend")
    ))
    test = pooled_ztest("target_active", "target_n", "control_active", "control_n")
    mean = lambda arm: F.when(F.col(f"{arm}_n") > 0, F.col(f"{arm}_spend") / F.col(f"{arm}_n")).alias(f"{arm}_avg_spend")
    return totals.select("week", "target_n", "control_n", test["target_rate"].alias("target_active_share"), test["control_rate"].alias("control_active_share"),
                         mean(TARGET), mean(CONTROL), test["z_stat"].alias("z_stat"), test["p_value"].alias("p_value"))


def _spend_model(sums: Row, arm: str) -> tuple[float, float, float] | None:
    """Intercept and slopes of the least squares fit of ``y`` on ``a`` and ``b``; None if it is not unique."""
    aa, bb, ab, ay, by = (sums[f"{arm}_{c}"] for c in ("aa", "bb", "ab", "ay", "by"))
    if not sums[f"{arm}_n"] or aa * bb - ab * ab <= SINGULAR * aa * bb:
        return None
    det = aa * bb - ab * ab
    slope_a, slope_b = (bb * ay - ab * by) / det, (aa * by - ab * ay) / det
    return sums[f"{arm}_y"] - slope_a * sums[f"{arm}_a"] - slope_b * sums[f"{arm}_b"], slope_a, slope_b


def coupon_uplift_scores(orders: DataFrame, assignments: DataFrame, start: datetime = CAMPAIGN[0], end: datetime = CAMPAIGN[1]) -> DataFrame:
    """Expected spend of every customer with and without a coupon, from their orders before the campaign.

    Each arm has a linear model of campaign spend on the number and value of
    earlier orders. Its least squares solution follows from the arm's means and
    covariances, one row for both arms. If either model is not unique (too few
    customers, or features that determine each other), all scores are NULL.
    """
    created = F.col("order_created_at")
    before, during = created < F.lit(start), (created >= F.lit(start)) & (created < F.lit(end))
    # Decimals add up to the same total in any order, so equal histories get equal scores.
    amount = F.col(AMOUNT).cast("decimal(28,8)")
    per_order = distinct_orders(orders).where(F.col("customer_id").isNotNull() & (created < F.lit(end))).groupBy("customer_id", "order_id").agg(
        F.max(before.cast("long")).alias("a"), F.sum(F.when(before, amount)).alias("b"), F.sum(F.when(during, amount)).alias("y")
    )
    spend = per_order.groupBy("customer_id").agg(*(F.sum(c).alias(c) for c in ("a", "b", "y")))
    customers = stored(arm_of_customer(assignments).join(spend, "customer_id", "left").select(
        "customer_id", ARM, F.coalesce("a", F.lit(0)).alias("a"), *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in "by")
    ), "customer-spend")
    pick = lambda arm, c: F.when(is_arm(arm), F.col(c).cast("double"))
    sums = customers.agg(*(
        total.alias(f"{arm}_{name}") for arm in (TARGET, CONTROL)
        for name, total in (("n", F.count(pick(arm, "y"))), *((c, F.avg(pick(arm, c))) for c in "aby"),
                            *((c + d, F.covar_pop(pick(arm, c), pick(arm, d))) for c, d in ("aa", "bb", "ab", "ay", "by")))
    )).first()
    models = [_spend_model(sums, arm) for arm in (TARGET, CONTROL)]

    def predict(model: tuple[float, float, float]) -> Column:
        if None in models:
            return F.lit(None).cast("double")
        return F.lit(model[0]) + F.lit(model[1]) * F.col("a") + F.lit(model[2]) * F.col("b")

    scored = customers.select("customer_id", F.col("a").alias("pre_orders"), F.col("b").alias("pre_spend"),
                              *(predict(model).alias(f"{arm}_spend") for arm, model in zip((TARGET, CONTROL), models, strict=True)))
    return scored.withColumn("uplift", F.col("target_spend") - F.col("control_spend"))


def adjusted_p_values(tests: DataFrame, keys: list[str]) -> DataFrame:
    """``tests`` with ``q_value``, the Benjamini-Hochberg adjustment of ``p_value`` over all rows that have one.

    The p-values are dealt to tasks in ranges, each task ranks its own, and one
    row a task carries ranks and minima across, so their number may be large.
    """
    own = [F.col(k) for k in keys]
    dealt = stored(tests.where(F.col("p_value").isNotNull()).select(*own, "p_value").repartitionByRange("p_value")
                   .withColumn("part", F.spark_partition_id()), "p-values")
    sizes = dealt.groupBy("part").agg(F.count("*").alias("size"))
    earlier = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.withColumns({"earlier": earlier, "total": F.sum("size").over(Window.partitionBy())})
    rank = F.col("earlier") + F.row_number().over(Window.partitionBy("part").orderBy("p_value"))
    raw = stored(dealt.join(sizes, "part").select(*own, "part", "p_value", (F.col("p_value") * F.col("total") / rank).alias("raw")), "raw-q-values")
    later = F.min("least").over(Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1))
    least = raw.groupBy("part").agg(F.min("raw").alias("least")).select("part", later.alias("later"))
    from_here = F.min("raw").over(Window.partitionBy("part").orderBy(F.desc("p_value")))
    adjusted = raw.join(least, "part").select(*(c.alias(f"_{k}") for c, k in zip(own, keys, strict=True)), F.least(from_here, "later", F.lit(1.0)).alias("q_value"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return tests.join(adjusted, same, "left").select(*tests.columns, "q_value")


def delivery_city_effects(orders: DataFrame, assignments: DataFrame) -> DataFrame:
    """Welch test of customers' mean ticket in each delivery city, with p-values adjusted for the number of cities.

    Case, padding and the form of accents don't tell cities apart. A customer
    counts once in every city they ordered to.
    """
    city = {"state": "delivery_address_state", "city": "delivery_address_city"}
    known = orders.where(F.col(AMOUNT).isNotNull()).select("order_id", "customer_id", AMOUNT, *(plain_name(c).alias(k) for k, c in city.items())).distinct()
    arms = stored(arm_of_customer(assignments), "customer-arms")
    tickets = known.join(arms, "customer_id").select(apart("customer_id"), ARM, *city, AMOUNT) \
        .groupBy("customer_id", ARM, *city).agg(F.avg(AMOUNT).alias("ticket"))
    tests = stored(with_welch(tickets.groupBy(*city).agg(*arm_moments("ticket"))).drop("df"), "city-tests")
    return adjusted_p_values(tests, [*city]).select(
        *city, "target_n", "control_n", "target_mean", "control_mean", "t_stat", "p_value", "q_value")


def customer_behaviour(orders: DataFrame, start: datetime = CAMPAIGN[0]) -> DataFrame:
    """``(customer_id, frequency, recency, channel)`` of each customer who ordered before ``start``.

    ``frequency`` tells whether there was one order or more, ``recency`` counts
    the full weeks since the last one, and ``channel`` is the platform of most
    of the orders, or NULL; ties go by name.
    """
    before = orders.where((F.col("order_created_at") < F.lit(start)) & F.col("customer_id").isNotNull())
    once = before.groupBy("customer_id", upper_label("origin_platform").alias("channel"), "order_id").agg(F.max("order_created_at").alias("last"))
    per_channel = once.groupBy("customer_id", "channel").agg(
        F.count("*").alias("n"), F.min("order_id").alias("low"), F.max("order_id").alias("high"), F.max("last").alias("last"))
    usual = F.min(F.when(F.col("channel").isNotNull(), F.struct((-F.col("n")).alias("rank"), "channel")))
    weeks = F.floor(days_between(F.max("last"), F.lit(start)) / 7).cast("string")
    # A customer has a second order if their smallest and greatest order ids differ.
    return per_channel.groupBy("customer_id").agg(
        F.when(F.min("low") == F.max("high"), "once").otherwise("repeat").alias("frequency"), weeks.alias("recency"), usual["channel"].alias("channel"))


def behaviour_segment_effects(orders: DataFrame, assignments: DataFrame) -> DataFrame:
    """Welch test of campaign spend by earlier purchase frequency, recency and channel, alone and combined.

    A column reads 'all' where the row doesn't split by it. The p-values are
    adjusted for the number of rows.
    """
    traits = {"frequency": "none", "recency": "never", "channel": "unknown"}
    customers = arm_of_customer(assignments).join(campaign_spend(orders), "customer_id", "left").join(customer_behaviour(orders), "customer_id", "left")
    values = customers.select(ARM, F.coalesce("revenue", F.lit(0.0)).alias("spend"), *(F.coalesce(c, F.lit(none)).alias(c) for c, none in traits.items()))
    tests = with_welch(values.cube(*traits).agg(*arm_moments("spend"))).drop("df")
    return adjusted_p_values(stored(tests.withColumns({c: F.coalesce(c, F.lit("all")) for c in traits}), "behaviour-tests"), [*traits]).select(
        *traits, "target_n", "control_n", "target_mean", "control_mean", "t_stat", "p_value", "q_value")


# -- independent SQL statements of the same results (DuckDB, over views named like the inputs) --

_CUSTOMERS = f"""c AS (SELECT customer_id, arm AS is_target FROM ({VALIDATE_ASSIGNMENTS_SQL}) WHERE status = 'ok'),
o AS (SELECT DISTINCT order_id, customer_id, order_created_at, order_total_amount FROM delivery_orders)"""

ADJUSTED_SPEND_EFFECT_SQL = f"""WITH {_CUSTOMERS},
s AS (SELECT customer_id, is_target, min(assigned_at) AS s FROM c JOIN coupon_assignments USING (customer_id) GROUP BY ALL),
v AS (
  SELECT s.customer_id, is_target,
         coalesce(sum(order_total_amount) FILTER (WHERE order_created_at >= s - INTERVAL 336 HOUR AND order_created_at < s), 0) AS x,
         coalesce(sum(order_total_amount) FILTER (WHERE order_created_at >= s AND order_created_at < s + INTERVAL 336 HOUR), 0) AS y
  FROM s LEFT JOIN o USING (customer_id) GROUP BY ALL
), t AS (SELECT CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) ELSE 0 END AS theta, avg(x) AS mx FROM v),
z AS (SELECT is_target, y, y - theta * (x - mx) AS adjusted, theta FROM v, t),
w AS ({_sql.welch_over("SELECT " + _sql.arm_moments("adjusted") + " FROM z")}),
r AS (SELECT {_sql.arm_moments("y")} FROM z), a AS (SELECT {_sql.arm_moments("adjusted")} FROM z)
SELECT target_n, control_n, theta, r.m1 - r.m2 AS raw_effect, sqrt(r.v1 / r.n1 + r.v2 / r.n2) AS raw_se,
       a.m1 - a.m2 AS effect, sqrt(a.v1 / a.n1 + a.v2 / a.n2) AS se, p_value
FROM w, r, a, t"""

WEEKLY_RETENTION_CURVE_SQL = f"""WITH {_CUSTOMERS},
s AS (SELECT customer_id, is_target, min(assigned_at) AS s FROM c JOIN coupon_assignments USING (customer_id) GROUP BY ALL),
w AS (
  SELECT customer_id, is_target, CAST(week AS INTEGER) AS week, s + to_hours(168 * week) AS a, s + to_hours(168 * (week + 1)) AS b FROM s, range(-4, 4) t(week)
), v AS (
  SELECT w.customer_id, is_target, week, count(order_id) > 0 AS active, coalesce(sum(order_total_amount), 0) AS spend
  FROM w LEFT JOIN o ON o.customer_id = w.customer_id AND order_created_at >= a AND order_created_at < b
  WHERE a >= TIMESTAMPTZ '2018-12-01 00:00:00+00' AND b <= TIMESTAMPTZ '2019-02-01 00:00:00+00' GROUP BY ALL
), m AS (
  SELECT CAST(x.week AS INTEGER) AS week, count(*) FILTER (WHERE is_target = 'target') AS n1, count(*) FILTER (WHERE is_target = 'control') AS n2,
         count(*) FILTER (WHERE is_target = 'target' AND active) AS x1, count(*) FILTER (WHERE is_target = 'control' AND active) AS x2,
         avg(spend) FILTER (WHERE is_target = 'target') AS s1, avg(spend) FILTER (WHERE is_target = 'control') AS s2
  FROM range(-4, 4) x(week) LEFT JOIN v ON v.week = x.week GROUP BY x.week
)
SELECT week, m.n1 AS target_n, m.n2 AS control_n, target_rate AS target_active_share, control_rate AS control_active_share,
       s1 AS target_avg_spend, s2 AS control_avg_spend, z_stat, p_value
FROM m JOIN ({_sql.ztest_over("SELECT week, x1, n1, x2, n2 FROM m", "week, ")}) USING (week)"""

COUPON_UPLIFT_SCORES_SQL = f"""WITH {_CUSTOMERS}, v AS (
  SELECT c.customer_id, is_target, count(DISTINCT order_id) FILTER (WHERE order_created_at < TIMESTAMPTZ '2019-01-01 00:00:00+00') AS a,
         coalesce(sum(order_total_amount) FILTER (WHERE order_created_at < TIMESTAMPTZ '2019-01-01 00:00:00+00'), 0) AS b,
         coalesce(sum(order_total_amount) FILTER (WHERE order_created_at >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
                                                    AND order_created_at < TIMESTAMPTZ '2019-02-01 00:00:00+00'), 0) AS y
  FROM c LEFT JOIN o USING (customer_id) GROUP BY ALL
), e AS (
  -- The slope on one feature is that of y on what the other feature does not explain of it.
  SELECT v.*, a - regr_slope(a, b) OVER w * b AS a_rest, b - regr_slope(b, a) OVER w * a AS b_rest FROM v WINDOW w AS (PARTITION BY is_target)
), m AS (
  SELECT is_target, regr_slope(y, a_rest) AS ka, regr_slope(y, b_rest) AS kb, avg(y) AS my, avg(a) AS ma, avg(b) AS mb FROM e GROUP BY ALL
), p AS (
  SELECT customer_id, a AS pre_orders, b AS pre_spend,
         (SELECT my + ka * (a - ma) + kb * (b - mb) FROM m WHERE m.is_target = 'target') AS target_spend,
         (SELECT my + ka * (a - ma) + kb * (b - mb) FROM m WHERE m.is_target = 'control') AS control_spend
  FROM v
)
SELECT *, target_spend - control_spend AS uplift FROM p"""

DELIVERY_CITY_EFFECTS_SQL = f"""WITH {_CUSTOMERS}, d AS (
  SELECT DISTINCT order_id, customer_id, order_total_amount,
         nfc_normalize(lower(regexp_replace(delivery_address_state, '^\\s+|\\s+$', '', 'g'))) AS state,
         nfc_normalize(lower(regexp_replace(delivery_address_city, '^\\s+|\\s+$', '', 'g'))) AS city
  FROM delivery_orders WHERE order_total_amount IS NOT NULL
), k AS (SELECT customer_id, is_target, state, city, avg(order_total_amount) AS ticket FROM d JOIN c USING (customer_id) GROUP BY ALL),
w AS ({_sql.welch_over("SELECT state, city, " + _sql.arm_moments("ticket") + " FROM k GROUP BY ALL", "state, city")}),
r AS (SELECT *, count(p_value) OVER () AS m, rank() OVER (ORDER BY p_value DESC NULLS LAST) AS above FROM w)
SELECT state, city, target_n, control_n, target_mean, control_mean, t_stat, p_value,
       CASE WHEN p_value IS NOT NULL THEN least(1.0, min(p_value * m / (m - above + 1)) OVER (ORDER BY p_value DESC NULLS LAST)) END AS q_value
FROM r"""

BEHAVIOUR_SEGMENT_EFFECTS_SQL = f"""WITH {_CUSTOMERS}, b AS (
  SELECT customer_id, order_id, order_created_at, upper(regexp_replace(origin_platform, '^\\s+|\\s+$', '', 'g')) AS platform
  FROM delivery_orders WHERE order_created_at < TIMESTAMPTZ '2019-01-01 00:00:00+00'
), h AS (
  SELECT customer_id, count(DISTINCT order_id) AS n, (epoch_us(TIMESTAMPTZ '2019-01-01 00:00:00+00') - epoch_us(max(order_created_at))) // 604800000000 AS weeks
  FROM b GROUP BY ALL
), p AS (SELECT customer_id, platform, count(DISTINCT order_id) AS n FROM b WHERE platform IS NOT NULL GROUP BY ALL),
u AS (SELECT customer_id, platform FROM p QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, platform) = 1),
y AS (
  SELECT customer_id, sum(order_total_amount) AS y FROM o
  WHERE order_created_at >= TIMESTAMPTZ '2019-01-01 00:00:00+00' AND order_created_at < TIMESTAMPTZ '2019-02-01 00:00:00+00' GROUP BY ALL
), v AS (
  SELECT is_target, coalesce(y, 0) AS y, CASE WHEN n > 1 THEN 'repeat' WHEN n = 1 THEN 'once' ELSE 'none' END AS f,
         coalesce(CAST(weeks AS VARCHAR), 'never') AS r, coalesce(platform, 'unknown') AS k
  FROM c LEFT JOIN h USING (customer_id) LEFT JOIN u USING (customer_id) LEFT JOIN y USING (customer_id)
), w AS ({_sql.welch_over("SELECT coalesce(f, 'all') AS frequency, coalesce(r, 'all') AS recency, coalesce(k, 'all') AS channel, "
                          + _sql.arm_moments("y") + " FROM v GROUP BY CUBE (f, r, k)", "frequency, recency, channel")}),
q AS (SELECT *, count(p_value) OVER () AS m, rank() OVER (ORDER BY p_value DESC NULLS LAST) AS above FROM w)
SELECT frequency, recency, channel, target_n, control_n, target_mean, control_mean, t_stat, p_value,
       CASE WHEN p_value IS NOT NULL THEN least(1.0, min(p_value * m / (m - above + 1)) OVER (ORDER BY p_value DESC NULLS LAST)) END AS q_value
FROM q"""
