"""Customer segments and per-segment effects.

Segments combine activity, ticket tier and location. Results come at two
grains:

* **order grain** (default): each fact row counts once;
* **fan-out grain**: three order-level frames (activity with amount, tier,
  location) joined on ``customer_id`` alone, so a customer with k rows
  contributes k^3 rows; kept for comparison with figures computed that way.
  That join is never materialised here. Each customer's rows are reduced to
  sufficient statistics per label, and the fan-out is applied as integer
  weights: a (customer, arm, activity) group meets each tier b times and each
  location c times, so its counts and sums scale by b x c. The work is linear
  in the fact and every shuffle carries per-customer aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armlytics import CONTROL, TARGET
from armlytics.functions import sql_snippets as _sql
from armlytics.functions.labels import TIER_CUTS, activity_from_flag, ticket_tier
from armlytics.functions.stats import pooled_ztest, welch_interval
from armlytics.operators.common import (
    AMOUNT, ARM, WELCH_COLUMNS, arm_moments, is_arm, with_welch,
)
from armlytics.session import stored

# Fan-out weights grow with the cube of a customer's orders, past what BIGINT holds.
WEIGHT = "decimal(18,0)"
SEGMENT_KEYS = ["activity", "tier", "location"]


def segment_labels(fact: DataFrame, cuts=TIER_CUTS, location: str = "merchant_state") -> DataFrame:
    """Label each fact row with activity (consumer flag), tier (its own amount) and location.

    Location defaults to the merchant's state; pass ``delivery_address_state``
    to segment by where the order was delivered.
    """
    return fact.select(
        *(c for c in fact.columns if c == "order_id"), "customer_id", ARM, AMOUNT,
        activity_from_flag("active").alias("activity"),
        ticket_tier(AMOUNT, cuts).alias("tier"),
        F.col(location).alias("location"),
    )


def customer_groups(labels: DataFrame) -> DataFrame:
    """Per (customer, arm, activity, own tier, own location): rows, amount count, sum, mean and M2."""
    return labels.groupBy("customer_id", ARM, "activity", "tier", "location").agg(
        F.count("*").alias("_r"),
        F.count(AMOUNT).alias("_n"),
        F.sum(AMOUNT).alias("_s"),
        F.avg(AMOUNT).alias("_mean"),
        (F.var_pop(AMOUNT) * F.count(AMOUNT)).alias("_m2"),
    )


def _fine_groups(labels: DataFrame) -> DataFrame:
    """The customer groups, stored in the shared folder: the only pass over the fact.

    Every other step of the fan-out reads this table. Its size is bounded by
    each customer's label combinations, not by their orders.
    """
    return stored(customer_groups(labels), "customer-groups")


def _fanout_multipliers(fine: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How many of each customer's rows carry each tier (b) and each location (c).

    A NULL customer matches nothing in the self-join, so its groups find no
    multiplier and keep weight 1 with NULL tier and location.
    """
    b = fine.groupBy("customer_id", F.col("tier").alias("_tier")).agg(F.sum("_r").cast(WEIGHT).alias("_b"))
    c = fine.groupBy("customer_id", F.col("location").alias("_location")).agg(F.sum("_r").cast(WEIGHT).alias("_c"))
    return b, c


def fanout_groups(labels: DataFrame) -> DataFrame:
    """Weighted groups equal to the literal many-to-many self-join on customer.

    One row per distinct (customer_id, is_target, activity, tier, location)
    among the literal rows, with weight (literal row count), amount_n and
    amount_sum. Tier and location are those of the joined rows, not the
    group's own.
    """
    fine = _fine_groups(labels)
    a = fine.groupBy("customer_id", ARM, "activity").agg(
        F.sum("_r").alias("_r"), F.sum("_n").alias("_n"), F.sum("_s").alias("_s"))
    b, c = _fanout_multipliers(fine)
    joined = a.join(b, "customer_id", "left").join(c, "customer_id", "left")
    mult = F.coalesce(F.col("_b"), F.lit(1)) * F.coalesce(F.col("_c"), F.lit(1))
    return joined.select(
        "customer_id", ARM, "activity", F.col("_tier").alias("tier"), F.col("_location").alias("location"),
        (F.col("_r") * mult).cast("long").alias("weight"),
        (F.col("_n") * mult).cast("long").alias("amount_n"),
        (F.col("_s") * mult).alias("amount_sum"),
    )


def _fanout_moment_rows(labels: DataFrame) -> DataFrame:
    """Fine groups spread over the tiers and locations they meet in the self-join, weighted.

    Columns: segment keys, arm, amount_n, amount_sum, amount_mean and
    amount_m2 (group M2 times the fan-out), ready for an exact variance merge.
    """
    fine = _fine_groups(labels)
    b, c = _fanout_multipliers(fine)
    joined = fine.drop("tier", "location").join(b, "customer_id", "left").join(c, "customer_id", "left")
    mult = F.coalesce(F.col("_b"), F.lit(1)) * F.coalesce(F.col("_c"), F.lit(1))
    return joined.select(
        "activity", F.col("_tier").alias("tier"), F.col("_location").alias("location"), ARM,
        (F.col("_n") * mult).alias("amount_n"),
        (F.col("_s") * mult).alias("amount_sum"),
        F.col("_mean").alias("amount_mean"),
        (F.col("_m2") * mult).alias("amount_m2"),
    )


def join_segments_fanout(labels: DataFrame) -> DataFrame:
    """The fan-out self-join as weighted groups: weight, amount_n and amount_sum per group."""
    return fanout_groups(labels).select(
        "customer_id", ARM, "activity", "tier", "location", "weight", "amount_n", "amount_sum"
    )


def _kpis_from(df: DataFrame, customers, sales, n_amounts) -> DataFrame:
    return df.groupBy(*SEGMENT_KEYS, ARM).agg(
        customers.alias("total_customers"),
        F.sum(sales).alias("total_sales"),
        F.sum(n_amounts).alias("_n"),
    ).select(
        *SEGMENT_KEYS, ARM, "total_customers", "total_sales",
        F.when(F.col("_n") > 0, F.col("total_sales") / F.col("_n")).alias("avg_ticket"),
        F.col("_n").cast("long").alias("converted_customers"),
        F.when(F.col("total_customers") > 0,
               100.0 * F.col("_n") / F.col("total_customers")).alias("conversion_rate"),
    )


def segment_kpis(labels: DataFrame, grain: str = "order") -> DataFrame:
    """Customers, sales, mean ticket and row-based conversion figures per segment and arm.

    converted_customers counts rows with an amount, so conversion_rate
    (100 x converted / customers) can exceed 100; it is a rows-per-customer
    figure, not a customer share.
    """
    if grain == "order":
        return _kpis_from(
            labels, F.count_distinct("customer_id"), F.col(AMOUNT),
            F.when(F.col(AMOUNT).isNotNull(), F.lit(1)).otherwise(F.lit(0)),
        )
    if grain == "fanout":
        # Groups are distinct per customer within a cell, so counting the
        # non-NULL ids counts distinct customers without a distinct aggregate.
        return _kpis_from(fanout_groups(labels), F.count("customer_id"), F.col("amount_sum"), F.col("amount_n"))
    raise ValueError(f"unknown grain {grain!r}")


def segment_arm_moments(labels: DataFrame) -> DataFrame:
    """Count, mean and sample variance of order amount per segment and arm, each fact row once."""
    return labels.groupBy(*SEGMENT_KEYS, ARM).agg(
        F.count(AMOUNT).alias("n"), F.avg(AMOUNT).alias("mean"), F.var_samp(AMOUNT).alias("var"),
    )


def _fanout_cell_moments(labels: DataFrame) -> DataFrame:
    """Per (segment, arm) count, mean and sample variance over the fan-out rows.

    Two passes over the weighted per-customer groups (built from the
    stored fine groups, so the fact is read once): cell means first, then
    within-group and between-group squared deviations, which is exact where a
    sum-of-squares shortcut would cancel. The cell table holds one row per
    label combination; adaptive execution sees its real size at run time and
    broadcasts it.
    """
    groups = _fanout_moment_rows(labels)
    keys = SEGMENT_KEYS + [ARM]
    means = groups.groupBy(*keys).agg(
        F.sum("amount_n").alias("n"), F.sum("amount_sum").alias("_s"),
    ).withColumn("mean", F.when(F.col("n") > 0, F.col("_s") / F.col("n"))).drop("_s")
    means = means.withColumnsRenamed({k: f"_cell_{k}" for k in keys})
    cond = [F.col(k).eqNullSafe(F.col(f"_cell_{k}")) for k in keys]
    dev = groups.join(means, cond, "inner").select(
        *keys, "n", "mean",
        (F.col("amount_m2") + F.col("amount_n")
         * (F.col("amount_mean") - F.col("mean")) * (F.col("amount_mean") - F.col("mean"))).alias("_m2"),
    )
    return dev.groupBy(*keys).agg(
        F.first("n").alias("n"), F.first("mean").alias("mean"), F.sum("_m2").alias("_m2"),
    ).select(*keys, "n", "mean", F.when(F.col("n") > 1, F.col("_m2") / (F.col("n") - 1)).alias("var"))


def _spread_arms(cells: DataFrame) -> DataFrame:
    """One row per segment with target_* and control_* moments; a missing arm gives NULLs."""
    cols = []
    for label in (TARGET, CONTROL):
        hit = is_arm(label)
        cols += [
            F.max(F.when(hit, F.col("n"))).alias(f"{label}_n"),
            F.max(F.when(hit, F.col("mean"))).alias(f"{label}_mean"),
            F.max(F.when(hit, F.col("var"))).alias(f"{label}_var"),
        ]
    return cells.groupBy(*SEGMENT_KEYS).agg(*cols)


def segment_moments_by_arm(labels: DataFrame, grain: str = "order") -> DataFrame:
    """Per segment: target_n/mean/var and control_n/mean/var (n NULL when the arm is absent)."""
    if grain == "order":
        return labels.groupBy(*SEGMENT_KEYS).agg(*arm_moments(AMOUNT, absent_as_null=True))
    if grain == "fanout":
        return _spread_arms(_fanout_cell_moments(labels))
    raise ValueError(f"unknown grain {grain!r}")


def segment_welch_test(labels: DataFrame, grain: str = "order") -> DataFrame:
    """Welch test of order amount, target against control, within each segment."""
    tests = with_welch(segment_moments_by_arm(labels, grain))
    return tests.withColumns({n: F.col(n).cast("long") for n in ("target_n", "control_n")}).select(*SEGMENT_KEYS, *WELCH_COLUMNS)


def rank_segments(tests: DataFrame) -> DataFrame:
    """Testable segments ranked by ascending unadjusted p-value, ties broken on the labels.

    The ranking window holds one row per segment, a set bounded by the label
    values, never by the data volume.
    """
    order = [F.col("p_value").asc(), *(F.col(k).asc_nulls_first() for k in SEGMENT_KEYS)]
    return tests.where(F.col("p_value").isNotNull()).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *SEGMENT_KEYS, "t_stat", "p_value",
    )


def top_segments(ranked: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most significant segments of a ranking."""
    return ranked.where(F.col("rank") <= k)


def segment_pvalues_adjusted(tests: DataFrame) -> DataFrame:
    """Benjamini-Hochberg q-values for the testable segments.

    q_(i) = min over j >= i of p_(j) m / j, capped at 1; ties get equal q.
    """
    testable = tests.where(F.col("p_value").isNotNull()).select(*SEGMENT_KEYS, "p_value")
    by_p = Window.orderBy("p_value", *SEGMENT_KEYS)
    ranked = testable.withColumns({
        "_i": F.row_number().over(by_p),
        "_m": F.count("*").over(Window.partitionBy()),
    })
    raw = F.col("p_value") * F.col("_m") / F.col("_i")
    tail = Window.orderBy(F.col("_i").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.select(
        *SEGMENT_KEYS, "p_value", F.greatest("p_value", F.least(F.min(raw).over(tail), F.lit(1.0))).alias("q_value"),
    )


def segment_effect_intervals(labels: DataFrame, level: float = 0.95) -> DataFrame:
    """Target-minus-control mean difference with a Welch confidence interval, per segment."""
    m = labels.groupBy(*SEGMENT_KEYS).agg(*arm_moments(AMOUNT))
    ci = welch_interval("target_n", "target_mean", "target_var",
                        "control_n", "control_mean", "control_var", level)
    return m.select(*SEGMENT_KEYS, *(ci[k].alias(k) for k in ("diff", "se", "ci_low", "ci_high")))


def single_dimension_welch_tests(labels: DataFrame) -> DataFrame:
    """Welch test of order amount for each value of each segment dimension taken alone.

    One pass: each row is exploded into its three (dimension, value) pairs
    inside the scan stage, then one aggregate groups them all.
    """
    pairs = labels.select(
        ARM, AMOUNT,
        F.inline(F.array(*(
            F.struct(F.lit(k).alias("dimension"), F.col(k).alias("value")) for k in SEGMENT_KEYS
        ))),
    )
    return two_arm(pairs, ["dimension", "value"])


def two_arm(df: DataFrame, keys: list[str], value: str = AMOUNT) -> DataFrame:
    """Per-group Welch test with n 0 (not NULL) for an arm without values."""
    return with_welch(df.groupBy(*keys).agg(*arm_moments(value))).select(*keys, *WELCH_COLUMNS)


def delivery_state_welch_test(fact: DataFrame) -> DataFrame:
    """Welch test of order amount per delivery state, as stored."""
    return two_arm(fact, ["delivery_address_state"])


def export_arm_samples(labels: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Per-arm samples of segment labels and amounts at fan-out grain, with weights.

    One row per distinct (is_target, activity, tier, location, amount), weight
    being the number of fan-out rows carrying it. When ``out_dir`` is given,
    each arm's rows are written to ``{out_dir}/{arm}``.

    Literal rows of a group repeat each of its amounts b x c times. The fact is
    read once, to count the rows of each customer, label and amount; the
    weights come from the per-customer tier and location counts joined to the
    amounts (per customer, so no join multiplies rows beyond the labels).
    """
    counted = stored(labels.groupBy("customer_id", ARM, "activity", "tier", "location", AMOUNT).agg(F.count("*").alias("_r")), "customer-amounts")
    known = counted.where(F.col("customer_id").isNotNull())
    tiers = known.groupBy("customer_id", "tier").agg(F.sum("_r").cast(WEIGHT).alias("_b"))
    locs = known.groupBy("customer_id", "location").agg(F.sum("_r").cast(WEIGHT).alias("_c"))
    amounts = counted.where(F.col(ARM).isin(TARGET, CONTROL)).groupBy("customer_id", ARM, "activity", AMOUNT).agg(F.sum("_r").alias("_r"))
    rows = amounts.join(tiers, "customer_id", "left").join(locs, "customer_id", "left")
    out = rows.groupBy(ARM, "activity", "tier", "location", AMOUNT).agg(
        F.sum(F.col("_r") * F.coalesce(F.col("_b"), F.lit(1)) * F.coalesce(F.col("_c"), F.lit(1)))
        .cast("long").alias("weight")
    )
    if out_dir is not None:
        out.write.mode("errorifexists").partitionBy(ARM).parquet(out_dir)
        out = out.sparkSession.read.parquet(out_dir).select(ARM, "activity", "tier", "location", AMOUNT, "weight")
    return out


def segment_conversion_order_grain(labels: DataFrame, assignments: DataFrame, consumers: DataFrame) -> DataFrame:
    """Conversion z-test per segment, counting customers: those who ordered among all of the arm and activity.

    Tier and location exist only for orders, so the denominator is the arm's
    customers with the segment's activity, ordering or not. A customer whose
    profiles disagree counts in both activities. Segments without a converted
    customer have no row.
    """
    counts = lambda name: [F.count_if(is_arm(arm)).alias(f"{arm}_{name}") for arm in (TARGET, CONTROL)]
    profiles = consumers.select("customer_id", activity_from_flag("active").alias("activity")).distinct()
    members = assignments.where(F.col(ARM).isin(TARGET, CONTROL)).select("customer_id", ARM).distinct().join(profiles, "customer_id", "left")
    sizes = members.groupBy(F.coalesce("activity", F.lit("inactive")).alias("activity")).agg(*counts("customers"))
    buyers = labels.where(F.col(AMOUNT).isNotNull() & F.col("customer_id").isNotNull() & F.col(ARM).isin(TARGET, CONTROL))
    converted = buyers.select(*SEGMENT_KEYS, ARM, "customer_id").distinct().groupBy(*SEGMENT_KEYS).agg(*counts("converted"))
    test = pooled_ztest("target_converted", "target_customers", "control_converted", "control_customers")
    per_arm = [c for arm in (TARGET, CONTROL) for c in (f"{arm}_customers", f"{arm}_converted", (100 * test[f"{arm}_rate"]).alias(f"{arm}_rate"))]
    return converted.join(sizes, "activity").select(*SEGMENT_KEYS, *per_arm, test["z_stat"].alias("z_stat"), test["p_value"].alias("p_value"))


# -- independent SQL statements of the same results (DuckDB, over views named like the inputs) --
# The fan-out statements run the literal many-to-many self-join.

SEGMENT_LABELS_SQL = f"WITH {_sql.LABELS_CTE} SELECT * FROM labels"

JOIN_SEGMENTS_FANOUT_SQL = f"""WITH {_sql.FANOUT_CTE}
SELECT customer_id, is_target, activity, tier, location, count(*) AS weight,
       count(order_total_amount) AS amount_n, sum(order_total_amount) AS amount_sum
FROM lit GROUP BY ALL"""

_KPIS = """SELECT activity, tier, location, is_target, count(DISTINCT customer_id) AS total_customers,
       sum(order_total_amount) AS total_sales, avg(order_total_amount) AS avg_ticket,
       count(order_total_amount) AS converted_customers,
       CASE WHEN count(DISTINCT customer_id) > 0
            THEN 100.0 * count(order_total_amount) / count(DISTINCT customer_id) END AS conversion_rate
FROM {src} GROUP BY activity, tier, location, is_target"""

SEGMENT_KPIS_SQL = f"WITH {_sql.FANOUT_CTE} " + _KPIS.format(src="lit")

SEGMENT_KPIS_ORDER_GRAIN_SQL = f"WITH {_sql.LABELS_CTE} " + _KPIS.format(src="labels")

SEGMENT_KPIS_TARGET_SQL = f"SELECT * FROM ({SEGMENT_KPIS_SQL}) WHERE is_target = 'target'"

SEGMENT_ARM_MOMENTS_SQL = f"""WITH {_sql.LABELS_CTE}
SELECT activity, tier, location, is_target, count(order_total_amount) AS n, avg(order_total_amount) AS mean,
       var_samp(order_total_amount) AS var
FROM labels GROUP BY ALL"""

SEGMENT_WELCH_TEST_SQL = f"""WITH {_sql.FANOUT_CTE}
{_sql.welch_over("SELECT activity, tier, location, " + _sql.arm_moments("order_total_amount", True)
                 + " FROM lit GROUP BY ALL", "activity, tier, location")}"""

SEGMENT_WELCH_TEST_ORDER_GRAIN_SQL = f"""WITH {_sql.LABELS_CTE}
{_sql.welch_over("SELECT activity, tier, location, " + _sql.arm_moments("order_total_amount", True)
                 + " FROM labels GROUP BY ALL", "activity, tier, location")}"""

RANK_SEGMENTS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY p_value, activity NULLS FIRST, tier NULLS FIRST,
                                   location NULLS FIRST) AS INTEGER) AS rank,
       activity, tier, location, t_stat, p_value
FROM ({SEGMENT_WELCH_TEST_SQL}) WHERE p_value IS NOT NULL"""

TOP_SEGMENTS_SQL = f"SELECT * FROM ({RANK_SEGMENTS_SQL}) WHERE rank <= 20"

SEGMENT_PVALUES_ADJUSTED_SQL = f"""WITH t AS (
  SELECT activity, tier, location, p_value FROM ({SEGMENT_WELCH_TEST_ORDER_GRAIN_SQL}) WHERE p_value IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (ORDER BY p_value) AS i, count(*) OVER () AS m FROM t
)
SELECT activity, tier, location, p_value,
       least(1.0, min(p_value * m / i) OVER (ORDER BY i DESC ROWS UNBOUNDED PRECEDING)) AS q_value
FROM r"""

SINGLE_DIMENSION_WELCH_TESTS_SQL = f"""WITH {_sql.LABELS_CTE}, d AS (
  SELECT 'activity' AS dimension, activity AS value, is_target, order_total_amount FROM labels
  UNION ALL SELECT 'tier', tier, is_target, order_total_amount FROM labels
  UNION ALL SELECT 'location', location, is_target, order_total_amount FROM labels
)
{_sql.welch_over("SELECT dimension, value, " + _sql.arm_moments("order_total_amount")
                 + " FROM d GROUP BY ALL", "dimension, value")}"""

DELIVERY_STATE_WELCH_TEST_SQL = f"""WITH {_sql.FACT_CTE}
{_sql.welch_over("SELECT delivery_address_state, " + _sql.arm_moments("order_total_amount")
                 + " FROM fact GROUP BY ALL", "delivery_address_state")}"""

EXPORT_ARM_SAMPLES_SQL = f"""WITH {_sql.FANOUT_CTE}
SELECT is_target, activity, tier, location, order_total_amount, count(*) AS weight
FROM lit WHERE is_target IN ('target', 'control') GROUP BY ALL"""

SEGMENT_CONVERSION_ORDER_GRAIN_SQL = f"""WITH {_sql.LABELS_CTE}, x AS (
  SELECT activity, tier, location, count(DISTINCT customer_id) FILTER (WHERE is_target = 'target') AS x1,
         count(DISTINCT customer_id) FILTER (WHERE is_target = 'control') AS x2
  FROM labels WHERE order_total_amount IS NOT NULL GROUP BY ALL
), n AS (
  SELECT CASE WHEN active THEN 'active' ELSE 'inactive' END AS activity, count(DISTINCT a.customer_id) FILTER (WHERE is_target = 'target') AS n1,
         count(DISTINCT a.customer_id) FILTER (WHERE is_target = 'control') AS n2
  FROM ab_test_ref a LEFT JOIN consumers c ON a.customer_id = c.customer_id GROUP BY ALL
), z AS ({_sql.ztest_over("SELECT * FROM x JOIN n USING (activity) WHERE x1 + x2 > 0", "activity, tier, location, x1, n1, x2, n2, ")})
SELECT activity, tier, location, CAST(n1 AS BIGINT) AS target_customers, CAST(x1 AS BIGINT) AS target_converted, 100 * target_rate AS target_rate,
       CAST(n2 AS BIGINT) AS control_customers, CAST(x2 AS BIGINT) AS control_converted, 100 * control_rate AS control_rate, z_stat, p_value
FROM z"""
