"""Runnable jobs: each reads the input tables from a folder and returns a DataFrame.

Every job has the signature ``job(spark, base_dir, ...)`` where ``base_dir``
holds ``delivery_orders``, ``consumers``, ``merchants`` and ``ab_test_ref`` as
Parquet. Jobs that also write results take an output folder; when none is
given they use a fresh folder under the session's shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armlytics.operators import enrich, finance, inference, metrics, precampaign, segments
from armlytics.session import run_folder
from armlytics.sources.tables import read_inputs, read_table


def _fact(spark: SparkSession, base_dir: str) -> DataFrame:
    i = read_inputs(spark, base_dir)
    return enrich.enrich_orders(i.orders, i.assignments, i.merchants, i.consumers)


def _labels(spark: SparkSession, base_dir: str, location: str = "merchant_state") -> DataFrame:
    return segments.segment_labels(_fact(spark, base_dir), location=location)


# -- order fact ---------------------------------------------------------------

def enrich_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the order fact and write it as a Parquet table; return the written table."""
    out_dir = out_dir or run_folder(spark, "order_fact")
    return enrich.write_fact(_fact(spark, base_dir), out_dir)


def unmatched_keys_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows the analysis's left joins keep without an assignment, consumer or merchant."""
    i = read_inputs(spark, base_dir)
    return enrich.unmatched_keys_report(i.orders, i.assignments, i.consumers, i.merchants)


def table_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column counts of the four inputs."""
    names = ["delivery_orders", "consumers", "merchants", "ab_test_ref"]
    return enrich.table_shapes({n: read_table(spark, base_dir, n) for n in names})


# -- arm metrics and tests ------------------------------------------------------

def customer_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, spend and mean ticket per customer and arm."""
    return metrics.customer_metrics(_fact(spark, base_dir))


def ticket_welch_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Did the coupon change the average ticket? Welch test of per-customer mean ticket."""
    return inference.ticket_welch_test(metrics.customer_metrics(_fact(spark, base_dir)))


def ticket_welch_test_order_grain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch test of order amount over all orders."""
    return inference.ticket_welch_test_order_grain(_fact(spark, base_dir))


def conversion_by_arm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of assigned customers who ordered, per arm label."""
    i = read_inputs(spark, base_dir)
    return metrics.conversion_by_arm(i.orders, i.assignments)


def conversion_ztest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Did the coupon change conversion? Pooled two-proportion z-test."""
    i = read_inputs(spark, base_dir)
    return metrics.conversion_ztest(i.orders, i.assignments)


def conversion_ztest_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion z-test counting only orders placed during the campaign month."""
    i = read_inputs(spark, base_dir)
    return metrics.conversion_ztest_window(
        i.orders, i.assignments, precampaign.CAMPAIGN_START, precampaign.CAMPAIGN_END
    )


def retention_by_arm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of ordering customers who ordered twice or more in the analysis window."""
    i = read_inputs(spark, base_dir)
    return metrics.retention_by_arm(i.orders, i.assignments)


def retention_ztest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled z-test of retention, target against control."""
    i = read_inputs(spark, base_dir)
    return metrics.retention_ztest(i.orders, i.assignments)


def campaign_viability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Does the coupon pay for itself, charging one coupon per target order?"""
    return finance.campaign_viability(_fact(spark, base_dir))


def campaign_viability_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viability charging one coupon per assigned target customer."""
    i = read_inputs(spark, base_dir)
    fact = enrich.enrich_orders(i.orders, i.assignments, i.merchants, i.consumers)
    return finance.campaign_viability_per_customer(fact, i.assignments)


def report_text_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline conversion and money figures as report text."""
    i = read_inputs(spark, base_dir)
    fact = enrich.enrich_orders(i.orders, i.assignments, i.merchants, i.consumers)
    return finance.report_text_values(
        metrics.conversion_by_arm(i.orders, i.assignments), finance.campaign_viability(fact)
    )


def daily_orders_by_arm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, customers and revenue per day and arm."""
    return metrics.daily_orders_by_arm(_fact(spark, base_dir))


def daily_cumulative_ticket_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order-amount Welch test on data up to each day of the analysis window."""
    return inference.daily_cumulative_ticket_test(_fact(spark, base_dir))


def order_frequency_by_arm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of distinct orders per ordering customer in each arm."""
    return metrics.order_frequency_by_arm(_fact(spark, base_dir))


def heavy_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers holding at least 0.1% of their arm's orders, ranked within the arm."""
    return metrics.heavy_customers(_fact(spark, base_dir))


def pre_period_balance_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Were the arms comparable before the campaign? Welch test of pre-period mean ticket."""
    i = read_inputs(spark, base_dir)
    return inference.pre_period_balance_test(i.orders, i.assignments)


def welch_from_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reusable Welch step applied to per-segment arm moments."""
    moments = segments.segment_moments_by_arm(_labels(spark, base_dir), "order")
    cols = ["activity", "tier", "location", "target_n", "target_mean", "target_var",
            "control_n", "control_mean", "control_var"]
    return inference.welch_from_moments(moments.select(*cols))


# -- segments -------------------------------------------------------------------

def segment_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each fact row with its activity, tier and location labels."""
    return _labels(spark, base_dir)


def join_segments_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """The historical customer self-join as weighted groups."""
    return segments.join_segments_fanout(_labels(spark, base_dir))


def segment_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment KPIs at fan-out grain (segment frames joined on customer alone)."""
    return segments.segment_kpis(_labels(spark, base_dir), "fanout")


def segment_kpis_order_grain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment KPIs counting each fact row once."""
    return segments.segment_kpis(_labels(spark, base_dir), "order")


def segment_kpis_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fan-out segment KPIs of the target arm."""
    from pyspark.sql import functions as F

    return segment_kpis(spark, base_dir).where(F.col("is_target") == "target")


def segment_conversion_ztest_order_grain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion z-test per segment with customers, not rows, on both sides of the rate."""
    i = read_inputs(spark, base_dir)
    return segments.segment_conversion_order_grain(_labels(spark, base_dir), i.assignments, i.consumers)


def segment_arm_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean and variance of order amount per segment and arm."""
    return segments.segment_arm_moments(_labels(spark, base_dir))


def segment_welch_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-segment Welch tests at fan-out grain (segment frames joined on customer alone)."""
    return segments.segment_welch_test(_labels(spark, base_dir), "fanout")


def segment_welch_test_order_grain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-segment Welch tests counting each fact row once."""
    return segments.segment_welch_test(_labels(spark, base_dir), "order")


def rank_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fan-out segment tests ranked by unadjusted p-value."""
    return segments.rank_segments(segment_welch_test(spark, base_dir))


def top_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most significant fan-out segments."""
    return segments.top_segments(rank_segments(spark, base_dir), 20)


def segment_pvalues_adjusted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benjamini-Hochberg q-values of the order-grain segment tests."""
    return segments.segment_pvalues_adjusted(segment_welch_test_order_grain(spark, base_dir))


def segment_effect_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-segment mean difference with a 95% Welch interval."""
    return segments.segment_effect_intervals(_labels(spark, base_dir))


def single_dimension_welch_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch tests per value of each segment dimension alone."""
    return segments.single_dimension_welch_tests(_labels(spark, base_dir))


def delivery_state_welch_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch tests per delivery state."""
    return segments.delivery_state_welch_test(_fact(spark, base_dir))


def export_arm_samples(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-arm weighted samples written to one folder per arm."""
    out_dir = out_dir or run_folder(spark, "arm_samples")
    return segments.export_arm_samples(_labels(spark, base_dir), out_dir)


# -- segments as the plan defines them -------------------------------------------

def segment_recency_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """30-day recency activity of each assigned customer."""
    i = read_inputs(spark, base_dir)
    return precampaign.segment_recency_activity(i.orders, i.assignments)


def segment_historical_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pre-campaign ticket tier of each assigned customer."""
    i = read_inputs(spark, base_dir)
    return precampaign.segment_historical_tier(i.orders, i.assignments)


def precampaign_segment_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign-window KPIs per recency, historical tier and delivery state segment."""
    i = read_inputs(spark, base_dir)
    return precampaign.precampaign_segment_kpis(i.orders, i.assignments)


def precampaign_segment_welch_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign-window Welch tests per recency, historical tier and delivery state segment."""
    i = read_inputs(spark, base_dir)
    return precampaign.precampaign_segment_welch_test(i.orders, i.assignments)


def segment_conversion_ztest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign-window conversion z-tests per recency and historical tier segment."""
    i = read_inputs(spark, base_dir)
    return precampaign.segment_conversion_ztest(i.orders, i.assignments)


# -- data quality -------------------------------------------------------------------

def validate_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rule violations of every order row; clean rows and quarantined rows are written."""
    from armlytics.operators import quality
    from armlytics.session import shared_root

    shared_root(spark)
    out_dir = out_dir or run_folder(spark, "validated_orders")
    i = read_inputs(spark, base_dir)
    return quality.validate_orders(i.orders, i.merchants, f"{out_dir}/orders", f"{out_dir}/quarantine")


def validate_assignments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One arm per customer; conflicting or unlabelled customers are quarantined."""
    from armlytics.operators import quality
    from armlytics.session import shared_root

    shared_root(spark)
    out_dir = out_dir or run_folder(spark, "validated_assignments")
    return quality.validate_assignments(read_table(spark, base_dir, "ab_test_ref"),
                                        f"{out_dir}/assignments", f"{out_dir}/quarantine")


def dimension_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys repeated in the consumer and merchant dimensions."""
    from armlytics.operators import quality

    i = read_inputs(spark, base_dir)
    return quality.dimension_key_check(i.consumers, i.merchants)


def dedupe_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders without exact repeats, written as a table."""
    from armlytics.operators import quality

    out_dir = out_dir or run_folder(spark, "deduped_orders")
    quality.dedupe_orders(read_table(spark, base_dir, "delivery_orders")).write.mode("errorifexists") \
        .parquet(out_dir)
    return spark.read.parquet(out_dir)


def customer_name_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose order name and profile name really differ."""
    from armlytics.operators import quality

    return quality.customer_name_mismatch(_fact(spark, base_dir))


def order_items_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per ordered item."""
    from armlytics.operators import quality

    return quality.order_items_flatten(read_table(spark, base_dir, "delivery_orders"))


def items_total_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose total disagrees with their items."""
    from armlytics.operators import quality

    return quality.items_total_mismatch(read_table(spark, base_dir, "delivery_orders"))


# -- approximate and learned statistics ------------------------------------------------

def approx_distinct_customers_by_arm(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of ordering customers per arm label."""
    from armlytics.operators import approx

    return approx.approx_distinct_customers_by_arm(_fact(spark, base_dir))


def approx_ticket_quantiles_by_arm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate order-amount percentiles per arm."""
    from armlytics.operators import approx

    return approx.approx_ticket_quantiles_by_arm(_fact(spark, base_dir))


def tier_cut_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-driven tier cut points from per-customer mean ticket tertiles."""
    from armlytics.operators import approx

    return approx.tier_cut_quantiles(metrics.customer_metrics(_fact(spark, base_dir)))


def bootstrap_ticket_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bootstrap interval for the difference in per-customer mean ticket."""
    from armlytics.operators import approx

    return approx.bootstrap_ticket_interval(metrics.customer_metrics(_fact(spark, base_dir)))


def customer_value_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four customer value clusters from recency, frequency and mean ticket."""
    from armlytics.operators import clustering

    return clustering.customer_value_clusters(read_table(spark, base_dir, "delivery_orders"))


# -- keyed tables ---------------------------------------------------------------------

def upsert_orders_latest(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the order export into a table keyed by order_id; later rows replace earlier ones."""
    from armlytics.operators import upsert

    table_path = table_path or run_folder(spark, "orders_latest")
    return upsert.upsert_orders_latest(spark, read_table(spark, base_dir, "delivery_orders"),
                                       table_path)


def upsert_consumers_latest(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the consumer export into a table keyed by customer_id, newest profile kept."""
    from armlytics.operators import upsert

    table_path = table_path or run_folder(spark, "consumers_latest")
    return upsert.upsert_consumers_latest(spark, read_table(spark, base_dir, "consumers"),
                                          table_path)


def incremental_customer_metrics(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Per-customer metrics maintained one day at a time in a resumable keyed table."""
    from armlytics.operators import upsert

    work = table_path or run_folder(spark, "customer_metrics_daily")
    fact = enrich.write_fact(
        _fact(spark, base_dir).select("customer_id", "is_target", "order_total_amount", "order_created_at"), f"{work}_fact", by_date=True)
    return upsert.incremental_customer_metrics(spark, fact, work)


# -- whole analysis -----------------------------------------------------------------------

def campaign_analysis_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full experiment analysis: summary row returned, side tables written."""
    from armlytics.plans.campaign import run_campaign_analysis

    return run_campaign_analysis(spark, base_dir, out_dir or run_folder(spark, "campaign_run"))


# -- streams ----------------------------------------------------------------------------------

def _stream_source(spark: SparkSession, base_dir: str) -> DataFrame:
    from armlytics.streaming.streams import order_stream

    return order_stream(spark, f"{base_dir}/delivery_orders.parquet*", base_path=base_dir)


def stream_orders_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the orders through deduplication and validation; return the valid table."""
    from armlytics.streaming import streams

    out_dir = out_dir or run_folder(spark, "stream_ingest")
    streams.ingest_orders_stream(_stream_source(spark, base_dir), f"{out_dir}/orders",
                                 f"{out_dir}/quarantine", f"{out_dir}/_checkpoint")
    return spark.read.schema(streams.schemas.ORDERS).parquet(f"{out_dir}/orders")


def stream_enrich_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the orders into the order fact; return the fact table."""
    from armlytics.streaming import streams

    out_dir = out_dir or run_folder(spark, "stream_fact")
    i = read_inputs(spark, base_dir)
    streams.enrich_orders_stream(_stream_source(spark, base_dir), i.assignments, i.merchants, i.consumers,
                                 f"{out_dir}/fact", f"{out_dir}/_checkpoint",
                                 dimension_dir=f"{out_dir}/customer_dimension")
    return spark.read.parquet(f"{out_dir}/fact").select(*enrich.FACT_COLUMNS)


def stream_arm_kpis(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running per-arm orders, customers and revenue over the order stream."""
    from armlytics.streaming import streams

    out_dir = out_dir or run_folder(spark, "stream_arm_kpis")
    streams.arm_kpis_stream(_stream_source(spark, base_dir), read_table(spark, base_dir, "ab_test_ref"),
                            f"{out_dir}/kpis", f"{out_dir}/_checkpoint")
    return streams.arm_kpis_result(spark, f"{out_dir}/kpis")


def stream_hourly_arm_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders and revenue per hour and arm over the order stream, late rows included."""
    from armlytics.streaming import streams

    out_dir = out_dir or run_folder(spark, "stream_hourly")
    streams.hourly_arm_orders_stream(_stream_source(spark, base_dir), read_table(spark, base_dir, "ab_test_ref"),
                                     f"{out_dir}/hourly", f"{out_dir}/_checkpoint")
    return streams.latest_results(spark, f"{out_dir}/hourly", streams.HOURLY_ORDERS, ["window_start", "is_target"])


def stream_watermarked_hourly_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final hourly orders per arm, emitted once the two-hour lateness bound has passed."""
    from armlytics.streaming import streams

    out_dir = out_dir or run_folder(spark, "stream_watermarked")
    streams.watermarked_hourly_orders_stream(_stream_source(spark, base_dir),
                                             read_table(spark, base_dir, "ab_test_ref"),
                                             f"{out_dir}/hourly", f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/hourly")


def stream_conversion_by_arm(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conversion per arm label kept current over the order stream."""
    from armlytics.streaming import streams

    out_dir = out_dir or run_folder(spark, "stream_conversion")
    ab = read_table(spark, base_dir, "ab_test_ref")
    streams.conversion_stream(_stream_source(spark, base_dir), ab, f"{out_dir}/counts", f"{out_dir}/_checkpoint")
    return streams.conversion_from_counts(streams.latest_results(spark, f"{out_dir}/counts", streams.ARM_CONVERTERS, ["is_target"]), ab)


def stream_upsert_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The order stream merged into a table keyed by order_id."""
    from armlytics.streaming import streams

    out_dir = out_dir or run_folder(spark, "stream_upsert")
    streams.upsert_orders_stream(_stream_source(spark, base_dir), f"{out_dir}/orders", f"{out_dir}/_checkpoint")
    return streams.latest_orders(spark, f"{out_dir}/orders")


def stream_segment_moments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running per-segment, per-arm moments of order amount over the order stream."""
    from armlytics.streaming import streams

    out_dir = out_dir or run_folder(spark, "stream_segments")
    i = read_inputs(spark, base_dir)
    streams.segment_moments_stream(_stream_source(spark, base_dir), i.assignments, i.merchants, i.consumers,
                                   f"{out_dir}/moments", f"{out_dir}/_checkpoint",
                                   dimension_dir=f"{out_dir}/customer_dimension")
    return streams.latest_results(spark, f"{out_dir}/moments", streams.SEGMENT_MOMENTS, [*segments.SEGMENT_KEYS, "is_target"])
