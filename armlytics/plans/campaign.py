"""The whole coupon-experiment analysis in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armlytics.operators import enrich, finance, inference, metrics, segments
from armlytics.sources.tables import Inputs, read_inputs


def run_campaign_analysis(spark: SparkSession, source: str | Inputs, out_dir: str,
                          coupon: float = finance.COUPON_VALUE, margin: float = finance.MARGIN) -> DataFrame:
    """Answer the experiment's questions from a folder of tables, or from :class:`Inputs` of any origin.

    Builds the five columns of the order fact that it needs once (written under ``out_dir/fact`` and read back,
    so every analysis scans Parquet instead of re-running the joins), writes
    customer metrics, order-grain segment KPIs and order-grain segment tests
    under ``out_dir``, and returns one summary row: the ticket Welch test, the
    conversion z-test and the viability figures.
    """
    i = read_inputs(spark, source) if isinstance(source, str) else source
    fact = enrich.enrich_orders(i.orders, i.assignments, i.merchants, i.consumers)
    fact = enrich.write_fact(fact.select("customer_id", "is_target", "order_total_amount", "active", "merchant_state"), f"{out_dir}/fact")

    cm = metrics.customer_metrics(fact)
    cm.write.mode("errorifexists").parquet(f"{out_dir}/customer_metrics")
    cm = spark.read.parquet(f"{out_dir}/customer_metrics")

    labels = segments.segment_labels(fact)
    segments.segment_kpis(labels, "order").write.mode("errorifexists").parquet(f"{out_dir}/segment_kpis")
    segments.segment_welch_test(labels, "order").write.mode("errorifexists") \
        .parquet(f"{out_dir}/segment_tests")

    # Ordering customers per label come from the fact: its (customer, label)
    # pairs are those of orders joined to assignments.
    ticket = inference.ticket_welch_test(cm).select(F.struct("*")).scalar()
    conv = metrics.conversion_ztest(fact.select("customer_id"), i.assignments).select(F.struct("*")).scalar()
    viab = finance.campaign_viability(fact, coupon, margin).select(F.struct("*")).scalar()
    return spark.range(1).select(
        ticket["t_stat"].alias("ticket_t_stat"),
        ticket["df"].alias("ticket_df"),
        ticket["p_value"].alias("ticket_p_value"),
        conv["z_stat"].alias("conversion_z_stat"),
        conv["p_value"].alias("conversion_p_value"),
        viab["coupons"].alias("coupons"),
        viab["control_avg_ticket"].alias("control_avg_ticket"),
        viab["cost"].alias("cost"),
        viab["profit"].alias("profit"),
        viab["viable"].alias("viable"),
    )
