"""The one-call analysis equals the individual queries."""

from armlytics.plans import jobs
from armlytics.plans.campaign import run_campaign_analysis
from conftest import data_dir
from helpers import assert_same_rows


def test_campaign_run_matches_parts(spark, scratch):
    base = data_dir("odd")
    out = f"{scratch}/run"
    summary = run_campaign_analysis(spark, base, out).collect()
    assert len(summary) == 1
    s = summary[0]
    ticket = jobs.ticket_welch_test(spark, base).collect()[0]
    conv = jobs.conversion_ztest(spark, base).collect()[0]
    viab = jobs.campaign_viability(spark, base).collect()[0]
    assert_same_rows([(s.ticket_t_stat, s.ticket_df, s.ticket_p_value, s.conversion_z_stat, s.conversion_p_value,
                       s.coupons, s.control_avg_ticket, s.cost, s.profit, s.viable)],
                     [(ticket.t_stat, ticket.df, ticket.p_value, conv.z_stat, conv.p_value,
                       viab.coupons, viab.control_avg_ticket, viab.cost, viab.profit, viab.viable)])
    for name, job in (("customer_metrics", jobs.customer_metrics), ("segment_kpis", jobs.segment_kpis_order_grain),
                      ("segment_tests", jobs.segment_welch_test_order_grain)):
        written = spark.read.parquet(f"{out}/{name}")
        expected = job(spark, base)
        assert_same_rows(written.select(*expected.columns).collect(), expected.collect())
