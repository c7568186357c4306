"""Physical plans: no pairwise joins, no Python evaluation, pushdown and pruning where expected."""

import pytest

from crowd_analytics.plans import activity, clustering, landing, purchases, social, tracing
from tests.conftest import sf_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

JOBS = [
    social.people_by_nationality, social.top_pages, social.top_page_owners, social.people_per_country,
    social.access_counts, social.connectedness, social.favorites, social.unvisited_friends,
    social.silent_friends, social.inactive_people, social.inactive_people_by_access, social.stale_visitors,
    social.friend_counts, social.popular_people, social.approx_distinct_pages, social.page_visit_quantiles,
    social.top_pages_per_country, social.daily_visits, social.page_report, social.person_activity_summary,
    social.visits_by_nationality, social.mutual_friendships, social.access_type_mix, social.relation_kinds,
    social.friendship_reciprocity, social.visitor_retention,
    tracing.sick_attendees, tracing.reported_attendees, tracing.attendees_at_sick_tables,
    tracing.others_at_sick_tables, tracing.table_health, tracing.exposed_attendees, tracing.table_sick_rate,
    tracing.latest_reports, purchases.small_purchases, purchases.basket_stats, purchases.basket_stats_exact,
    purchases.spend_by_age, purchases.overspenders, purchases.sql_spend_by_age, purchases.customer_spend_summary,
    purchases.spend_rollup, purchases.top_customers, clustering.assign_clusters, clustering.kmeans_step,
    landing.read_access_exports, landing.read_customer_csv, activity.visitor_sessions, activity.late_visits,
]


def _plan(df, mode="formatted"):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(mode))


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_pairwise_joins_or_python(spark, job):
    plan = _plan(job(spark, sf_dir("sf0.01")))
    assert not [node for node in FORBIDDEN if node in plan]


def test_assignment_needs_no_shuffle(spark):
    plan = _plan(clustering.assign_clusters(spark, sf_dir("sf0.01")))
    assert "Exchange" not in plan


def test_group_limit_before_shuffle(spark):
    plan = _plan(social.top_pages_per_country(spark, sf_dir("sf0.01")))
    assert plan.count("WindowGroupLimit") >= 2


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(purchases.small_purchases(spark, sf_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(trans_total), LessThanOrEqual(trans_total,100.00)]" in plan
    plan = _plan(social.access_counts(spark, sf_dir("sf0.01")))
    assert "ReadSchema: struct<by_who:bigint>" in plan
