import os

import pytest

from crowd_analytics.plans import purchases as shop
from crowd_analytics.plans import tracing
from tests.conftest import sf_dir
from tests.oracle import check

CASES = [
    (tracing.sick_attendees, tracing.SICK_ATTENDEES_SQL),
    (tracing.reported_attendees, tracing.REPORTED_ATTENDEES_SQL),
    (tracing.attendees_at_sick_tables, tracing.ATTENDEES_AT_SICK_TABLES_SQL),
    (tracing.others_at_sick_tables, tracing.OTHERS_AT_SICK_TABLES_SQL),
    (tracing.table_health, tracing.TABLE_HEALTH_SQL),
    (tracing.exposed_attendees, tracing.EXPOSED_ATTENDEES_SQL),
    (tracing.disclosure_roster, tracing.DISCLOSURE_ROSTER_SQL),
    (tracing.disclosure_reports, tracing.DISCLOSURE_REPORTS_SQL),
    (tracing.table_sick_rate, tracing.TABLE_SICK_RATE_SQL),
    (tracing.latest_reports, tracing.LATEST_REPORTS_SQL),
    (shop.small_purchases, shop.SMALL_PURCHASES_SQL),
    (shop.basket_stats_exact, shop.BASKET_STATS_EXACT_SQL),
    (shop.spend_by_age, shop.SPEND_BY_AGE_SQL),
    (shop.sql_spend_by_age, shop.SPEND_BY_AGE_SQL),
    (shop.overspenders, shop.OVERSPENDERS_SQL),
    (shop.purchases_dedup, shop.PURCHASES_DEDUP_SQL),
    (shop.customer_spend_summary, shop.CUSTOMER_SPEND_SUMMARY_SQL),
    (shop.spend_rollup, shop.SPEND_ROLLUP_SQL),
    (shop.top_customers, shop.TOP_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ + "_" + str(i) for i, c in enumerate(CASES)])
def test_matches_sql(spark, job, sql, scale):
    folder = sf_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    check(job(spark, folder), folder, sql, float_tol=1e-12)
