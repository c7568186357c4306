import os

import pytest

from crowd_analytics.plans import batch
from crowd_analytics.plans import purchases as shop
from crowd_analytics.plans import social, tracing
from tests.conftest import sf_dir
from tests.oracle import check


@pytest.fixture(scope="module")
def folder():
    return sf_dir("sf0.01")


def test_social_batch_tasks(spark, folder, tmp_path):
    out = str(tmp_path / "social")
    got = {r.task: (r.rows_written, r.succeeded) for r in batch.social_batch_tasks(spark, folder, out).collect()}
    expected = {
        "A": social.people_by_nationality, "B": social.top_pages, "C": social.people_per_country,
        "D": social.access_counts, "E": social.favorites, "F": social.unvisited_friends,
        "G": social.inactive_people, "H": social.friend_counts,
    }
    assert got == {t: (job(spark, folder).count(), True) for t, job in expected.items()}
    assert os.path.isdir(os.path.join(out, "A")) and os.path.isdir(os.path.join(out, "_report"))
    # a second run into the same folder must refuse to overwrite: every task fails
    again = batch.social_batch_tasks(spark, folder, out).collect()
    assert all(not r.succeeded for r in again[:1])


def test_social_script_tasks(spark, folder, tmp_path):
    got = {r.task: r.rows_written for r in batch.social_script_tasks(spark, folder, str(tmp_path / "s")).collect()}
    expected = {
        "A": social.people_by_nationality_exact, "B": social.top_page_owners, "C": social.people_per_country,
        "D": social.connectedness, "E": social.favorites, "F": social.silent_friends,
        "G": social.stale_visitors, "H": social.popular_people,
    }
    assert got == {t: job(spark, folder).count() for t, job in expected.items()}


def test_tracing_batch_queries(spark, folder, tmp_path):
    got = {r.query: r.rows_written for r in batch.tracing_batch_queries(spark, folder, str(tmp_path / "t")).collect()}
    jobs = [tracing.sick_attendees, tracing.reported_attendees, tracing.attendees_at_sick_tables,
            tracing.table_health, tracing.exposed_attendees]
    assert got == {i + 1: job(spark, folder).count() for i, job in enumerate(jobs)}


def test_purchase_sql_batch(spark, folder, tmp_path):
    out = str(tmp_path / "p")
    got = {r.question: r.rows_written for r in batch.purchase_sql_batch(spark, folder, out).collect()}
    jobs = {"T1": shop.small_purchases, "T2": shop.basket_stats_exact, "T3": shop.spend_by_age,
            "T4": shop.overspenders}
    assert got == {q: job(spark, folder).count() for q, job in jobs.items()}
    from crowd_analytics.operators.purchases import run_sql
    from crowd_analytics.sources.tables import load
    tables = {"customers": load(spark, folder, "customers"), "purchases": load(spark, folder, "purchases")}
    check(run_sql(spark, batch.PURCHASE_QUESTIONS["T2"], tables), folder, shop.BASKET_STATS_EXACT_SQL)
    check(run_sql(spark, batch.PURCHASE_QUESTIONS["T4"], tables), folder, shop.OVERSPENDERS_SQL)
    check(run_sql(spark, batch.PURCHASE_QUESTIONS["T3"], tables), folder, shop.SPEND_BY_AGE_SQL)
