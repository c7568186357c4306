import os

import pytest

from crowd_analytics.plans import social as plans
from tests.conftest import sf_dir
from tests.oracle import check

CASES = [
    (plans.people_by_nationality, plans.PEOPLE_BY_NATIONALITY_SQL),
    (plans.people_by_nationality_exact, plans.PEOPLE_BY_NATIONALITY_EXACT_SQL),
    (plans.top_pages, plans.TOP_PAGES_SQL),
    (plans.top_page_owners, plans.TOP_PAGE_OWNERS_SQL),
    (plans.people_per_country, plans.PEOPLE_PER_COUNTRY_SQL),
    (plans.access_counts, plans.ACCESS_COUNTS_SQL),
    (plans.connectedness, plans.CONNECTEDNESS_SQL),
    (plans.favorites, plans.FAVORITES_SQL),
    (plans.unvisited_friends, plans.UNVISITED_FRIENDS_SQL),
    (plans.silent_friends, plans.SILENT_FRIENDS_SQL),
    (plans.inactive_people, plans.INACTIVE_PEOPLE_SQL),
    (plans.inactive_people_by_access, plans.INACTIVE_PEOPLE_BY_ACCESS_SQL),
    (plans.stale_visitors, plans.STALE_VISITORS_SQL),
    (plans.friend_counts, plans.FRIEND_COUNTS_SQL),
    (plans.popular_people, plans.POPULAR_PEOPLE_SQL),
    (plans.daily_visits, plans.DAILY_VISITS_SQL),
    (plans.top_pages_per_country, plans.TOP_PAGES_PER_COUNTRY_SQL),
    (plans.page_report, plans.PAGE_REPORT_SQL),
    (plans.person_activity_summary, plans.PERSON_ACTIVITY_SUMMARY_SQL),
    (plans.visits_by_nationality, plans.VISITS_BY_NATIONALITY_SQL),
    (plans.mutual_friendships, plans.MUTUAL_FRIENDSHIPS_SQL),
    (plans.access_type_mix, plans.ACCESS_TYPE_MIX_SQL),
    (plans.relation_kinds, plans.RELATION_KINDS_SQL),
    (plans.friendship_reciprocity, plans.FRIENDSHIP_RECIPROCITY_SQL),
    (plans.visitor_retention, plans.VISITOR_RETENTION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    folder = sf_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    check(job(spark, folder), folder, sql)
