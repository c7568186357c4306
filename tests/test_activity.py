import datetime as dt
import os

import pytest

from crowd_analytics import schemas
from crowd_analytics.operators import audit, graph, sessions
from crowd_analytics.plans import activity
from tests.conftest import sf_dir
from tests.oracle import check, duck

CASES = [
    (activity.visitor_sessions, activity.VISITOR_SESSIONS_SQL),
    (activity.late_visits, activity.LATE_VISITS_SQL),
    (activity.friend_circles, activity.FRIEND_CIRCLES_SQL),
    (activity.link_audit, activity.LINK_AUDIT_SQL),
    (activity.close_knit_friends, activity.CLOSE_KNIT_FRIENDS_SQL),
    (activity.influence_scores, activity.INFLUENCE_SCORES_SQL),
    (activity.friend_suggestions, activity.FRIEND_SUGGESTIONS_SQL),
    (activity.visits_after_friendship, activity.VISITS_AFTER_FRIENDSHIP_SQL),
    (activity.newest_friend_at_visit, activity.NEWEST_FRIEND_AT_VISIT_SQL),
    (activity.busiest_moments, activity.BUSIEST_MOMENTS_SQL),
    (activity.rolling_visitors, activity.ROLLING_VISITORS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    folder = sf_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    check(job(spark, folder), folder, sql, float_tol=1e-12 if job is activity.influence_scores else 0.0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_profile_matches_sql(spark, scale):
    folder = sf_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    columns = {t: [(r[0], r[1] == "VARCHAR") for r in duck(folder, f"DESCRIBE {t}")[1]] for t in activity.TABLES}
    check(activity.column_profile(spark, folder), folder, activity.column_profile_sql(columns))


def test_column_profile_of_odd_values(spark):
    rows = [(0.0, " \t", 1), (-0.0, "", 1), (float("nan"), "a ", None), (float("nan"), "a", 2), (None, None, 3)]
    table = spark.createDataFrame(rows, "`a.b` double, text string, n int")
    found = audit.column_profile({"full": table, "empty": table.limit(0)})
    assert sorted(tuple(r) for r in found.collect()) == [
        ("empty", "a.b", 0, 0, 0, 0, None), ("empty", "n", 0, 0, 0, 0, None), ("empty", "text", 0, 0, 0, 0, 0),
        ("full", "a.b", 5, 1, 2, 2, None), ("full", "n", 5, 1, 3, 2, None), ("full", "text", 5, 1, 4, 1, 2)]


def _visits(spark, rows):
    return spark.createDataFrame(rows, schemas.ACCESS_LOGS)


def test_session_gap_boundary_and_copies(spark):
    t = dt.datetime(2024, 1, 1, 10, 0, 0)
    m = dt.timedelta(minutes=1)
    rows = [
        (1, 7, 1, "view", t),
        (2, 7, 2, "view", t + 30 * m),            # exactly 30 minutes: same session
        (2, 7, 2, "view", t + 30 * m),            # redelivered copy
        (3, 7, 1, "view", t + 61 * m),            # 31 minutes later: new session
        (4, 7, 3, "view", t + 61 * m),            # same instant
        (5, 8, 1, "view", t + dt.timedelta(days=3)),
    ]
    got = sorted(tuple(r) for r in sessions.visitor_sessions(_visits(spark, rows)).collect())
    assert got == [(7, t, t + 30 * m, 2, 2), (7, t + 61 * m, t + 61 * m, 2, 2),
                   (8, t + dt.timedelta(days=3), t + dt.timedelta(days=3), 1, 1)]


def test_late_visits_rules(spark):
    t = dt.datetime(2024, 5, 1, 12, 0, 0)
    rows = [
        (10, 1, 1, "view", t),
        (11, 1, 1, "view", t - dt.timedelta(seconds=90, microseconds=500)),
        (12, 1, 1, "view", dt.datetime(2030, 1, 1)),  # future-dated: left out, sets no high water
        (13, 1, 1, "view", t - dt.timedelta(hours=1)),
        (14, 2, 1, "view", t - dt.timedelta(days=9)),  # first visit of visitor 2 never qualifies
    ]
    got = sorted((r.access_id, r.lateness_seconds) for r in sessions.late_visits(_visits(spark, rows)).collect())
    assert got == [(11, 90), (13, 3600)]


def test_circles_ignore_direction_and_self_loops(spark):
    rows = [(1, 5, 6, None, None), (2, 7, 6, None, None), (3, 9, 9, None, None), (4, 3, 2, None, None),
            (5, 2, 3, None, None)]
    friends = spark.createDataFrame(rows, schemas.FRIENDS)
    got = sorted(tuple(r) for r in graph.friend_circles(spark, friends).collect())
    assert got == [(2, 2, 2), (3, 2, 2), (5, 5, 3), (6, 5, 3), (7, 5, 3), (9, 9, 1)]


def test_long_chain_settles(spark):
    # a path 0-1-2-...-199 written in shuffled direction needs many hops without pointer jumping
    rows = [(i, i + 1 if i % 2 else i, i if i % 2 else i + 1, None, None) for i in range(199)]
    friends = spark.createDataFrame(rows, schemas.FRIENDS)
    got = graph.friend_circles(spark, friends).collect()
    assert {r.circle_id for r in got} == {0} and {r.circle_size for r in got} == {200}
