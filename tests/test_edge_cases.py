"""Hand-made rows with ties, exact boundaries and dangling keys that tell look-alike questions apart."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from crowd_analytics import schemas
from crowd_analytics.operators import purchases as shop
from crowd_analytics.operators import social, tracing
from crowd_analytics.plans import purchases as shop_plans
from crowd_analytics.plans import social as social_plans
from crowd_analytics.sources.tables import load
from tests.conftest import sf_dir

AS_OF = "2024-03-15 00:00:00"
D = dt.date
T = dt.datetime


@pytest.fixture(scope="module")
def net(spark):
    # made-up people, friendships and visits for the test
    profiles = spark.createDataFrame([
        (1, "Ada", "Grenada", 1, "chess"), (2, "Bo", "grenada", 1, "rowing"), (3, "Cy", "France", 33, "pottery"),
        (4, "Di", "Canada", 1, "hiking"), (10, "Ed", "Sweden", 46, "baking")], schemas.PROFILES)
    friends = spark.createDataFrame([
        (0, 1, 2, D(2024, 3, 1), "Friend"), (1, 1, 3, D(2020, 1, 1), "Cousin"), (2, 1, 99, D(2020, 1, 1), "Friend"),
        (3, 1, 4, D(2020, 1, 1), "Aunt"), (4, 2, 1, D(2024, 2, 29), "Friend"), (5, 77, 1, D(2020, 1, 1), "Friend")],
        schemas.FRIENDS)
    visits = spark.createDataFrame([
        (0, 1, 2, "view", T(2024, 3, 10)), (1, 1, 2, "like", T(2023, 1, 1)), (2, 2, 1, "view", T(2024, 3, 1)),
        (3, 3, 10, "view", T(2024, 2, 29, 23, 59, 59)), (4, 3, 99, "view", T(2023, 6, 1, 12))], schemas.ACCESS_LOGS)
    return profiles, friends, visits


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, x) for x in r))


def test_nationality(net):
    p, _, _ = net
    assert rows(social.people_by_nationality(p, "Grenada")) == [("Ada", "chess"), ("Bo", "rowing")]
    assert rows(social.people_by_nationality(p, "Grenada", ignore_case=False)) == [("Ada", "chess")]


def test_top_pages_and_owners(net):
    p, _, v = net
    assert rows(social.top_pages(v, p, 4)) == [(1, 1, "Ada", 1), (2, 2, "Bo", 1), (10, 1, "Ed", 46),
                                               (99, 1, None, None)]
    assert rows(social.top_page_owners(v, p, 4)) == [(1, "Ada", "Grenada"), (2, "Bo", "grenada"),
                                                     (10, "Ed", "Sweden")]


def test_counts(net):
    p, f, v = net
    assert rows(social.people_per_country(p)) == [(1, 3), (33, 1), (46, 1)]
    assert rows(social.access_counts(v)) == [(1, 2), (2, 1), (3, 2)]
    assert rows(social.connectedness(p, f)) == [(1, 2), (2, 1), (3, 1), (4, 1), (10, 0)]
    assert rows(social.favorites(v)) == [(1, 2, 1), (2, 1, 1), (3, 2, 2)]


def test_friend_questions(net):
    p, f, v = net
    assert rows(social.unvisited_friends(p, f, v)) == [(1, "Ada")]
    assert rows(social.silent_friends(p, f, v)) == [(1, "Ada"), (1, "Ada")]
    assert rows(social.friend_counts(p, f)) == [(1, "Ada", 4), (2, "Bo", 1), (3, "Cy", 0), (4, "Di", 0),
                                                (10, "Ed", 0), (77, "Unknown", 1)]
    assert rows(social.popular_people(p, f)) == [(1, "Ada", 4)]


def test_activity_cutoffs(net):
    p, f, v = net
    assert [r[0] for r in rows(social.inactive_by_friendship(p, f, AS_OF))] == [2, 3, 4, 10]
    assert [r[0] for r in rows(social.inactive_by_access(p, v, AS_OF))] == [3, 4, 10]
    assert [r[0] for r in rows(social.stale_visitors(v, p, AS_OF))] == [1, 3]


def test_tracing(spark):
    # made-up attendees for the test
    att = spark.createDataFrame([("p1", "Ada", 1, "sick"), ("p2", "Bo", 1, "not-sick"), ("p3", "Cy", 2, "not-sick"),
                                 ("p4", "Di", 3, "sick"), ("p5", "Ed", 3, "sick")], schemas.ATTENDEES)
    roster, reports = tracing.split_disclosure(att)
    assert [r[0] for r in rows(tracing.sick_attendees(att))] == ["p1", "p4", "p5"]
    assert [r[0] for r in rows(tracing.reported_attendees(roster, reports))] == ["p1", "p4", "p5"]
    assert [r[0] for r in rows(tracing.attendees_at_sick_tables(att))] == ["p1", "p2", "p4", "p5"]
    assert [r[0] for r in rows(tracing.attendees_at_sick_tables(att, include_sick=False))] == ["p2"]
    assert rows(tracing.table_health(att)) == [(1, 2, "concern"), (2, 1, "healthy"), (3, 2, "concern")]
    assert [r[0] for r in rows(tracing.exposed_attendees(roster, reports))] == ["p2"]


def test_tracing_spellings_and_nulls(spark):
    # 'Sick', ' sick', 'pending' and null are not exactly 'sick'; a null table never qualifies
    att = spark.createDataFrame([("a", "A", 1, "Sick"), ("b", "B", 1, " sick"), ("c", "C", None, "sick"),
                                 ("d", "D", 2, None), ("e", "E", 2, "sick"), ("e", "E", 2, "sick")], schemas.ATTENDEES)
    assert [r[0] for r in rows(tracing.attendees_at_sick_tables(att))] == ["d", "e"]
    assert [r[0] for r in rows(tracing.others_at_sick_tables(att))] == ["d"]
    assert rows(tracing.table_health(att)) == [(1, 2, "healthy"), (2, 3, "concern"), (None, 1, "concern")]
    rate = {r.table_id: (r.people, r.sick, r.tested, r.sick_share) for r in tracing.table_sick_rate(att).collect()}
    assert rate == {1: (2, 2, 2, 1.0), 2: (2, 1, 1, 1.0)}


def test_purchases(spark):
    # made-up customers and purchases for the test
    cust = spark.createDataFrame([(1, "Ada", 18, "North St", Decimal("100.00")),
                                  (2, "Bo", 21, "East St", Decimal("50.00")),
                                  (3, "Cy", 22, "West St", Decimal("10.00"))], schemas.CUSTOMERS)
    pur = spark.createDataFrame([(1, 1, Decimal("100.00"), 2, "a"), (2, 1, Decimal("10.00"), 2, "b"),
                                 (3, 1, Decimal("100.01"), 2, "c"), (4, 2, Decimal("20.00"), 2, "d"),
                                 (5, 2, Decimal("30.00"), 2, "e"), (6, 3, Decimal("15.00"), 1, "f")],
                                schemas.PURCHASES)
    assert sorted(r.trans_id for r in shop.small_purchases(pur).collect()) == [1, 2, 4, 5, 6]
    assert rows(shop.basket_stats(pur, exact=True)) == [(1, Decimal("15.00"), Decimal("15.00"), Decimal("15.00")),
                                                         (2, Decimal("10.00"), Decimal("100.00"), Decimal("20.00"))]
    assert rows(shop.spend_by_age(cust, pur)) == [(1, 18, 4, Decimal("110.00")), (2, 21, 4, Decimal("50.00"))]
    assert [r[0] for r in rows(shop.overspenders(cust, pur))] == [1, 3]
    assert rows(shop.sql_spend_by_age(spark, cust, pur)) == rows(shop.spend_by_age(cust, pur))


def _rank_bounds(values, v):
    """1-based ranks a value occupies in the sorted list."""
    s = sorted(values)
    lo = s.index(v) + 1
    hi = len(s) - s[::-1].index(v)
    return lo, hi


def test_basket_stats_median_within_rank(spark):
    folder = sf_dir("sf0.01")
    pur = load(spark, folder, "purchases")
    small = shop.small_purchases(pur).collect()
    groups = {}
    for r in small:
        groups.setdefault(r.trans_num_items, []).append(r.trans_total)
    got = {r.trans_num_items: r for r in shop_plans.basket_stats(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        n = len(vals)
        r = got[k]
        assert (r.min_total, r.max_total) == (min(vals), max(vals))
        lo, hi = _rank_bounds(vals, r.median_total)
        target, slack = math.ceil(n / 2), math.ceil(n / 10000)
        assert lo - slack <= target <= hi + slack


def test_approx_distinct_pages_error(spark):
    folder = sf_dir("sf0.01")
    exact = {r.person_id: r.distinct_pages for r in social_plans.favorites(spark, folder).collect()}
    approx = {r.person_id: r.approx_pages for r in social_plans.approx_distinct_pages(spark, folder).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[p] - exact[p]) <= 0.25 * exact[p] for p in exact)
    big = [p for p in exact if exact[p] >= 100]
    if big:
        assert sum(abs(approx[p] - exact[p]) / exact[p] for p in big) / len(big) <= 0.05


def test_page_visit_quantiles_ranks(spark):
    folder = sf_dir("sf0.01")
    v = load(spark, folder, "access_logs").dropDuplicates(["access_id"])
    counts = [r["count"] for r in v.groupBy("what_page").count().collect()]
    got = social_plans.page_visit_quantiles(spark, folder).first()
    m = len(counts)
    assert got.pages == m
    for q, val in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        lo, hi = _rank_bounds(counts, val)
        assert lo - (m / 1000 + 1) <= math.ceil(q * m) <= hi + (m / 1000 + 1)
