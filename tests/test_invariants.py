"""Laws that tie queries together and results that must not depend on partitioning."""

from crowd_analytics.operators import social, tracing
from crowd_analytics.sources.tables import load
from tests.conftest import sf_dir
from tests.oracle import rows_of, same_multiset


def test_exposed_on_disclosure_equals_others_at_sick_tables(spark):
    att = load(spark, sf_dir("sf0.01"), "attendees")
    roster, reports = tracing.split_disclosure(att)
    once = att.groupBy("id").count().filter("count = 1").select("id")
    exposed = tracing.exposed_attendees(roster, reports).join(once, "id", "left_semi")
    others = tracing.others_at_sick_tables(att).join(once, "id", "left_semi")
    assert same_multiset(rows_of(exposed), rows_of(others))


def test_access_counts_equal_favorites_totals(spark):
    v = load(spark, sf_dir("sf0.01"), "access_logs")
    a = {r.person_id: r.access_count for r in social.access_counts(v).collect()}
    f = {r.person_id: (r.total_accesses, r.distinct_pages) for r in social.favorites(v).collect()}
    assert a == {k: t for k, (t, _) in f.items()}
    assert all(d <= t for t, d in f.values())
    assert sum(a.values()) == v.count()


def test_results_do_not_depend_on_partitioning(spark):
    folder = sf_dir("sf0.01")
    p, f, v = (load(spark, folder, n) for n in ("profiles", "friends", "access_logs"))
    for build in (lambda p, f, v: social.top_pages(v, p, 10),
                  lambda p, f, v: social.unvisited_friends(p, f, v),
                  lambda p, f, v: social.popular_people(p, f),
                  lambda p, f, v: social.top_pages_per_country(v, p)):
        a = rows_of(build(p, f, v))
        b = rows_of(build(p.repartition(7), f.repartition(5), v.repartition(11)))
        assert same_multiset(a, b)
