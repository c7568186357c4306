"""Refresh jobs against the same steps done with DuckDB and Python's csv module."""

import csv
import decimal
import io
import os
import re

import duckdb
import numpy as np
import pytest

from crowd_analytics.functions.scan import numbered
from crowd_analytics.operators import influence
from crowd_analytics.operators.changes import changed_values
from crowd_analytics.plans import clustering, landing, purchases, refresh, social
from tests.conftest import sf_dir
from tests.oracle import TABLES


def database(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        if os.path.exists(f"{folder}/{name}.parquet"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    con.execute("CREATE SCHEMA merged")
    return con


def counts(con, questions: dict[str, str]) -> dict[str, int]:
    con.execute("SET schema = 'merged'")
    return {name: con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0] for name, sql in questions.items()}


def test_social_refresh_answers_from_merged_tables(spark):
    folder = sf_dir("sf0.01")
    con = database(folder)
    con.execute(f"CREATE TABLE merged.profiles AS {landing.PROFILE_UPSERT_SQL}")
    con.execute(f"CREATE TABLE merged.access_logs AS {landing.ACCESS_LOG_UPSERT_SQL}")
    con.execute(f"""CREATE TABLE merged.friends AS
        WITH x AS (SELECT * FROM ({landing.READ_FRIEND_EXPORTS_SQL}) WHERE friend_rel + person_id + my_friend IS NOT NULL
                   QUALIFY row_number() OVER (PARTITION BY friend_rel ORDER BY file_name DESC, line_no DESC) = 1)
        SELECT friend_rel, person_id, my_friend, friendship_date, description FROM x
        UNION ALL SELECT * FROM friends WHERE friend_rel NOT IN (SELECT friend_rel FROM x)""")
    expected = counts(con, dict(zip("ABCDEFGH", (
        social.PEOPLE_BY_NATIONALITY_SQL, social.TOP_PAGES_SQL, social.PEOPLE_PER_COUNTRY_SQL, social.ACCESS_COUNTS_SQL,
        social.FAVORITES_SQL, social.UNVISITED_FRIENDS_SQL, social.INACTIVE_PEOPLE_SQL, social.FRIEND_COUNTS_SQL))))
    assert {r.task: r.rows_written for r in refresh.social_refresh(spark, folder).collect()} == expected


def test_shop_refresh_answers_from_merged_tables(spark, tmp_path):
    folder = sf_dir("sf0.01")
    con = database(folder)
    landing.customer_upsert(spark, folder).toPandas().to_parquet(tmp_path / "customers.parquet")
    con.execute(f"CREATE TABLE merged.customers AS SELECT * FROM '{tmp_path}/customers.parquet'")
    con.execute("CREATE TABLE merged.purchases AS SELECT * FROM purchases")
    files = con.execute("""SELECT file_name, string_agg(line, chr(10) ORDER BY line_no) FROM upload_lines
                           WHERE starts_with(file_name, 'purchases/') GROUP BY 1 ORDER BY 1""").fetchall()
    latest = {}
    for _, text in files:
        for row in csv.DictReader(io.StringIO(text.replace("\r\n", "\n"))):
            def number(name, kind, row=row):
                try:
                    return kind(row[name].strip())
                except (ValueError, decimal.InvalidOperation):
                    return None
            if (key := number("TransID", int)) is not None:
                latest[key] = (key, number("CustID", int), number("TransTotal", decimal.Decimal), number("TransNumItems", int),
                               row["TransDesc"] or None)
    con.execute("CREATE TABLE newer AS SELECT * FROM purchases LIMIT 0")
    con.executemany("INSERT INTO newer VALUES (?, ?, ?, ?, ?)", list(latest.values()))
    con.execute("DELETE FROM merged.purchases WHERE trans_id IN (SELECT trans_id FROM newer)")
    con.execute("INSERT INTO merged.purchases SELECT * FROM newer")
    con.execute("CREATE TABLE single AS SELECT DISTINCT * FROM merged.purchases")
    con.execute("DELETE FROM merged.purchases")
    con.execute("INSERT INTO merged.purchases SELECT * FROM single")
    expected = counts(con, {"T1": purchases.SMALL_PURCHASES_SQL, "T2": purchases.BASKET_STATS_EXACT_SQL,
                            "T3": purchases.SPEND_BY_AGE_SQL, "T4": purchases.OVERSPENDERS_SQL})
    out = str(tmp_path / "out")
    assert {r.question: r.rows_written for r in refresh.shop_refresh(spark, folder, out).collect()} == expected
    merged = {r.trans_id: tuple(r) for r in spark.read.parquet(f"{out}/purchases").collect()}
    assert len(merged) == con.execute("SELECT count(DISTINCT trans_id) FROM merged.purchases").fetchone()[0]
    assert all(merged[key] == row for key, row in latest.items())


def test_kmeans_from_text(spark, tmp_path):
    folder = sf_dir("sf0.01")
    lines = database(folder).execute("SELECT file_name, line FROM upload_lines ORDER BY file_name, line_no").fetchall()

    def pairs(prefix):
        fields = [[f.strip() for f in line.split(",")] for name, line in lines if name.startswith(prefix)]
        return np.array([[float(x) for x in f] for f in fields
                         if len(f) == 2 and all(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", x) for x in f)])

    points, seeds = pairs("points/"), pairs("seeds/")
    steps, converged = 0, False
    while steps < 20 and not converged:
        steps += 1
        nearest = ((points[:, None] - seeds[None]) ** 2).sum(2).argmin(1)
        moved = np.array([points[nearest == k].mean(0) if (nearest == k).any() else s for k, s in enumerate(seeds)])
        converged = bool(np.sqrt(((moved - seeds) ** 2).sum(1)).max() <= 0.01)
        seeds = seeds if converged else moved
    sizes = np.bincount(((points[:, None] - seeds[None]) ** 2).sum(2).argmin(1), minlength=len(seeds))
    rows = sorted(clustering.kmeans_from_text(spark, folder, str(tmp_path / "out")).collect())
    assert [r.cluster_id for r in rows] == list(range(len(seeds)))
    assert np.allclose([(r.x, r.y) for r in rows], seeds, rtol=1e-9)
    assert all((r.converged, r.iterations) == (converged, steps) for r in rows)
    assert [r.points for r in rows] == sizes.tolist() and sizes.min() == 0
    assert spark.read.text(str(tmp_path / "out/labelled_points")).count() == len(points)


def test_table_changes_lead_from_old_to_new(spark):
    folder = sf_dir("sf0.01")
    found = refresh.table_changes(spark, folder).collect()
    for name, key, merged in (("profiles", "person_id", landing.profile_upsert), ("customers", "cust_id", landing.customer_upsert)):
        def rows(table, key=key):
            return {r[key]: {c: None if v is None else str(v) for c, v in r.asDict().items()} for r in table.collect()}

        old, new = rows(spark.read.parquet(f"{folder}/{name}.parquet")), rows(merged(spark, folder))
        expected = {(name, k, c, "changed" if k in old else "added", old.get(k, {}).get(c), v)
                    for k, row in new.items() for c, v in row.items() if old.get(k, {}).get(c) != v}
        assert {tuple(r) for r in found if r.table_name == name} == expected


def test_changed_values_tell_null_from_empty(spark):
    schema = "k long, a string, b string"
    before = spark.createDataFrame([(1, None, "x"), (2, "a", None), (3, "same", "same")], schema)
    after = spark.createDataFrame([(1, "x", None), (2, "a", ""), (3, "same", "same"), (400, None, "B")], schema)
    assert {tuple(r)[1:] for r in changed_values(before, after, "k", "t").collect()} == {
        (1, "a", "changed", None, "x"), (1, "b", "changed", "x", None), (2, "b", "changed", None, ""),
        (400, "k", "added", None, "400"), (400, "b", "added", None, "B")}


def test_numbered_follows_the_order(spark, tmp_path):
    rows = [(f"f{k % 3}", k) for k in range(500)]
    found = numbered(spark.createDataFrame(rows, "f string, n long").repartition(7), ["f", "n"], "place", str(tmp_path / "n"))
    assert [(r.f, r.n) for r in sorted(found.collect(), key=lambda r: r.place)] == sorted(rows)
    assert sorted(r.place for r in found.collect()) == list(range(500))


@pytest.fixture
def busy_friends(spark):
    """Person 1 is listed by a third of all people and lists many; some pairs repeat, some people list themselves."""
    draw = np.random.default_rng(2)
    pairs = [(int(a), int(b)) for a, b in draw.integers(2, 90, (400, 2))]
    pairs += [(k, 1) for k in range(2, 90)] + [(1, k) for k in range(30, 80)] + [(5, 5), (2, 1), (2, 1), (3, 500)]
    return pairs, spark.createDataFrame([(k, a, b, None, None) for k, (a, b) in enumerate(pairs)],
                                        "friend_rel long, person_id long, my_friend long, friendship_date date, description string")


def test_suggestions_through_a_busy_person(spark, busy_friends, monkeypatch):
    monkeypatch.setattr(influence, "PATHS", 50)
    pairs, friends = busy_friends
    listed = {}
    for a, b in pairs:
        if a != b:
            listed.setdefault(a, set()).add(b)
    profiles = spark.createDataFrame([(k, f"n{k}") for k in range(1, 85)], "person_id long, name string")
    expected = set()
    for a, own in listed.items():
        shared = {}
        for b in own:
            for c in listed.get(b, ()):
                if c != a and c not in own and c < 85:
                    shared[c] = shared.get(c, 0) + 1
        best = sorted(shared.items(), key=lambda x: (-x[1], x[0]))[:10]
        expected |= {(a, k + 1, c, f"n{c}", n) for k, (c, n) in enumerate(best)}
    assert {tuple(r) for r in influence.friend_suggestions(friends, profiles).collect()} == expected


def test_influence_sums_to_one(busy_friends):
    pairs, friends = busy_friends
    edges = {(a, b) for a, b in pairs if a != b}
    people = sorted({x for pair in pairs for x in pair})
    place = {p: k for k, p in enumerate(people)}
    links = np.zeros((len(people), len(people)))
    for a, b in edges:
        links[place[b], place[a]] = 1
    lists = links.sum(0)
    score = np.full(len(people), 1 / len(people))
    for _ in range(20):
        score = 0.15 / len(people) + 0.85 * (links @ (score / np.maximum(lists, 1)) + score[lists == 0].sum() / len(people))
    found = {r.person_id: r for r in influence.influence_scores(friends).collect()}
    assert np.allclose([found[p].score for p in people], score, rtol=1e-12)
    assert abs(sum(r.score for r in found.values()) - 1) < 1e-12
    assert [found[p].listed_by for p in people] == links.sum(1).astype(int).tolist()
