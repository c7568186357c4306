"""Jobs on the order and timing of visits and on the shape of the friendship graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from crowd_analytics.operators import audit, graph, influence, sessions, timing
from crowd_analytics.sources.tables import load, table_path


def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.visitor_sessions(load(spark, folder, "access_logs"), gap_minutes=30)


def late_visits(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.late_visits(load(spark, folder, "access_logs"), as_of="2025-01-01 00:00:00")


def friend_circles(spark: SparkSession, folder: str) -> DataFrame:
    return graph.friend_circles(spark, load(spark, folder, "friends"))


VISITOR_SESSIONS_SQL = """
WITH v AS (SELECT DISTINCT access_id, by_who, what_page, access_time FROM access_logs),
p AS (SELECT *, lag(access_time) OVER (PARTITION BY by_who ORDER BY access_time, access_id) AS prev FROM v),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR access_time > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY by_who ORDER BY access_time, access_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM p)
SELECT by_who, min(access_time) AS session_start, max(access_time) AS session_end,
       CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT what_page) AS BIGINT) AS pages
FROM s GROUP BY by_who, sid
"""

LATE_VISITS_SQL = """
WITH v AS (SELECT DISTINCT access_id, by_who, access_time FROM access_logs
           WHERE access_time < TIMESTAMP '2025-01-01 00:00:00'),
h AS (SELECT *, max(access_time) OVER (PARTITION BY by_who ORDER BY access_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water FROM v)
SELECT access_id, by_who, access_time, high_water,
       CAST(floor(epoch_us(high_water - access_time) / 1000000) AS BIGINT) AS lateness_seconds
FROM h WHERE access_time < high_water
"""

FRIEND_CIRCLES_SQL = """
WITH RECURSIVE e AS (SELECT person_id AS a, my_friend AS b FROM friends
                     UNION SELECT my_friend, person_id FROM friends),
r(node, lab) AS (SELECT a, a FROM e UNION SELECT e.b, r.lab FROM r JOIN e ON e.a = r.node),
l AS (SELECT node, min(lab) AS circle_id FROM r GROUP BY 1),
s AS (SELECT circle_id, count(*) AS circle_size FROM l GROUP BY 1)
SELECT l.node AS person_id, l.circle_id, CAST(s.circle_size AS BIGINT) AS circle_size
FROM l JOIN s USING (circle_id)
"""


# Every link between the tables: table and column, and the table and column it points to.
LINKS = [("friends", "person_id", "profiles", "person_id"), ("friends", "my_friend", "profiles", "person_id"),
         ("access_logs", "by_who", "profiles", "person_id"), ("access_logs", "what_page", "profiles", "person_id"),
         ("illness_reports", "id", "attendees", "id"), ("purchases", "cust_id", "customers", "cust_id")]


def link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every link that point to nothing, to notice incomplete loads."""
    audits = [audit.dangling_links(load(spark, folder, table), column, load(spark, folder, target), key, f"{table}.{column}")
              for table, column, target, key in LINKS]
    return reduce(DataFrame.unionAll, audits)


LINK_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT '{table}.{column}' AS link, count(*) AS total_rows, count(*) - count({column}) AS null_rows,
       count({column}) FILTER (NOT found) AS dangling_rows, count(DISTINCT {column}) FILTER (NOT found) AS missing_keys
FROM (SELECT {column}, {column} IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL) AS found FROM {table})
""" for table, column, target, key in LINKS)


TABLES = ["profiles", "friends", "access_logs", "visit_feed", "landing_lines", "upload_lines", "attendees", "illness_reports",
          "customers", "purchases", "points", "initial_centroids"]


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, blank, distinct and most repeated values of every column, to know new data before using it."""
    return audit.column_profile({name: spark.read.parquet(table_path(folder, name)) for name in TABLES})


def column_profile_sql(columns: dict[str, list[tuple[str, bool]]]) -> str:
    """The statement for tables with the given columns, each with whether it holds text."""
    return " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_rows, count(v) AS distinct_values,
       coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_rows,
       {"coalesce(sum(n) FILTER (trim(v, e' \\t\\r\\n') = ''), 0)::BIGINT" if text else "NULL"} AS blank_rows
FROM (SELECT {column} AS v, count(*) AS n FROM {table} GROUP BY 1)
""" for table, found in columns.items() for column, text in found)


def close_knit_friends(spark: SparkSession, folder: str) -> DataFrame:
    """How many of everyone's friends are friends with each other, to tell close groups from loose acquaintances."""
    return graph.close_knit_friends(load(spark, folder, "friends"))


CLOSE_KNIT_FRIENDS_SQL = """
WITH e AS (SELECT person_id AS a, my_friend AS b FROM friends WHERE person_id <> my_friend
           UNION SELECT my_friend, person_id FROM friends WHERE person_id <> my_friend),
n AS (SELECT a, count(*) AS neighbours FROM e GROUP BY a),
t AS (SELECT x.a, count(*) AS linked_pairs FROM e x JOIN e y ON y.a = x.a AND x.b < y.b JOIN e z ON z.a = x.b AND z.b = y.b
      GROUP BY x.a)
SELECT n.a AS person_id, neighbours, coalesce(linked_pairs, 0) AS linked_pairs,
       CASE WHEN neighbours > 1 THEN coalesce(linked_pairs, 0) / (neighbours * (neighbours - 1) / 2) END AS closeness
FROM n LEFT JOIN t ON t.a = n.a
"""


def influence_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much each person in the friendship graph is listed by people who matter themselves."""
    return influence.influence_scores(load(spark, folder, "friends"))


def friend_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten people for everyone to list next, found through the people they list already."""
    return influence.friend_suggestions(load(spark, folder, "friends"), load(spark, folder, "profiles"))


def visits_after_friendship(spark: SparkSession, folder: str) -> DataFrame:
    """Which friendships start with visits to the new friend's page within 30 days."""
    return timing.visits_after_friendship(load(spark, folder, "friends"), load(spark, folder, "access_logs"))


def newest_friend_at_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether people visit the page of the friend they listed last."""
    return timing.newest_friend_at_visit(load(spark, folder, "access_logs"), load(spark, folder, "friends"))


def busiest_moments(spark: SparkSession, folder: str) -> DataFrame:
    """The most people visiting at once on each day of the live feed, to plan capacity."""
    return timing.busiest_moments(load(spark, folder, "visit_feed"))


def rolling_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """People active within the last 28 days, for every day."""
    return timing.rolling_visitors(load(spark, folder, "access_logs"))


def _influence_sql(rounds: int = 20) -> str:
    steps = ["""WITH e AS MATERIALIZED (SELECT DISTINCT person_id AS u, my_friend AS v FROM friends WHERE person_id <> my_friend),
p AS MATERIALIZED (
  SELECT x.id, o.n AS lists, i.n AS listed_by, count(*) OVER () AS total
  FROM (SELECT person_id AS id FROM friends UNION SELECT my_friend FROM friends) x
  LEFT JOIN (SELECT u, count(*) AS n FROM e GROUP BY u) o ON o.u = x.id
  LEFT JOIN (SELECT v, count(*) AS n FROM e GROUP BY v) i ON i.v = x.id),
s0 AS MATERIALIZED (SELECT id, 1.0::DOUBLE / total AS score FROM p)"""]
    steps += [f"""s{k + 1} AS MATERIALIZED (
  SELECT p.id, 0.15 / p.total + 0.85 * (coalesce(r.s, 0) + coalesce(
           (SELECT sum(score) FROM s{k} JOIN p q USING (id) WHERE q.lists IS NULL), 0) / p.total) AS score
  FROM p LEFT JOIN (SELECT e.v, sum(s.score / q.lists) AS s FROM e JOIN s{k} s ON s.id = e.u JOIN p q ON q.id = e.u
                    GROUP BY e.v) r ON r.v = p.id)""" for k in range(rounds)]
    return ",\n".join(steps) + f"""
SELECT p.id AS person_id, s.score, coalesce(p.listed_by, 0) AS listed_by FROM p JOIN s{rounds} s USING (id)"""


INFLUENCE_SCORES_SQL = _influence_sql()

FRIEND_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT person_id AS p, my_friend AS f FROM friends WHERE person_id <> my_friend),
c AS (SELECT a.p, b.f AS c, count(*) AS shared_friends FROM e a JOIN e b ON b.p = a.f
      WHERE b.f <> a.p AND NOT EXISTS (SELECT 1 FROM e x WHERE x.p = a.p AND x.f = b.f) GROUP BY 1, 2),
r AS (SELECT c.p, row_number() OVER (PARTITION BY c.p ORDER BY shared_friends DESC, c.c) AS rank, c.c, t.name, shared_friends
      FROM c JOIN profiles t ON t.person_id = c.c)
SELECT p AS person_id, CAST(rank AS INTEGER) AS rank, c AS suggested_id, name, shared_friends FROM r WHERE rank <= 10
"""

VISITS_AFTER_FRIENDSHIP_SQL = """
SELECT f.friend_rel, f.person_id, f.my_friend, f.friendship_date, count(*) AS visits, min(v.access_time) AS first_visit
FROM friends f JOIN (SELECT DISTINCT access_id, by_who, what_page, access_time FROM access_logs) v
  ON v.by_who = f.person_id AND v.what_page = f.my_friend AND v.access_time >= f.friendship_date
 AND v.access_time < f.friendship_date + INTERVAL 30 DAY
GROUP BY ALL
"""

NEWEST_FRIEND_AT_VISIT_SQL = """
WITH v AS (SELECT DISTINCT access_id, by_who, what_page, access_time FROM access_logs),
d AS (SELECT person_id, friendship_date, max(friend_rel) AS friend_rel, max_by(my_friend, friend_rel) AS my_friend
      FROM friends WHERE friendship_date IS NOT NULL GROUP BY 1, 2)
SELECT v.access_id, v.by_who, v.what_page, v.access_time, d.friend_rel, d.my_friend, d.friendship_date,
       v.what_page = d.my_friend AS to_newest
FROM v ASOF LEFT JOIN d ON d.person_id = v.by_who AND CAST(v.access_time AS DATE) >= d.friendship_date
"""

BUSIEST_MOMENTS_SQL = """
WITH v AS (SELECT DISTINCT access_id, by_who, access_time FROM visit_feed),
g AS (SELECT *, lag(access_time) OVER (PARTITION BY by_who ORDER BY access_time) AS prev FROM v),
n AS (SELECT *, sum(CASE WHEN prev IS NULL OR access_time > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY by_who ORDER BY access_time ROWS UNBOUNDED PRECEDING) AS sid FROM g),
s AS (SELECT min(access_time) AS a, max(access_time) AS b FROM n GROUP BY by_who, sid),
p AS (SELECT CAST(d AS DATE) AS day, greatest(a, d) AS a, b
      FROM (SELECT a, b, unnest(generate_series(date_trunc('day', a), b, INTERVAL 1 DAY)) AS d FROM s)),
e AS (SELECT day, a AS moment, 1 AS change FROM p
      UNION ALL SELECT day, b + INTERVAL 1 MICROSECOND, -1 FROM p WHERE CAST(b AS DATE) = day),
t AS (SELECT day, moment, sum(sum(change)) OVER (PARTITION BY day ORDER BY moment) AS n FROM e GROUP BY day, moment)
SELECT day, CAST(max(n) AS BIGINT) AS peak_visitors, arg_min(moment, (-n, moment)) AS peak_at FROM t GROUP BY day
"""

ROLLING_VISITORS_SQL = """
WITH v AS (SELECT DISTINCT by_who, CAST(access_time AS DATE) AS day FROM access_logs)
SELECT d.day, count(DISTINCT v.by_who) AS visitors
FROM (SELECT DISTINCT day FROM v) d JOIN v ON v.day BETWEEN d.day - 27 AND d.day GROUP BY d.day
"""
