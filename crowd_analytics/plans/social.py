"""Social-network jobs: read profiles, friends and access_logs from a folder and
answer one question each. The SQL constants state the same answers in plain
SQL over tables registered under their own names; the tests compare them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowd_analytics.operators import social
from crowd_analytics.sources.tables import load

AS_OF = "2024-12-15 00:00:00"


def people_by_nationality(spark: SparkSession, folder: str) -> DataFrame:
    return social.people_by_nationality(load(spark, folder, "profiles"), "Grenada", ignore_case=True)


def people_by_nationality_exact(spark: SparkSession, folder: str) -> DataFrame:
    return social.people_by_nationality(load(spark, folder, "profiles"), "Grenada", ignore_case=False)


def top_pages(spark: SparkSession, folder: str) -> DataFrame:
    return social.top_pages(load(spark, folder, "access_logs"), load(spark, folder, "profiles"), k=10)


def top_page_owners(spark: SparkSession, folder: str) -> DataFrame:
    return social.top_page_owners(load(spark, folder, "access_logs"), load(spark, folder, "profiles"), k=10)


def people_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return social.people_per_country(load(spark, folder, "profiles"))


def access_counts(spark: SparkSession, folder: str) -> DataFrame:
    return social.access_counts(load(spark, folder, "access_logs"))


def connectedness(spark: SparkSession, folder: str) -> DataFrame:
    return social.connectedness(load(spark, folder, "profiles"), load(spark, folder, "friends"))


def favorites(spark: SparkSession, folder: str) -> DataFrame:
    return social.favorites(load(spark, folder, "access_logs"))


def unvisited_friends(spark: SparkSession, folder: str) -> DataFrame:
    return social.unvisited_friends(load(spark, folder, "profiles"), load(spark, folder, "friends"),
                                    load(spark, folder, "access_logs"))


def silent_friends(spark: SparkSession, folder: str) -> DataFrame:
    return social.silent_friends(load(spark, folder, "profiles"), load(spark, folder, "friends"),
                                 load(spark, folder, "access_logs"))


def inactive_people(spark: SparkSession, folder: str) -> DataFrame:
    return social.inactive_by_friendship(load(spark, folder, "profiles"), load(spark, folder, "friends"),
                                         as_of=AS_OF, days=14)


def inactive_people_by_access(spark: SparkSession, folder: str) -> DataFrame:
    return social.inactive_by_access(load(spark, folder, "profiles"), load(spark, folder, "access_logs"),
                                     as_of=AS_OF, days=14)


def stale_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return social.stale_visitors(load(spark, folder, "access_logs"), load(spark, folder, "profiles"),
                                 as_of=AS_OF, days=14)


def friend_counts(spark: SparkSession, folder: str) -> DataFrame:
    return social.friend_counts(load(spark, folder, "profiles"), load(spark, folder, "friends"))


def popular_people(spark: SparkSession, folder: str) -> DataFrame:
    return social.popular_people(load(spark, folder, "profiles"), load(spark, folder, "friends"))


def approx_distinct_pages(spark: SparkSession, folder: str) -> DataFrame:
    return social.approx_distinct_pages(load(spark, folder, "access_logs"))


def page_visit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return social.page_visit_quantiles(load(spark, folder, "access_logs"))


def top_pages_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return social.top_pages_per_country(load(spark, folder, "access_logs"), load(spark, folder, "profiles"))


def daily_visits(spark: SparkSession, folder: str) -> DataFrame:
    return social.daily_visits(load(spark, folder, "access_logs"))


def page_report(spark: SparkSession, folder: str) -> DataFrame:
    return social.page_report(load(spark, folder, "access_logs"), load(spark, folder, "profiles"),
                              load(spark, folder, "friends"))


def person_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return social.person_activity_summary(load(spark, folder, "profiles"), load(spark, folder, "friends"),
                                          load(spark, folder, "access_logs"), as_of=AS_OF, days=14)


def visits_by_nationality(spark: SparkSession, folder: str) -> DataFrame:
    return social.visits_by_nationality(load(spark, folder, "access_logs"), load(spark, folder, "profiles"))


def mutual_friendships(spark: SparkSession, folder: str) -> DataFrame:
    return social.mutual_friendships(load(spark, folder, "friends"))


def access_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return social.access_type_mix(load(spark, folder, "access_logs"))


def relation_kinds(spark: SparkSession, folder: str) -> DataFrame:
    return social.relation_kinds(load(spark, folder, "friends"))


def friendship_reciprocity(spark: SparkSession, folder: str) -> DataFrame:
    return social.friendship_reciprocity(load(spark, folder, "friends"))


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    return social.visitor_retention(load(spark, folder, "access_logs"))


# --- the same answers in SQL (DuckDB dialect), used by the tests -------------------------

PEOPLE_BY_NATIONALITY_SQL = """
SELECT name, hobby FROM profiles
WHERE lower(regexp_replace(nationality, '^\\s+|\\s+$', '', 'g')) = 'grenada'
"""

PEOPLE_BY_NATIONALITY_EXACT_SQL = """
SELECT name, hobby FROM profiles WHERE nationality = 'Grenada'
"""

TOP_PAGES_SQL = """
WITH counts AS (SELECT what_page AS person_id, count(*) AS n FROM access_logs GROUP BY 1),
cand AS (
  SELECT coalesce(c.person_id, p.person_id) AS person_id, coalesce(c.n, 0) AS access_count,
         p.name, p.country_code
  FROM counts c FULL OUTER JOIN profiles p ON c.person_id = p.person_id)
SELECT person_id, CAST(access_count AS BIGINT) AS access_count, name, country_code
FROM cand ORDER BY access_count DESC, person_id ASC LIMIT 10
"""

TOP_PAGE_OWNERS_SQL = """
WITH top AS (SELECT what_page, count(*) AS n FROM access_logs GROUP BY 1
             ORDER BY n DESC, what_page ASC LIMIT 10)
SELECT p.person_id, p.name, p.nationality FROM profiles p JOIN top t ON p.person_id = t.what_page
"""

PEOPLE_PER_COUNTRY_SQL = """
SELECT country_code, CAST(count(*) AS BIGINT) AS people FROM profiles GROUP BY 1
"""

ACCESS_COUNTS_SQL = """
SELECT by_who AS person_id, CAST(count(*) AS BIGINT) AS access_count FROM access_logs GROUP BY 1
"""

CONNECTEDNESS_SQL = """
SELECT p.person_id, CAST(coalesce(f.n, 0) AS BIGINT) AS in_degree
FROM profiles p LEFT JOIN (SELECT my_friend, count(*) AS n FROM friends GROUP BY 1) f
  ON p.person_id = f.my_friend
"""

FAVORITES_SQL = """
SELECT by_who AS person_id, CAST(count(*) AS BIGINT) AS total_accesses,
       CAST(count(DISTINCT what_page) AS BIGINT) AS distinct_pages
FROM access_logs GROUP BY 1
"""

UNVISITED_FRIENDS_SQL = """
SELECT p.person_id, p.name FROM profiles p
WHERE EXISTS (
  SELECT 1 FROM friends f
  WHERE f.person_id = p.person_id
    AND NOT EXISTS (SELECT 1 FROM access_logs a
                    WHERE a.by_who = f.person_id AND a.what_page = f.my_friend))
"""

SILENT_FRIENDS_SQL = """
SELECT p.person_id, p.name
FROM friends f JOIN profiles p ON f.person_id = p.person_id
WHERE NOT EXISTS (SELECT 1 FROM access_logs a WHERE a.by_who = f.my_friend)
"""

INACTIVE_PEOPLE_SQL = """
SELECT p.person_id, p.name FROM profiles p
WHERE NOT EXISTS (SELECT 1 FROM friends f WHERE f.person_id = p.person_id
                  AND CAST(f.friendship_date AS TIMESTAMP) >= TIMESTAMP '2024-12-01 00:00:00')
"""

INACTIVE_PEOPLE_BY_ACCESS_SQL = """
SELECT p.person_id, p.name FROM profiles p
WHERE NOT EXISTS (SELECT 1 FROM access_logs a WHERE a.by_who = p.person_id
                  AND a.access_time >= TIMESTAMP '2024-12-01 00:00:00')
"""

STALE_VISITORS_SQL = """
SELECT v.person_id, p.name
FROM (SELECT DISTINCT by_who AS person_id FROM access_logs
      WHERE access_time < TIMESTAMP '2024-12-01 00:00:00') v
LEFT JOIN profiles p ON p.person_id = v.person_id
"""

FRIEND_COUNTS_SQL = """
WITH deg AS (SELECT person_id, count(*) AS n FROM friends GROUP BY 1)
SELECT coalesce(p.person_id, d.person_id) AS person_id,
       CASE WHEN p.person_id IS NULL THEN 'Unknown' ELSE p.name END AS name,
       CAST(coalesce(d.n, 0) AS BIGINT) AS friend_count
FROM profiles p FULL OUTER JOIN deg d ON p.person_id = d.person_id
"""

POPULAR_PEOPLE_SQL = """
WITH deg AS (SELECT person_id, count(*) AS n FROM friends GROUP BY 1)
SELECT d.person_id, p.name, CAST(d.n AS BIGINT) AS friend_count
FROM deg d LEFT JOIN profiles p ON p.person_id = d.person_id
WHERE d.n * (SELECT count(*) FROM deg) > (SELECT sum(n) FROM deg)
"""

DAILY_VISITS_SQL = """
WITH v AS (SELECT DISTINCT * FROM access_logs)
SELECT CAST(access_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS visits,
       CAST(count(DISTINCT by_who) AS BIGINT) AS visitors,
       CAST(count(DISTINCT what_page) AS BIGINT) AS pages
FROM v GROUP BY 1
"""

TOP_PAGES_PER_COUNTRY_SQL = """
WITH v AS (SELECT DISTINCT * FROM access_logs),
per AS (SELECT p.country_code, v.what_page AS page_id, count(*) AS visits
        FROM v JOIN profiles p ON p.person_id = v.by_who
        WHERE p.country_code IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY visits DESC, page_id) AS rank
      FROM per)
SELECT country_code, CAST(rank AS INTEGER) AS rank, page_id, CAST(visits AS BIGINT) AS visits
FROM r WHERE rank <= 3
"""

PAGE_REPORT_SQL = """
WITH v AS (SELECT DISTINCT * FROM access_logs),
vis AS (SELECT what_page AS page_id, count(*) AS visits, count(DISTINCT by_who) AS visitors,
               max(access_time) AS last_visit FROM v GROUP BY 1),
inc AS (SELECT my_friend AS page_id, count(*) AS n FROM friends GROUP BY 1),
pages AS (SELECT person_id AS page_id FROM profiles UNION SELECT what_page FROM access_logs)
SELECT g.page_id, CAST(coalesce(vis.visits, 0) AS BIGINT) AS visits,
       CAST(coalesce(vis.visitors, 0) AS BIGINT) AS visitors,
       CAST(coalesce(inc.n, 0) AS BIGINT) AS in_degree,
       p.name AS owner_name, p.nationality, vis.last_visit
FROM pages g LEFT JOIN vis ON vis.page_id = g.page_id
LEFT JOIN inc ON inc.page_id = g.page_id
LEFT JOIN profiles p ON p.person_id = g.page_id
"""

PERSON_ACTIVITY_SUMMARY_SQL = """
WITH v AS (SELECT DISTINCT * FROM access_logs),
o AS (SELECT person_id, count(*) AS n FROM friends GROUP BY 1),
i AS (SELECT my_friend AS person_id, count(*) AS n FROM friends GROUP BY 1),
m AS (SELECT by_who AS person_id, count(*) AS visits, count(DISTINCT what_page) AS pages,
             max(access_time) AS last_visit,
             bool_or(access_time >= TIMESTAMP '2024-12-01 00:00:00') AS recent
      FROM v GROUP BY 1)
SELECT p.person_id, CAST(coalesce(o.n, 0) AS BIGINT) AS out_degree,
       CAST(coalesce(i.n, 0) AS BIGINT) AS in_degree,
       CAST(coalesce(m.visits, 0) AS BIGINT) AS visits,
       CAST(coalesce(m.pages, 0) AS BIGINT) AS pages, m.last_visit,
       NOT coalesce(m.recent, false) AS inactive
FROM profiles p LEFT JOIN o ON o.person_id = p.person_id
LEFT JOIN i ON i.person_id = p.person_id LEFT JOIN m ON m.person_id = p.person_id
"""

VISITS_BY_NATIONALITY_SQL = """
WITH v AS (SELECT DISTINCT * FROM access_logs)
SELECT lower(regexp_replace(p.nationality, '^\\s+|\\s+$', '', 'g')) AS nationality,
       CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT v.by_who) AS BIGINT) AS visitors
FROM v LEFT JOIN profiles p ON p.person_id = v.by_who GROUP BY 1
"""

MUTUAL_FRIENDSHIPS_SQL = """
WITH d AS (SELECT person_id, my_friend, min(friendship_date) AS fd FROM friends
           WHERE person_id <> my_friend GROUP BY 1, 2)
SELECT a.person_id AS person_a, a.my_friend AS person_b,
       CASE WHEN a.fd IS NULL OR b.fd IS NULL THEN NULL ELSE greatest(a.fd, b.fd) END AS since
FROM d a JOIN d b ON a.person_id = b.my_friend AND a.my_friend = b.person_id
WHERE a.person_id < a.my_friend
"""

ACCESS_TYPE_MIX_SQL = """
WITH v AS (SELECT DISTINCT * FROM access_logs)
SELECT lower(regexp_replace(access_type, '^\\s+|\\s+$', '', 'g')) AS access_type,
       CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT by_who) AS BIGINT) AS visitors,
       CAST(count(DISTINCT what_page) AS BIGINT) AS pages
FROM v GROUP BY 1
"""

RELATION_KINDS_SQL = """
SELECT lower(regexp_replace(description, '^\\s+|\\s+$', '', 'g')) AS description,
       CAST(count(*) AS BIGINT) AS edges, CAST(count(DISTINCT person_id) AS BIGINT) AS listers,
       CAST(count(DISTINCT my_friend) AS BIGINT) AS befriended
FROM friends GROUP BY 1
"""

FRIENDSHIP_RECIPROCITY_SQL = """
WITH p AS (SELECT DISTINCT person_id, my_friend FROM friends WHERE person_id <> my_friend)
SELECT a.person_id, CAST(count(*) AS BIGINT) AS friends_listed,
       CAST(count(b.person_id) AS BIGINT) AS listed_back,
       CAST(count(b.person_id) AS DOUBLE) / count(*) AS share
FROM p a LEFT JOIN p b ON b.person_id = a.my_friend AND b.my_friend = a.person_id
GROUP BY 1
"""

VISITOR_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT by_who, CAST(date_trunc('month', access_time) AS DATE) AS month FROM access_logs),
f AS (SELECT by_who, min(month) AS cohort_month FROM a GROUP BY 1),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
c AS (SELECT f.cohort_month, a.month, count(*) AS visitors FROM a JOIN f USING (by_who) GROUP BY 1, 2)
SELECT c.cohort_month, c.month,
       CAST((year(c.month) - year(c.cohort_month)) * 12 + month(c.month) - month(c.cohort_month) AS INTEGER)
         AS months_after,
       CAST(c.visitors AS BIGINT) AS visitors, CAST(z.cohort_size AS BIGINT) AS cohort_size,
       CAST(c.visitors AS DOUBLE) / z.cohort_size AS share
FROM c JOIN z USING (cohort_month)
"""
