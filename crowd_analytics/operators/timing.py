"""Questions that match visits and friendships in time, and count who is active at once.

Ranges of time are met by buckets, running values are carried over from one stretch of time to the next (see
``functions.scan``), and nothing is compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowd_analytics.functions.scan import running_agg
from crowd_analytics.operators.sessions import visitor_sessions
from crowd_analytics.operators.social import dedup_visits


def _day_number(day: Column) -> Column:
    return F.datediff(day, F.lit("1970-01-01").cast("date"))


def visits_after_friendship(friends: DataFrame, access_logs: DataFrame, days: int = 30) -> DataFrame:
    """Visits of a person to a friend's page within ``days`` days of the friendship, and the first of them.

    Visits are counted per person, page and day before they meet the friendships. A day falls into one
    stretch of ``days`` days, and a friendship looks at the two stretches that its days can lie in.
    """
    day = F.to_date("access_time")
    daily = (dedup_visits(access_logs.select("access_id", "by_who", "what_page", "access_time"))
             .groupBy(F.col("by_who").alias("person_id"), F.col("what_page").alias("my_friend"), day.alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("access_time").alias("first"))
             .withColumn("stretch", F.floor(_day_number(F.col("day")) / days)))
    start = F.floor(_day_number(F.col("friendship_date")) / days)
    begun = (friends.filter(F.col("friendship_date").isNotNull())
             .select("friend_rel", "person_id", "my_friend", "friendship_date", F.explode(F.array(start, start + 1)).alias("stretch")))
    soon = F.datediff("day", "friendship_date").between(0, days - 1)
    return (begun.join(daily, ["person_id", "my_friend", "stretch"]).filter(soon)
            .groupBy("friend_rel", "person_id", "my_friend", "friendship_date")
            .agg(F.sum("n").alias("visits"), F.min("first").alias("first_visit")))


def newest_friend_at_visit(access_logs: DataFrame, friends: DataFrame) -> DataFrame:
    """Every visit with the latest friendship that the visitor had by that day (ties: the greatest friend_rel).

    Friendships and visits of a person share one line of days. The newest friendship so far is a running
    maximum along it, carried from month to month, so a visitor with most of the visits is spread over tasks.
    """
    newest = F.struct("friendship_date", "friend_rel", "my_friend")
    visits = (dedup_visits(access_logs.select("access_id", "by_who", "what_page", "access_time"))
              .withColumn("day", F.to_date("access_time")).withColumn("is_visit", F.lit(True)))
    begun = (friends.filter(F.col("friendship_date").isNotNull())
             .select(F.col("person_id").alias("by_who"), F.col("friendship_date").alias("day"), F.lit(False).alias("is_visit"),
                     newest.alias("friendship")))
    line = visits.unionByName(begun, allowMissingColumns=True)
    month = F.year("day") * 12 + F.month("day")
    found = running_agg(line, ["by_who"], ["day", "is_visit"], month, "friendship", "newest", kind="max").filter("is_visit")
    return found.select("access_id", "by_who", "what_page", "access_time", "newest.friend_rel", "newest.my_friend",
                        "newest.friendship_date", (F.col("what_page") == F.col("newest.my_friend")).alias("to_newest"))


def busiest_moments(visits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """For each day the greatest number of sessions open at once, and the first instant with so many.

    Sessions are cut at midnight. Their starts and ends are changes of a running total, which is added up in
    stretches of ten minutes and carried from one to the next.
    """
    tick = F.expr("INTERVAL '0.000001' SECOND")
    days = F.explode(F.sequence(F.to_date("session_start"), F.to_date("session_end")))
    pieces = visitor_sessions(visits, gap_minutes).select("session_start", "session_end", days.alias("day"))
    opens = pieces.select("day", F.greatest("session_start", F.col("day").cast("timestamp_ntz")).alias("at"), F.lit(1).alias("change"))
    # a session is still open at its last instant; one that goes on past midnight needs no end on this day
    closes = (pieces.filter(F.to_date("session_end") == F.col("day"))
              .select("day", (F.col("session_end") + tick).alias("at"), F.lit(-1).alias("change")))
    changes = opens.union(closes).groupBy("day", "at").agg(F.sum("change").alias("change"))
    since_midnight = F.expr("timestampdiff(MICROSECOND, CAST(day AS TIMESTAMP_NTZ), at)")
    totals = running_agg(changes, ["day"], ["at"], F.floor(since_midnight / 600_000_000), "change", "open", kind="sum")
    best = F.max(F.struct("open", (-since_midnight).alias("early"), "at"))
    return totals.groupBy("day").agg(best.alias("best")).select(
        "day", F.col("best.open").alias("peak_visitors"), F.col("best.at").alias("peak_at"))


def rolling_visitors(access_logs: DataFrame, days: int = 28) -> DataFrame:
    """For each day with a visit, how many different people visited on it or in the days before, ``days`` in all.

    The numbers are exact. A person counts from the day of a visit until they visit again or ``days`` days have
    passed, so each visiting day adds one start and one end, and a running total over the days does the rest.
    """
    active = access_logs.select("by_who", F.to_date("access_time").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("by_who").orderBy("day"))
    spans = active.select("day", F.least(F.date_add("day", days), following).alias("until"))
    changes = (spans.select("day", F.lit(1).alias("change"), F.lit(1).alias("seen"))
               .union(spans.select("until", F.lit(-1), F.lit(0)))
               .groupBy("day").agg(F.sum("change").alias("change"), F.max("seen").alias("seen"), F.lit(0).alias("log")))
    totals = running_agg(changes, ["log"], ["day"], F.year("day"), "change", "visitors", kind="sum")
    return totals.filter("seen = 1").select("day", "visitors")
