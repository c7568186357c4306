"""Social-network analytics over profiles, directed friendships and page visits.

A page's id is its owner's person id. Friendship rows are directed and never
made symmetric. Foreign keys may dangle: a friend or a visited page need not
have a profile, and a visitor need not either.

Every operator aggregates before it joins, so the joins see one row per key on
at least one side; hot keys (one page or visitor holding a large share of all
visits) are absorbed by partial aggregation and by adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowd_analytics.functions.columns import cutoff_instant, normalised
from crowd_analytics.functions.scan import in_even_tasks


def dedup_visits(access_logs: DataFrame) -> DataFrame:
    """One row per access_id; redelivered copies are identical in every column."""
    return in_even_tasks(access_logs, "access_id").dropDuplicates(["access_id"])


# --- the eight questions A-H, in both of their historical meanings -----------------


def people_by_nationality(profiles: DataFrame, nationality: str = "Grenada",
                          ignore_case: bool = True) -> DataFrame:
    """People of one nationality, with their hobby; equal rows are all kept.

    With ``ignore_case`` the stored nationality is trimmed of white space and
    compared without case; otherwise it must equal the text exactly.
    """
    if ignore_case:
        cond = normalised("nationality") == normalised(F.lit(nationality))
    else:
        cond = F.col("nationality") == F.lit(nationality)
    return profiles.filter(cond).select("name", "hobby")


def page_visit_counts(access_logs: DataFrame) -> DataFrame:
    """Visits per page (every row counting): what_page, access_count."""
    return access_logs.groupBy("what_page").agg(F.count(F.lit(1)).alias("access_count"))


def top_pages(access_logs: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """The k most visited pages with the owner's name and country code.

    Candidates are every visited page and every profile (count 0 when never
    visited); ties go to the lower page id. Details are null for a page
    without a profile.
    """
    order = [F.desc("access_count"), F.asc("person_id")]
    visited = (page_visit_counts(access_logs).withColumnRenamed("what_page", "person_id")
               .orderBy(*order).limit(k))
    # other profiles get a place only if fewer than k pages were visited at all
    unvisited = (profiles.select("person_id").join(F.broadcast(visited), "person_id", "left_anti")
                 .orderBy("person_id").limit(k).withColumn("access_count", F.lit(0).cast("bigint")))
    top = visited.unionByName(unvisited).orderBy(*order).limit(k)
    owners = profiles.select("person_id", "name", "country_code").join(
        F.broadcast(top.select("person_id")), "person_id", "left_semi")
    return top.join(F.broadcast(owners), "person_id", "left").orderBy(*order)


def top_page_owners(access_logs: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """Owners of the k most visited pages, the cut made before the join.

    Taken pages without a profile are lost, so fewer than k rows may return.
    The k-row side is broadcast, so the profile table is scanned, not shuffled.
    """
    top = (page_visit_counts(access_logs)
           .orderBy(F.desc("access_count"), F.asc("what_page")).limit(k)
           .select(F.col("what_page").alias("person_id")))
    return (profiles.join(F.broadcast(top), "person_id", "left_semi")
            .select("person_id", "name", "nationality"))


def people_per_country(profiles: DataFrame) -> DataFrame:
    """Profiles per dialling code; a null code forms its own row."""
    return profiles.groupBy("country_code").agg(F.count(F.lit(1)).alias("people"))


def access_counts(access_logs: DataFrame) -> DataFrame:
    """Visits made by each visitor, every row counting."""
    return (access_logs.groupBy(F.col("by_who").alias("person_id"))
            .agg(F.count(F.lit(1)).alias("access_count")))


def connectedness(profiles: DataFrame, friends: DataFrame) -> DataFrame:
    """For every profile, the number of friendship rows naming it as the friend."""
    incoming = (friends.groupBy(F.col("my_friend").alias("person_id"))
                .agg(F.count(F.lit(1)).alias("in_degree")))
    return (profiles.select("person_id").join(incoming, "person_id", "left")
            .select("person_id", F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree")))


def favorites(access_logs: DataFrame) -> DataFrame:
    """Per visitor, all visits and the exact number of distinct pages."""
    return (access_logs.groupBy(F.col("by_who").alias("person_id"))
            .agg(F.count(F.lit(1)).alias("total_accesses"),
                 F.count_distinct("what_page").alias("distinct_pages")))


def unvisited_friends(profiles: DataFrame, friends: DataFrame, access_logs: DataFrame) -> DataFrame:
    """Profiles with at least one listed friend whose page they never visited."""
    pairs = friends.select("person_id", "my_friend").distinct()
    visited = access_logs.select(F.col("by_who").alias("person_id"),
                                 F.col("what_page").alias("my_friend")).distinct()
    missing = pairs.join(visited, ["person_id", "my_friend"], "left_anti").select("person_id")
    return profiles.join(missing, "person_id", "left_semi").select("person_id", "name")


def silent_friends(profiles: DataFrame, friends: DataFrame, access_logs: DataFrame) -> DataFrame:
    """One row per friendship row whose friend never visited any page.

    The lister must have a profile; repeated friendship rows repeat the row.
    """
    visitors = access_logs.select(F.col("by_who").alias("my_friend")).distinct()
    silent = friends.join(visitors, "my_friend", "left_anti").select("person_id")
    return silent.join(profiles.select("person_id", "name"), "person_id", "inner")


def inactive_people(profiles: DataFrame, activity: DataFrame, person_col: str, time_col: str,
                    as_of=None, days: int = 14) -> DataFrame:
    """Profiles with no activity at or after ``as_of - days``.

    ``activity`` is any table of (person, time); dates are compared as the
    midnight that starts them, future times count as activity, null times
    never do. ``as_of`` defaults to the query's start time.
    """
    cutoff = cutoff_instant(as_of, days)
    active = (activity.filter(F.col(time_col).cast("timestamp_ntz") >= cutoff)
              .select(F.col(person_col).alias("person_id")).distinct())
    return profiles.join(active, "person_id", "left_anti").select("person_id", "name")


def inactive_by_friendship(profiles: DataFrame, friends: DataFrame, as_of=None,
                           days: int = 14) -> DataFrame:
    """Profiles that listed no friend dated within the last ``days`` days."""
    return inactive_people(profiles, friends, "person_id", "friendship_date", as_of, days)


def inactive_by_access(profiles: DataFrame, access_logs: DataFrame, as_of=None,
                       days: int = 14) -> DataFrame:
    """Profiles that visited no page within the last ``days`` days."""
    return inactive_people(profiles, access_logs, "by_who", "access_time", as_of, days)


def stale_visitors(access_logs: DataFrame, profiles: DataFrame, as_of=None,
                   days: int = 14) -> DataFrame:
    """Distinct visitors with any visit strictly before the cutoff; name null without a profile."""
    cutoff = cutoff_instant(as_of, days)
    old = (access_logs.filter(F.col("access_time") < cutoff)
           .select(F.col("by_who").alias("person_id")).distinct())
    return old.join(profiles.select("person_id", "name"), "person_id", "left")


def out_degrees(friends: DataFrame) -> DataFrame:
    """Friendship rows per lister: person_id, friend_count."""
    return friends.groupBy("person_id").agg(F.count(F.lit(1)).alias("friend_count"))


def friend_counts(profiles: DataFrame, friends: DataFrame) -> DataFrame:
    """Friends listed by everyone with a profile or an edge; 'Unknown' without a profile."""
    known = profiles.select("person_id", "name", F.lit(True).alias("_profile"))
    return (out_degrees(friends).join(known, "person_id", "full")
            .select("person_id",
                    F.when(F.col("_profile"), F.col("name")).otherwise(F.lit("Unknown")).alias("name"),
                    F.coalesce("friend_count", F.lit(0)).cast("bigint").alias("friend_count")))


def popular_people(profiles: DataFrame, friends: DataFrame) -> DataFrame:
    """Listers with strictly more friends than the mean over everyone listing any.

    The comparison ``n > total / listers`` is made as ``n * listers > total`` in
    whole numbers, with both totals taken by scalar subqueries, so no rounding
    can move a person across the line and no row is joined to every other.
    """
    deg = out_degrees(friends)
    totals = deg.select(F.struct(F.count(F.lit(1)).alias("listers"),
                                 F.sum("friend_count").alias("edges"))).scalar()
    above = deg.filter(F.col("friend_count") * totals["listers"] > totals["edges"])
    return (above.join(profiles.select("person_id", "name"), "person_id", "left")
            .select("person_id", "name", "friend_count"))


# --- reports built on the same tables -----------------------------------------------


def approx_distinct_pages(access_logs: DataFrame, precision: int = 12) -> DataFrame:
    """Per visitor, a sketch's estimate of distinct pages; copies never change it.

    The sketch keeps the pages of quiet visitors one by one, so small counts are
    right, and turns into ``2 ** precision`` registers for busy ones.
    """
    return (access_logs.groupBy(F.col("by_who").alias("person_id"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("what_page", precision)).cast("bigint").alias("approx_pages")))


def page_visit_quantiles(access_logs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of visits per visited page."""
    per_page = dedup_visits(access_logs).groupBy("what_page").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per_page.agg(F.count(F.lit(1)).alias("pages"), q.alias("q")).select(
        "pages",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"))


def top_pages_per_country(access_logs: DataFrame, profiles: DataFrame, k: int = 3) -> DataFrame:
    """For each visitor country code, its k most visited pages.

    Visits are first counted per (visitor, page), joined to the visitor's
    country, then summed per (country, page). The per-country ranking uses
    ``row_number() <= k``, which Spark turns into a group limit applied before
    the shuffle, so a country with very many pages never sends them all to
    one task.
    """
    pair = (dedup_visits(access_logs).groupBy("by_who", "what_page")
            .agg(F.count(F.lit(1)).alias("n")))
    codes = profiles.select(F.col("person_id").alias("by_who"), "country_code") \
        .filter(F.col("country_code").isNotNull())
    per_code = (pair.join(codes, "by_who", "inner")
                .groupBy("country_code", F.col("what_page").alias("page_id"))
                .agg(F.sum("n").cast("bigint").alias("visits")))
    w = Window.partitionBy("country_code").orderBy(F.desc("visits"), F.asc("page_id"))
    return (per_code.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("country_code", F.col("rank").cast("int").alias("rank"), "page_id", "visits"))


def daily_visits(access_logs: DataFrame) -> DataFrame:
    """Visits, distinct visitors and distinct pages per calendar day."""
    return (dedup_visits(access_logs)
            .groupBy(F.to_date("access_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_distinct("by_who").alias("visitors"),
                 F.count_distinct("what_page").alias("pages")))


def page_report(access_logs: DataFrame, profiles: DataFrame, friends: DataFrame) -> DataFrame:
    """Per page (profile or visited page): visits, visitors, incoming friendships, owner, last visit."""
    visits = (dedup_visits(access_logs).groupBy(F.col("what_page").alias("page_id"))
              .agg(F.count(F.lit(1)).alias("visits"),
                   F.count_distinct("by_who").alias("visitors"),
                   F.max("access_time").alias("last_visit")))
    incoming = (friends.groupBy(F.col("my_friend").alias("page_id"))
                .agg(F.count(F.lit(1)).alias("in_degree")))
    owners = profiles.select(F.col("person_id").alias("page_id"),
                             F.col("name").alias("owner_name"), "nationality")
    zero = F.lit(0).cast("bigint")
    return (visits.join(owners, "page_id", "full").join(incoming, "page_id", "left")
            .select("page_id",
                    F.coalesce("visits", zero).alias("visits"),
                    F.coalesce("visitors", zero).alias("visitors"),
                    F.coalesce("in_degree", zero).alias("in_degree"),
                    "owner_name", "nationality", "last_visit"))


def person_activity_summary(profiles: DataFrame, friends: DataFrame, access_logs: DataFrame,
                            as_of="2024-12-15 00:00:00", days: int = 14) -> DataFrame:
    """Per profile: friends listed, times listed, visits, pages, last visit and inactivity."""
    cutoff = cutoff_instant(as_of, days)
    out_deg = friends.groupBy("person_id").agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = (friends.groupBy(F.col("my_friend").alias("person_id"))
              .agg(F.count(F.lit(1)).alias("in_degree")))
    made = (dedup_visits(access_logs).groupBy(F.col("by_who").alias("person_id"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_distinct("what_page").alias("pages"),
                 F.max("access_time").alias("last_visit"),
                 F.max(F.col("access_time") >= cutoff).alias("_recent")))
    zero = F.lit(0).cast("bigint")
    return (profiles.select("person_id")
            .join(out_deg, "person_id", "left")
            .join(in_deg, "person_id", "left")
            .join(made, "person_id", "left")
            .select("person_id",
                    F.coalesce("out_degree", zero).alias("out_degree"),
                    F.coalesce("in_degree", zero).alias("in_degree"),
                    F.coalesce("visits", zero).alias("visits"),
                    F.coalesce("pages", zero).alias("pages"),
                    "last_visit",
                    (~F.coalesce("_recent", F.lit(False))).alias("inactive")))


def visits_by_nationality(access_logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Visits and distinct visitors per normalised visitor nationality (null included).

    Visits are counted per visitor before the profile join, so the join and
    the final grouping see one row per visitor, however active.
    """
    per_visitor = (dedup_visits(access_logs).groupBy("by_who")
                   .agg(F.count(F.lit(1)).alias("n")))
    nat = profiles.select(F.col("person_id").alias("by_who"),
                          normalised("nationality").alias("nationality"))
    return (per_visitor.join(nat, "by_who", "left")
            .groupBy("nationality")
            .agg(F.sum("n").cast("bigint").alias("visits"),
                 F.count(F.lit(1)).alias("visitors")))


def mutual_friendships(friends: DataFrame) -> DataFrame:
    """Unordered pairs a < b where each lists the other; since = later of the two first dates."""
    directed = (friends.filter(F.col("person_id") != F.col("my_friend"))
                .groupBy("person_id", "my_friend")
                .agg(F.min("friendship_date").alias("first_date")))
    forward = directed.filter(F.col("person_id") < F.col("my_friend")).select(
        F.col("person_id").alias("person_a"), F.col("my_friend").alias("person_b"),
        F.col("first_date").alias("d_ab"))
    backward = directed.filter(F.col("person_id") > F.col("my_friend")).select(
        F.col("my_friend").alias("person_a"), F.col("person_id").alias("person_b"),
        F.col("first_date").alias("d_ba"))
    both = forward.join(backward, ["person_a", "person_b"], "inner")
    since = F.when(F.col("d_ab").isNull() | F.col("d_ba").isNull(), F.lit(None).cast("date")) \
        .otherwise(F.greatest("d_ab", "d_ba"))
    return both.select("person_a", "person_b", since.alias("since"))


def access_type_mix(access_logs: DataFrame) -> DataFrame:
    """Visits, distinct visitors and distinct pages per access type.

    The type is trimmed and lower-cased, so 'Reacted' and ' reacted' fall in
    one row; a missing type forms its own row.
    """
    sides = F.array(F.struct(F.lit(True).alias("visitor"), F.col("by_who").alias("id")),
                    F.struct(F.lit(False).alias("visitor"), F.col("what_page").alias("id")))
    ids = dedup_visits(access_logs).select(normalised("access_type").alias("access_type"), F.inline(sides))
    keys = ["access_type", "visitor", "id"]
    times = in_even_tasks(ids, *keys, rows=2 * access_logs.count()).groupBy(keys).agg(F.count(F.lit(1)).alias("times"))
    return times.groupBy("access_type").agg(
        F.sum(F.when(F.col("visitor"), F.col("times")).otherwise(0)).alias("visits"),
        F.count(F.when(F.col("visitor"), F.col("id"))).alias("visitors"),
        F.count(F.when(~F.col("visitor"), F.col("id"))).alias("pages"))


def relation_kinds(friends: DataFrame) -> DataFrame:
    """Friendship rows, distinct listers and distinct friends per normalised relation description."""
    return (friends.groupBy(normalised("description").alias("description"))
            .agg(F.count(F.lit(1)).alias("edges"),
                 F.count_distinct("person_id").alias("listers"),
                 F.count_distinct("my_friend").alias("befriended")))


def friendship_reciprocity(friends: DataFrame) -> DataFrame:
    """Per lister: distinct friends listed (self excluded), how many list them back, and the share.

    Each direction is reduced to distinct (lister, friend) pairs first; the
    reverse check is a semi-join on both ids, so no pair is ever multiplied.
    """
    pairs = (friends.filter(F.col("person_id") != F.col("my_friend"))
             .select("person_id", "my_friend").distinct())
    reverse = pairs.select(F.col("my_friend").alias("person_id"), F.col("person_id").alias("my_friend"))
    back = (pairs.join(reverse, ["person_id", "my_friend"], "left_semi")
            .groupBy("person_id").agg(F.count(F.lit(1)).alias("listed_back")))
    listed = pairs.groupBy("person_id").agg(F.count(F.lit(1)).alias("friends_listed"))
    return (listed.join(back, "person_id", "left")
            .select("person_id", "friends_listed",
                    F.coalesce("listed_back", F.lit(0)).cast("bigint").alias("listed_back"))
            .withColumn("share", F.col("listed_back").cast("double") / F.col("friends_listed").cast("double")))


def visitor_retention(access_logs: DataFrame) -> DataFrame:
    """Monthly cohorts: visitors whose first visit fell in a month, and how many visit in each later month.

    Visits are first reduced to distinct (visitor, month) pairs, so the one
    join (to each visitor's first month) sees one row per active visitor-month
    however many visits lie behind it. ``months_after`` 0 is the cohort itself.
    """
    month = F.trunc(F.to_date("access_time"), "month")
    active = access_logs.select("by_who", month.alias("month")).distinct()
    first = active.groupBy("by_who").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (active.join(first, "by_who", "inner")
              .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("visitors")))
    after = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month"))
    return (counts.join(sizes, "cohort_month", "inner")
            .select("cohort_month", "month", after.cast("int").alias("months_after"), "visitors", "cohort_size",
                    (F.col("visitors").cast("double") / F.col("cohort_size").cast("double")).alias("share")))
