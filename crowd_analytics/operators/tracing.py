"""Contact tracing at a seated event: who is sick, and who sat with them.

People are never joined to people. Every question first reduces the sick or
reported side to distinct table ids (one row per table), then semi-joins the
attendee list against it, so the work stays linear in the attendees even when
one table (a main hall) seats a large share of everyone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowd_analytics.functions.columns import normalised


def _is_sick(col: str = "test"):
    """True exactly when the test text is 'sick'; false for null and other spellings."""
    return F.col(col).eqNullSafe(F.lit("sick"))


def split_disclosure(attendees: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The published roster (no test column) and the disclosed sick list (id, test)."""
    roster = attendees.select("id", "name", "table_id")
    reports = attendees.filter(_is_sick()).select("id", "test")
    return roster, reports


def sick_attendees(attendees: DataFrame) -> DataFrame:
    """Attendee rows whose test is exactly 'sick'; repeated rows stay repeated."""
    return attendees.filter(_is_sick()).select("id", "name", "table_id", "test")


def reported_attendees(roster: DataFrame, reports: DataFrame) -> DataFrame:
    """Each report attached to the reporter's seat, whatever the report says."""
    return (roster.select("id", "name", "table_id")
            .join(reports.select("id", "test"), "id", "inner")
            .select("id", "name", "table_id", "test"))


def sick_tables(attendees: DataFrame) -> DataFrame:
    """Distinct non-null table ids with at least one exactly-'sick' attendee."""
    return (attendees.filter(_is_sick() & F.col("table_id").isNotNull())
            .select("table_id").distinct())


def attendees_at_sick_tables(attendees: DataFrame, include_sick: bool = True) -> DataFrame:
    """Distinct (id, name) seated at a sick table; ``include_sick=False`` leaves out the sick."""
    seated = attendees.join(sick_tables(attendees), "table_id", "left_semi")
    if not include_sick:
        seated = seated.filter(~_is_sick())
    return seated.select("id", "name").distinct()


def others_at_sick_tables(attendees: DataFrame) -> DataFrame:
    """Distinct people not exactly 'sick' who shared a table with someone who was."""
    return attendees_at_sick_tables(attendees, include_sick=False)


def table_health(attendees: DataFrame) -> DataFrame:
    """Head count per table (null table included), 'concern' if anyone is exactly 'sick'."""
    return (attendees.groupBy("table_id")
            .agg(F.count(F.lit(1)).alias("people"), F.max(_is_sick()).alias("_any"))
            .select("table_id", "people",
                    F.when(F.col("_any"), F.lit("concern")).otherwise(F.lit("healthy")).alias("status")))


def exposed_attendees(roster: DataFrame, reports: DataFrame) -> DataFrame:
    """Distinct people without a report who sat at a table where someone reported."""
    reported = reports.select("id").distinct()
    tables = (roster.join(reported, "id", "left_semi")
              .filter(F.col("table_id").isNotNull()).select("table_id").distinct())
    return (roster.join(reported, "id", "left_anti")
            .join(tables, "table_id", "left_semi")
            .select("id", "name").distinct())


def table_sick_rate(attendees: DataFrame) -> DataFrame:
    """Per seated table, people, sick and tested counts with test spelling normalised."""
    t = normalised("test")
    return (attendees.dropDuplicates(["id"]).filter(F.col("table_id").isNotNull())
            .groupBy("table_id")
            .agg(F.count(F.lit(1)).alias("people"),
                 F.count(F.when(t == "sick", 1)).alias("sick"),
                 F.count(F.when(t.isNotNull() & (t != "pending"), 1)).alias("tested"))
            .withColumn("sick_share", F.try_divide(F.col("sick").cast("double"),
                                                   F.col("tested").cast("double"))))


def latest_reports(illness_reports: DataFrame) -> DataFrame:
    """Per id, its latest report (ties to the greater test text), first report time and count."""
    latest = F.max(F.struct("reported_at", "test"))
    return (illness_reports.groupBy("id")
            .agg(latest.alias("_last"),
                 F.min("reported_at").alias("first_reported_at"),
                 F.count(F.lit(1)).alias("reports"))
            .select("id", F.col("_last.test").alias("test"),
                    F.col("_last.reported_at").alias("reported_at"),
                    "first_reported_at", "reports"))
