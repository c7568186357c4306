"""Per-visitor ordering questions: sessions of activity and late-arriving visits.

Both need, for each visit, a running value over the same visitor's earlier
visits. Histories are split into chunks (days of activity, ranges of access
ids; see ``functions.scan``), so the visitor making a third of all visits is
still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowd_analytics.functions.columns import ntz
from crowd_analytics.functions.scan import in_even_tasks, running_agg
from crowd_analytics.operators.social import dedup_visits

ID_CHUNK = 1_000_000


def _day_number(col: str):
    return F.datediff(F.to_date(F.col(col)), F.lit("1970-01-01").cast("date"))


def visitor_sessions(access_logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per visitor: a new one starts when the gap to the previous visit exceeds the gap.

    Visits are taken once per access id and ordered by (access_time, access_id);
    a gap of exactly ``gap_minutes`` does not split. One row per session with
    its first and last visit time, visits and distinct pages.

    One pass over the visits: every visitor's history is cut into days, and a
    single window per (visitor, day) gives every visit
    its predecessor within the piece and the latest session start seen so far
    in it. Whether a piece's first visit starts a session, and the latest
    start in earlier pieces, come from a small table of one row per
    (visitor, piece). A visitor making a third of all visits is therefore
    spread over as many tasks as it has days.
    """
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    v = (dedup_visits(access_logs).select("access_id", "by_who", "what_page", "access_time")
         .withColumn("_day", _day_number("access_time")))
    v = in_even_tasks(v, "by_who", "_day", rows=access_logs.count())
    w = Window.partitionBy("by_who", "_day").orderBy("access_time", "access_id")
    staged = (v.withColumn("_prev", F.lag("access_time").over(w))
              .withColumn("_mark", F.when(F.col("access_time") > F.col("_prev") + gap, F.col("access_time")))
              .withColumn("_run", F.max("_mark").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    days = (staged.groupBy("by_who", "_day")
            .agg(F.min("access_time").alias("_first"), F.max("access_time").alias("_last"),
                 F.max("_mark").alias("_inner")))
    earlier = Window.partitionBy("by_who").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.max("_last").over(earlier))
    days = days.withColumn("_opens", F.when(F.col("_before").isNull()
                                            | (F.col("_first") > F.col("_before") + gap), F.col("_first")))
    days = days.withColumn("_carry", F.max(F.greatest("_opens", "_inner")).over(earlier))
    tagged = (staged.join(days.select("by_who", "_day", "_opens", "_carry"), ["by_who", "_day"], "inner")
              .withColumn("session_start", F.greatest("_carry", "_opens", "_run")))
    return (tagged.groupBy("by_who", "session_start")
            .agg(F.max("access_time").alias("session_end"),
                 F.count(F.lit(1)).alias("visits"),
                 F.count_distinct("what_page").alias("pages"))
            .select("by_who", "session_start", "session_end", "visits", "pages"))


def late_visits(access_logs: DataFrame, as_of="2025-01-01 00:00:00") -> DataFrame:
    """Visits timed before the latest earlier-arriving visit of the same visitor.

    Arrival order is ascending access_id. Visits at or after ``as_of`` are
    future-dated and left out. ``high_water`` is the greatest access_time among
    the visitor's visits with a smaller access id; ``lateness_seconds`` is how
    far behind it the visit is, in whole seconds rounded down.
    """
    v = (dedup_visits(access_logs.filter(F.col("access_time") < ntz(as_of)))
         .select("access_id", "by_who", "access_time"))
    marked = running_agg(v, ["by_who"], ["access_id"], F.floor(F.col("access_id") / F.lit(ID_CHUNK)),
                         "access_time", "high_water", kind="max", inclusive=False)
    late = marked.filter(F.col("access_time") < F.col("high_water"))
    return late.select("access_id", "by_who", "access_time", "high_water",
                       F.expr("timestampdiff(SECOND, access_time, high_water)").cast("bigint")
                       .alias("lateness_seconds"))
