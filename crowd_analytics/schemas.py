"""Declared schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

PROFILES = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("country_code", T.IntegerType()),
    T.StructField("hobby", T.StringType()),
])

FRIENDS = T.StructType([
    T.StructField("friend_rel", T.LongType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("my_friend", T.LongType()),
    T.StructField("friendship_date", T.DateType()),
    T.StructField("description", T.StringType()),
])

ACCESS_LOGS = T.StructType([
    T.StructField("access_id", T.LongType()),
    T.StructField("by_who", T.LongType()),
    T.StructField("what_page", T.LongType()),
    T.StructField("access_type", T.StringType()),
    T.StructField("access_time", T.TimestampNTZType()),
])

LANDING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

CENTROIDS = T.StructType([
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

ATTENDEES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("table_id", T.LongType()),
    T.StructField("test", T.StringType()),
])

ROSTER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("table_id", T.LongType()),
])

ILLNESS_REPORTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("test", T.StringType()),
    T.StructField("reported_at", T.TimestampNTZType()),
])

REPORTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("test", T.StringType()),
])

CUSTOMERS = T.StructType([
    T.StructField("cust_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("address", T.StringType()),
    T.StructField("salary", T.DecimalType(12, 2)),
])

PURCHASES = T.StructType([
    T.StructField("trans_id", T.LongType()),
    T.StructField("cust_id", T.LongType()),
    T.StructField("trans_total", T.DecimalType(12, 2)),
    T.StructField("trans_num_items", T.IntegerType()),
    T.StructField("trans_desc", T.StringType()),
])

VISIT_FEED = T.StructType([*ACCESS_LOGS.fields, T.StructField("received_at", T.TimestampNTZType())])

BY_TABLE = {
    "profiles": PROFILES,
    "friends": FRIENDS,
    "access_logs": ACCESS_LOGS,
    "visit_feed": VISIT_FEED,
    "landing_lines": LANDING_LINES,
    "upload_lines": LANDING_LINES,
    "points": POINTS,
    "initial_centroids": CENTROIDS,
    "attendees": ATTENDEES,
    "illness_reports": ILLNESS_REPORTS,
    "customers": CUSTOMERS,
    "purchases": PURCHASES,
}
