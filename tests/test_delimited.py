"""Delimited text in and out: positional reader rules, quoted CSV round trips, formatted lines."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from crowd_analytics import schemas
from crowd_analytics.sources.delimited import (read_csv, read_csv_inferred, read_delimited, write_delimited,
                                               write_lines)
from crowd_analytics.sources.tables import load
from tests.conftest import sf_dir
from tests.oracle import rows_of, same_multiset


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _write_text(path, name, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", newline="") as f:
        f.write(text)


def test_read_delimited_rules(spark):
    folder = _scratch() + "/visits"
    # made-up export text: CRLF ends, a header name with a space, padding, a repeated header,
    # short and long rows, a blank line and unparsable values
    _write_text(folder, "a.csv",
                "AccessID,ByWho,WhatPage,TypeOfAccess,Access Time\r\n"
                " 1 , 2 , 3 , Reacted , 2024-01-01 10:00:00 \r\n"
                "AccessID,ByWho,WhatPage,TypeOfAccess,Access Time\r\n"
                "\r\n"
                "2,3,4,Tagged\r\n"
                "3,x,4,,2024-13-01 00:00:00\r\n"
                "4,5,6,Tagged,2024-01-01 10:00:00,extra\r\n")
    df = read_delimited(spark, folder, schemas.ACCESS_LOGS, header=True, sep=",")
    got = sorted(tuple(r) for r in df.collect())
    assert got == [(1, 2, 3, "Reacted", dt.datetime(2024, 1, 1, 10)), (3, None, 4, "", None)]
    # the rows kept do not depend on the columns selected
    assert df.select("access_id").count() == 2 and df.count() == 2


def test_read_delimited_headerless_points(spark):
    folder = _scratch() + "/points"
    _write_text(folder, "p.txt", "1,10,20\n2, 30 ,40\n3,50\n4,abc,1\n")
    got = sorted(tuple(r) for r in read_delimited(spark, folder, schemas.POINTS, header=False).collect())
    assert got == [(1, 10.0, 20.0), (2, 30.0, 40.0), (4, None, 1.0)]


def test_tab_separated_round_trip(spark):
    folder = _scratch() + "/tsv"
    # made-up profiles for the test
    rows = [(1, "Ada", "Grenada", 1, "chess"), (2, "Bo", None, None, "rowing")]
    df = spark.createDataFrame(rows, schemas.PROFILES)
    write_delimited(df, folder, sep="\t", header=False)
    back = read_delimited(spark, folder, schemas.PROFILES, header=False, sep="\t")
    # the positional reader reads an empty field as empty text; numbers become null
    assert sorted(tuple(r) for r in back.collect()) == [(1, "Ada", "Grenada", 1, "chess"),
                                                         (2, "Bo", "", None, "rowing")]


def test_csv_round_trip_keeps_nulls_spaces_and_line_feeds(spark):
    folder = _scratch() + "/csv"
    # made-up profiles with awkward text for the test
    rows = [(1, "  padded  ", "", 7, None), (2, "Last, First", "Čeština 日本", None, 'say "hi"\nbye'),
            (3, None, "x;y", 1, "")]
    df = spark.createDataFrame(rows, schemas.PROFILES)
    write_delimited(df, folder, sep=",", header=True)
    back = read_csv(spark, folder, schema=schemas.PROFILES, header=True, multiline=True)
    assert sorted(rows_of(back), key=lambda r: r[0]) == rows


def test_profiles_round_trip_on_the_tables(spark):
    folder = sf_dir("sf0.01")
    profiles = load(spark, folder, "profiles")
    out = _scratch() + "/profiles"
    write_delimited(profiles, out, sep=",", header=True)
    back = read_csv(spark, out, schema=schemas.PROFILES, header=True, multiline=True)
    assert same_multiset(rows_of(back), rows_of(profiles))


def test_read_csv_infers_types(spark):
    folder = _scratch() + "/inferred"
    _write_text(folder, "c.csv", "CustID,Name,Age,Salary\n1,Ada,30,1000.50\n2,\"Bo, Jr\",41,2000\n")
    df = read_csv_inferred(spark, folder)
    types = dict(df.dtypes)
    assert types["CustID"] == "int" and types["Age"] == "int" and types["Salary"] == "double"
    assert sorted(tuple(r) for r in df.collect()) == [(1, "Ada", 30, 1000.5), (2, "Bo, Jr", 41, 2000.0)]


def test_write_lines_formats_each_row(spark):
    out = _scratch() + "/lines"
    df = spark.createDataFrame([(0, 850.0, 1250.5), (1, 4150.0, 650.0)], schemas.CENTROIDS)
    write_lines(df, out, "Cluster ID: %d, Coordinates: %s,%s", ["cluster_id", "x", "y"])
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert got == ["Cluster ID: 0, Coordinates: 850.0,1250.5", "Cluster ID: 1, Coordinates: 4150.0,650.0"]


def test_money_survives_csv(spark):
    out = _scratch() + "/money"
    df = spark.createDataFrame([(1, "A", 20, "x", Decimal("1234.50"))], schemas.CUSTOMERS)
    write_delimited(df, out, header=True)
    back = read_csv(spark, out, schema=schemas.CUSTOMERS, header=True, multiline=True)
    assert back.first().salary == Decimal("1234.50")
