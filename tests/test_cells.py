"""Expected values of the cell formatters, worked out by hand from their rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sheetmill.functions import cells as C

CASES = {
    "coerce_number": [("7", 7.0), ("1e3", 1000.0), ("x", None), ("1,000", None), ("1d", None),
                      (" 12 ", 12.0), ("1_000", None), ("inf", None), ("0x1p3", None), (None, None),
                      ("007", 7.0), ("-.5", -0.5)],
    "excel_serial_date": [("45292", "2024-01-01"), ("45292.75", "2024-01-01"), ("0", "1899-12-30"),
                          ("60", "1900-02-28"), ("-1", "-1"), ("01.05.2024", "01.05.2024"),
                          ("20240115", "20240115"), ("2024-01-05 00:00:00", "2024-01-05 00:00:00"),
                          (" 45292", " 45292"), ("]]>", "]]>"), (None, ""), ("", ""), ("106751", "2192-04-08"),
                          ("106752", "106752")],
    "normalize_number": [("7.0", "7"), ("007", "7"), ("7.5", "7.50"), ("2.999", "3.00"), ("1e3", "1000"),
                         (" 12 ", "12"), ("-0.0", "0"), ("1,000", "1,000"), ("1d", "1d"), (None, ""),
                         ("1_000", "1_000"), ("inf", "inf"), ("9007199254740993", "9007199254740993"),
                         ("\u0661\u0662", "\u0661\u0662"), ("2.675", "2.67")],
    "normalize_currency": [("7", "7.00"), ("2.675", "2.67"), ("0.125", "0.12"), ("-0.001", "-0.00"),
                           ("1234567.891", "1234567.89"), ("$5", "$5"), ("1,234.50", "1,234.50"),
                           ("N/A", "N/A"), (None, "")],
    "normalize_percent": [("0.256", "0.26"), ("25", "25.00"), ("25%", "25%")],
    "flag_lenient": [("yes", "Y"), ("True", "Y"), ("0", "N"), ("1.0", "1.0"), ("maybe", "MAYBE"),
                     (" y", " Y"), (None, ""), ("no", "N"), ("FALSE", "N")],
    "normalize_phone": [("555.123.4567", "(555) 123-4567"), ("+1 555 123 4567", "+1 555 123 4567"),
                        ("123-4567 x890", "(123) 456-7890"), ("call", "call"), (None, "")],
    "normalize_email": [(" Ann@Example.COM\t", "ann@example.com"), ("a@b@c", "a@b@c"),
                        ("\u00a0X@Y.Z\u00a0", "x@y.z"), (None, "")],
    "trim_email": [(" Ann@Example.COM\t", "Ann@Example.COM"), ("\x1cA@B\n", "A@B")],
    "clean_text": [(' A&B <1"> ', "A&amp;B &lt;1&quot;&gt;"), ("it's", "it&apos;s"), ("&amp;", "&amp;amp;"),
                   ("a\u0007b\nc", "ab\nc"), (" x\n", "x"), (None, ""), ("\tq\r", "q")],
    "sanitize_xml_value": [(" <b>A&B</b> ", " bA&amp;B/b "), ("it's", "it&#x27;s"), (None, ""),
                           ('say "hi"\t', "say &quot;hi&quot;\t")],
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_scalar_cases(spark, name):
    fn = getattr(C, name)
    rows = CASES[name]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(rows)], "i int, v string")
    got = dict(df.select("i", fn(F.col("v")).alias("r")).collect())
    for i, (v, want) in enumerate(rows):
        assert got[i] == want, (name, v, got[i], want)


def test_flag_strict(spark):
    rows = [("Yes", "s", "Y"), ("FALSE", "s", "N"), ("yes", "s", None), ("1", "n", None),
            ("True", "b", "Y"), ("False", "b", "N"), ("True", "s", None), (" y", "s", None),
            (None, None, None), ("Y", "s", "Y"), ("No", "s", "N")]
    df = spark.createDataFrame([(i, v, k) for i, (v, k, _) in enumerate(rows)], "i int, v string, k string")
    got = dict(df.select("i", C.flag_strict("v", "k").alias("r")).collect())
    assert [got[i] for i in range(len(rows))] == [r[2] for r in rows]


def test_coerce_timestamp(spark):
    rows = [("2024-01-05", dt.datetime(2024, 1, 5)), ("1/5/2024", dt.datetime(2024, 1, 5)),
            ("TBD", None), ("45292", dt.datetime(2024, 1, 1)), ("45292.75", dt.datetime(2024, 1, 1, 18)),
            ("01.05.2024", None), ("20240115", None), ("-1", None), (None, None),
            ("2024-01-05 07:30:15", dt.datetime(2024, 1, 5, 7, 30, 15)), ("12/31/2023", dt.datetime(2023, 12, 31)),
            ("2024-02-30", None), ("13/1/2024", None)]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(rows)], "i int, v string")
    got = dict(df.select("i", C.coerce_timestamp("v").alias("r")).collect())
    assert [got[i] for i in range(len(rows))] == [r[1] for r in rows]


def test_number_text(spark):
    rows = [(7.0, "7"), (1.001, "1.001"), (-0.0, "0"), (1e20, "100000000000000000000"), (1234.5, "1234.5"),
            (1.2345678901234568e20, "123456789012345683968"), (-1e25, "-10000000000000000905969664"),
            (9.3e18, "9300000000000000000"), (2.0 ** 70, "1180591620717411303424"),
            (123456789012.5, "123456789012.5"), (None, None)]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(rows)], "i int, v double")
    got = dict(df.select("i", C.number_text(F.col("v")).alias("r")).collect())
    assert [got[i] for i in range(len(rows))] == [r[1] for r in rows]


def test_csv_field(spark):
    rows = [("a", "a"), ("a,b", '"a,b"'), ('say "x"', '"say ""x"""'), ("", ""), (" a ", " a "),
            ("c:\\d", "c:\\\\d"), ("l1\nl2", '"l1\nl2"')]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(rows)], "i int, v string")
    got = dict(df.select("i", C.csv_field(F.col("v")).alias("r")).collect())
    assert [got[i] for i in range(len(rows))] == [r[1] for r in rows]
