"""Operator cases on small hand-built rows: keep-first, batches, delivery, purge, responses, payloads."""

import csv
import io
import json

import pytest
from pyspark.sql import functions as F

from sheetmill.operators import batches, dedup
from sheetmill.plans.feeds import load_ready_rows
from sheetmill.spec import PRESETS, LayoutColumn

LAYOUT = (LayoutColumn(0, "MDM Sort", "number", None, 6), LayoutColumn(1, "Note", "text", None, 7),
          LayoutColumn(2, "Mail", "email", None, 8))
AFTER = PRESETS["wide105"].with_columns(LAYOUT)
BEFORE = PRESETS["wide88"].with_columns(LAYOUT)
SHEET = "source_file string, row_no long, cells array<string>, kinds array<string>"


def sheet(spark, rows):
    return spark.createDataFrame([(f, r, c, [None if v is None else "s" for v in c]) for f, r, c in rows], SHEET)


KEYS = ["1", "1.0", "x", None, "1.001", "1.004"]


def keyed_rows(spark, file="f.xlsb", keys=KEYS, first=3):
    return sheet(spark, [(file, first + i, [k, f"note {i}", " A@B.C "]) for i, k in enumerate(keys)])


def kept_numbers(df):
    return sorted(r.row_no for r in df.collect())


def test_keep_first_after_cleansing(spark):
    assert kept_numbers(load_ready_rows(keyed_rows(spark), AFTER)) == [3, 5, 7]


def test_keep_first_before_cleansing(spark):
    kept = load_ready_rows(keyed_rows(spark), BEFORE)
    assert kept_numbers(kept) == [3, 5, 7, 8]
    assert {r.row_no: r.mdm_sort for r in kept.collect()} == {3: "1", 5: "", 7: "1.001", 8: "1.004"}


def test_keep_first_per_file_and_copies(spark):
    rows = keyed_rows(spark, "a.xlsb", ["1"]).unionByName(keyed_rows(spark, "b.xlsb", ["1"]))
    rows = rows.unionByName(rows)  # identical copies of every sheet row count once
    kept = load_ready_rows(rows, AFTER).collect()
    assert sorted((r.source_file, r.row_no) for r in kept) == [("a.xlsb", 3), ("b.xlsb", 3)]


def test_keep_first_is_idempotent_and_partition_free(spark):
    rows = keyed_rows(spark, keys=[str(k % 7) for k in range(60)])
    once = load_ready_rows(rows, AFTER)
    again = load_ready_rows(once.select("source_file", "row_no", F.col("fields").alias("cells"),
                                        F.transform("fields", lambda v: F.lit("s")).alias("kinds")), AFTER)
    assert kept_numbers(once) == kept_numbers(again)
    spread = load_ready_rows(rows.repartition(7), AFTER)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, spread.collect()))


@pytest.mark.parametrize("n,sizes", [(0, []), (1000, [1000]), (2001, [1000, 1000, 1])])
def test_batches_of_a_thousand(spark, n, sizes):
    rows = spark.createDataFrame([("f", 4 + 3 * i) for i in range(n)], "source_file string, row_no long")
    numbered = batches.number_rows(rows, block_rows=97)
    got = numbered.withColumn("b", batches.batch_of(F.col("seq"))).groupBy("b").count().orderBy("b").collect()
    assert [r["count"] for r in got] == sizes
    if n:
        seqs = [r.seq for r in numbered.orderBy("row_no").collect()]
        assert seqs == list(range(1, n + 1))


def test_delivery_stops_at_first_failure(spark):
    resp = spark.createDataFrame(
        [(1, "f", 1, 1000, 200), (2, "f", 2, 1000, 201), (2, "f", 2, 1000, 201), (3, "f", 3, 1000, 200),
         (4, "f", 1, 500, 200), (5, "g", 1, 10, 500)],
        "response_id long, source_file string, batch_no int, n_rows long, status int")
    got = {(r.source_file, r.delivery_no, r.batch_no): (r.delivered_rows, r.stopped)
           for r in batches.delivery_progress_of(resp).collect()}
    assert got == {("f", 1, 1): (1000, False), ("f", 1, 2): (1000, True), ("f", 1, 3): (1000, True),
                   ("f", 2, 1): (500, False), ("g", 1, 1): (0, True)}


CASES = [
    (1, "a.xlsm", 200, "<errcode>0</errcode><num_recs_added>3</num_recs_added>", True, 3, None, None),
    (2, "a.xlsm", 201, "<errcode>0</errcode>", True, None, None, None),
    (3, "a.xlsm", 200, "<errcode>0</errcode><num_records_deleted>9</num_records_deleted>", True, None, 9, None),
    (4, "a.xlsm", 200, "<errcode>2</errcode><errtext>Bad input</errtext>", False, None, None, "Bad input"),
    (5, "a.xlsm", 500, "<html>oops", False, None, None, None),
    (6, "a.xlsm", 200, None, False, None, None, None),
    (7, "a.xlsm", 200, "<errcode>0</errcode><num_recs_added>1", True, None, None, None),
    (8, "SWU MDM x.xlsb", 200, '{"ok": 1}', True, None, None, None),
]


def test_cross_file_dedup_keeps_latest_file(spark):
    kept = spark.createDataFrame(
        [("wide105", "a 2026-01.xlsb", 3, "7", ["7", "old"]), ("wide105", "b 2026-02.xlsb", 9, "7", ["7", "new"]),
         ("wide105", "a 2026-01.xlsb", 4, "", ["", "x"]), ("wide105", "b 2026-02.xlsb", 5, "", ["", "y"])],
        "feed string, source_file string, row_no long, mdm_sort string, fields array<string>")
    t = spark.createDataFrame([("wide105", 7.0)], "feed string, mdm_sort double")
    got = sorted((r.source_file, r.mdm_sort, r.in_target) for r in dedup.cross_file_dedup_of(kept, t).collect())
    assert got == [("a 2026-01.xlsb", "", False), ("b 2026-02.xlsb", "", False), ("b 2026-02.xlsb", "7", True)]
