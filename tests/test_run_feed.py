"""A whole feed cycle with its side effects, run twice: outputs are complete and reruns are idempotent."""

import os

from pyspark.sql import functions as F

from sheetmill.plans import feeds
from sheetmill.sinks import snapshots


def test_run_feed_twice(spark, tables_dir, scratch_dir):
    first = feeds.run_feed(spark, tables_dir, "wide105", scratch_dir)
    second = feeds.run_feed(spark, tables_dir, "wide105", scratch_dir)
    assert first["snapshot"] != second["snapshot"]
    one = spark.read.parquet(first["snapshot"])
    two = snapshots.read_current(spark, os.path.join(scratch_dir, "wide105", "target"))
    kept = feeds.feed_wide105(spark, tables_dir).count()
    assert one.filter(F.col("record_id").isNull()).count() == kept
    assert two.filter(F.col("record_id").isNull()).count() == kept
    assert two.filter(F.col("mdm_sort") > 0).filter(F.col("record_id").isNotNull()).count() == 0
    staged = os.listdir(os.path.join(scratch_dir, "wide105", "staged_csv"))
    assert staged and all(name.endswith(".csv") for name in staged)


def test_run_raw_feed_delivers(spark, tables_dir, scratch_dir):
    out = feeds.run_feed(spark, tables_dir, "raw88", scratch_dir, pause=0)
    receipts = spark.read.parquet(os.path.join(out["root"], "receipts"))
    assert receipts.count() == feeds.feed_raw88(spark, tables_dir).count()
    assert receipts.filter(F.col("status") != 200).count() == 0
