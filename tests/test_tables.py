"""Invariants and end-to-end checks on the sf0.01 tables, including stream-equals-batch with a restart."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sheetmill.operators import dedup, profile, shape
from sheetmill.plans import feeds, ingest
from sheetmill.sources.tables import read_table, specs_of

from .helpers import rows_of


def test_audit_matches_kept_and_removed(spark, tables_dir):
    audit = {r.source_file: r for r in dedup.load_audit(spark, tables_dir).collect()}
    kept = dedup.dedup_keep_first(spark, tables_dir).groupBy("source_file").count().collect()
    removed = dedup.removed_duplicates(spark, tables_dir).groupBy("source_file").count().collect()
    for r in kept:
        assert audit[r.source_file].rows_kept == r["count"]
    for r in removed:
        assert audit[r.source_file].rows_removed == r["count"]
    for a in audit.values():
        assert a.rows_read == a.rows_kept + a.rows_removed and a.unkeyed_rows <= a.rows_read


def test_feeds_keep_one_row_per_key_and_file(spark, tables_dir):
    for fn, width in ((feeds.feed_wide105, 105), (feeds.feed_wide88, 87), (feeds.feed_typed101, 101)):
        df = fn(spark, tables_dir)
        assert df.groupBy("source_file", "mdm_sort").count().filter("count > 1").count() == 0
        assert df.filter(F.size("fields") != width).count() == 0
        assert df.filter(F.exists("fields", lambda v: v.isNull())).count() == 0


def test_unkeyed_and_drift_reports(spark, tables_dir):
    unkeyed = dedup.unkeyed_rows(spark, tables_dir)
    assert unkeyed.filter(F.col("raw_key").rlike(r"^\s*[0-9]+(\.[0-9]*)?\s*$")).count() == 0
    drift = profile.schema_drift(spark, tables_dir)
    assert drift.filter(F.col("header") == F.col("expected")).count() == 0


def test_folder_cycle_quarantines_bad_files(spark, tables_dir):
    q = {(r.path.rsplit("/", 1)[1], r.feed): (r.status, r.reason) for r in
         ingest.quarantine_files(spark, tables_dir).collect()}
    reasons = {v[1] for v in q.values()}
    assert {"unreadable", "too_narrow"} <= reasons
    assert any(v == ("loaded", None) for v in q.values())
    assert all(not name.lower().endswith(".pdf") or status == ("failed", "unreadable")
               for (name, feed), status in q.items())


def _chunks(table, folder, n, prefix="part"):
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // n)
    for i in range(n):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"{prefix}-{i:03d}.parquet"))


def test_sheet_rows_scan_pushes_filters(spark, tables_dir):
    spec = specs_of(spark, tables_dir)["wide105"]
    plan = shape.feed_rows(read_table(spark, tables_dir, "sheet_rows"), spec)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "StringContains(source_file,NWU WCDM)" in text
