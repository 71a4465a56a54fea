"""Queries over small tables made up for these tests, with results worked out by hand."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from sheetmill.operators import dedup, profile, rules, shape
from sheetmill.plans import feeds, ingest
from sheetmill.sinks import csv_files, releases, snapshots
from sheetmill.sources.tables import specs_of

A, B, C = "/in/NWU WCDM a.xlsm", "/in/NWU WCDM b.xlsm", "/in/SCU WCDM c.xlsb"
OLD, RAW, EMPTY = "/in/ESG MDM d.xlsm", "/in/SWU MDM e.xlsb", "/in/NWU WCDM headers only.xlsm"
HEAD = ["MDM Sort", "Quote End Date", "Quote - Contact E-mail", "Price"]
SHEETS = {
    A: [["7", "45292", " Ann@X.com", "1234.5"], ["7.0", "45300", "late@x.com", "2"], ["0", None, None, "nan"]],
    B: [["7", "2026-08-01", "ANN@x.com ", "12"], ["8", "TBD", "ann@x.com", None], ["9", "2026-01-05", "bob@x.com", "x"]],
    C: [["9", "2026-07-01", "bob@x.com", "5"], ["x", None, "bob@x.com", "6"]],
    OLD: [["1.001", None, " D@x.com ", "1"], ["1.004", None, None, "1"]],
    RAW: [["types", None, None, None], ["3", "nan", " kept ", "N/A"]],
    EMPTY: [],
}
TARGET = [(1, "wide105", 7.0, A, ["7", "2024-01-01", "ann@x.com", "1234.50"]), (2, "wide105", 5.0, A, ["5", "", "", ""]),
          (3, "wide105", 0.0, None, ["0", "", "", ""]), (4, "typed101", 9.0, C, ["9", "other", "", ""]),
          (5, "wide88", 2.0, "gone", ["2", "", "", ""]), (6, "raw88", 3.0, RAW, ["3"])]
ANSWERS = [(1, A, 1, 2, 200, "<errcode>0</errcode><num_recs_added>1</num_recs_added>"), (2, B, 1, 3, 200, "<errcode>0</errcode>"),
           (3, B, 1, 3, 200, "<errcode>3</errcode><errtext>full</errtext>"), (4, RAW, 1, 1, 500, None)]


def write(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")


@pytest.fixture(scope="module")
def tables(spark):
    root = tempfile.mkdtemp(prefix="sheetmill-tables-")
    rows = []
    for path, data in SHEETS.items():
        for i, cells in enumerate([["Title", None, None, None], HEAD, *data], 1):
            rows.append((path, i, cells, [None if c is None else "s" for c in cells]))
    write(spark, root, "sheet_rows", rows + rows[2:4], "source_file string, row_no long, cells array<string>, kinds array<string>")
    classes = ["number", "date", "email", "currency"]
    layouts = [(feed, i, HEAD[i], classes[i], "timestamp" if feed == "typed101" and i == 1 else None, 6 + i)
               for feed in ("wide105", "wide88", "typed101") for i in range(4)]
    write(spark, root, "feed_layouts", layouts, "feed string, position int, label string, class string, early string, field_id int")
    write(spark, root, "target_records", TARGET, "record_id long, feed string, mdm_sort double, source_file string, fields array<string>")
    write(spark, root, "load_responses", [(*a, dt.datetime(2026, 1, 1)) for a in ANSWERS],
          "response_id long, source_file string, batch_no int, n_rows long, status int, body string, received_at timestamp")
    return root


def values(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_cells_by_column(spark, tables):
    got = {(r.source_file, r.row_no, r.position): r.value for r in rules.apply_column_rules(spark, tables).collect()}
    assert [got[A, 3, i] for i in range(4)] == ["7", "2024-01-01", "ann@x.com", "1234.50"]
    assert [got[A, 5, i] for i in range(4)] == ["0", "", "", ""]
    assert got[B, 4, 1] == "TBD" and got[B, 5, 3] == "x"
    assert [got[OLD, 3, i] for i in range(3)] == ["1.001", "", "D@x.com"]  # judged though it isn't a binary workbook
    assert len(got) == 4 * 10
    early = {(r.row_no, r.position): r.value for r in rules.coerce_columns(spark, tables).collect()}
    assert early[3, 1] == "2026-07-01" and early[4, 1] is None
    typed = {(r.source_file, r.row_no, r.position): r for r in rules.typed_item_view(spark, tables).collect()}
    assert typed[A, 3, 1].as_date == dt.date(2024, 1, 1) and float(typed[A, 3, 3].as_decimal) == 1234.5
    assert typed[B, 4, 1].as_date is None and typed[A, 3, 0].as_double == 7


def test_shapes(spark, tables):
    named = {(r.source_file, r.row_no, r.label): r.value for r in shape.rename_by_position(spark, tables).collect()}
    assert named[A, 3, "Price"] == "1234.5" and named[A, 5, "Price"] == "nan"
    assert {(r.source_file, r.row_no, r.label): r.value for r in shape.project_mapped(spark, tables).collect()} == named
    blank = {(r.source_file, r.row_no, r.label): r.value for r in shape.blank_missing(spark, tables).collect()}
    assert blank[A, 5, "Price"] == "" and blank[A, 5, "Quote End Date"] == "" and blank[A, 3, "Price"] == "1234.5"
    assert values(shape.null_missing(spark, tables), "row_no", "position", "value") == {(4, 0, "3"), (4, 1, None), (4, 2, " kept "), (4, 3, None)}
    assert values(shape.keep_first_columns(spark, tables), "source_file", "row_no") == {(f, i) for f in (OLD, RAW) for i in range(1, 5)}
    shown = [(r.source_file, r.row_no) for r in shape.preview_rows(spark, tables).collect()]
    assert sorted(shown) == sorted([(f, i) for f in (A, B) for i in (3, 4, 5)] + [(f, i) for f in (C, OLD) for i in (3, 4)] + [(RAW, 4)])


def test_keys_across_files(spark, tables):
    first = values(dedup.dedup_keep_first(spark, tables), "source_file", "row_no", "dedup_key")
    assert {(A, 3, "7"), (A, 5, "0"), (OLD, 3, "1.001"), (OLD, 4, "1.004"), (C, 4, "")} <= first and (A, 4, "7") not in first
    conflicts = values(dedup.key_conflicts(spark, tables), "feed", "mdm_sort", "n_files", "n_versions", "first_file", "last_file")
    assert conflicts == {("wide105", "7", 2, 2, A, B)}
    counts = {(r.scope, r.name): r.approx_keys for r in dedup.approx_key_count(spark, tables).collect()}
    assert counts["feed", "wide105"] == 4 and counts["file", A] == 2
    assert all(r.source_file != OLD for r in dedup.load_audit(spark, tables).collect())


def test_value_reports(spark, tables):
    assert profile.column_profile(spark, tables).filter("feed = 'wide105'").count() == 4
    odd = profile.passthrough_values(spark, tables)
    assert {"TBD", "x"} <= {v for r in odd.collect() for v in r if isinstance(v, str)}


def test_targets_follow_from_what_the_service_accepted(spark, tables, scratch_dir):
    got = feeds.publish_accepted(spark, tables, scratch_dir, pause=0)
    rows = [tuple(r) for r in got.select("record_id", "feed", "source_file").collect()]
    assert sorted(rows, key=str) == sorted([(3, "wide105", None), (None, "wide105", A), (None, "wide105", A), (None, "typed101", C), (None, "typed101", C),
                                            (5, "wide88", "gone"), (6, "raw88", RAW)], key=str)
    purged = releases.released(spark, scratch_dir, "purged")
    assert values(purged, "feed", "n_deleted") == {("wide105", 2), ("typed101", 1)}
    assert values(releases.released(spark, scratch_dir, "batch_receipts"), "source_file", "batch_no", "status") == {(RAW, 1, 500)}
    failed = releases.released(spark, scratch_dir, "quarantine").filter("status = 'failed'")
    assert values(failed, "source_file", "reason") == {(OLD, "unreadable")}
    # the next cycle starts from these targets and changes nothing
    assert sorted(map(str, feeds.publish_accepted(spark, tables, scratch_dir, pause=0).collect())) == sorted(map(str, got.collect()))


@pytest.mark.parametrize("feed, query", [("wide105", feeds.feed_wide105), ("typed101", feeds.feed_typed101)])
def test_a_feed_runs_its_whole_cycle(spark, tables, scratch_dir, feed, query):
    rows = values(query(spark, tables, scratch_dir), "source_file", "row_no", "mdm_sort")
    assert rows == {"wide105": {(A, 3, "7"), (A, 5, "0"), (B, 3, "7"), (B, 4, "8"), (B, 5, "9")}, "typed101": {(C, 3, "9"), (C, 4, "")}}[feed]
    table = lambda name: releases.released(spark, f"{scratch_dir}/{feed}", name)
    files = {f for f in SHEETS if ("NWU" if feed == "wide105" else "SCU") in f}
    assert values(table("quarantine"), "source_file", "status") == {(f, "loaded") for f in files}
    assert values(table("staged_receipts"), "source_file") == {(f,) for f in files}
    assert {r.source_file for r in table("audit").collect()} == {f for f in files if SHEETS[f]}
    assert len(os.listdir(f"{scratch_dir}/{feed}/delivered")) == len({f for f, *_ in rows})
    assert table("target").filter("record_id is null").count() == len(rows)
    assert table("target").filter("record_id is not null and mdm_sort > 0").count() == 0


def test_raw_feed_sends_its_batches(spark, tables, scratch_dir):
    assert values(feeds.feed_raw88(spark, tables, scratch_dir), "source_file", "batch_no", "n_rows") == {(RAW, 1, 1)}
    assert values(releases.released(spark, f"{scratch_dir}/raw88", "target"), "record_id", "mdm_sort") == {(6, 3.0), (None, 3.0)}


def test_tables_become_current_together(spark, scratch_dir):
    def release(n, commit=True, names=("a", "b")):
        new = releases.Release(spark, scratch_dir)
        for name in names:
            new.add(name, spark.range(n))
        if commit:
            new.commit()

    counts = lambda: [t.count() for t in (releases.released(spark, scratch_dir, n) for n in "ab") if t is not None]
    release(1, commit=False)
    assert counts() == []
    release(2)
    release(3, commit=False)  # a cycle that stops halfway
    assert counts() == [2, 2]
    open(f"{scratch_dir}/releases/2.json", "w").close()  # one that stops while it writes its record
    assert counts() == [2, 2]
    release(4, names=("b",))
    assert counts() == [2, 4]


def test_open_loads(spark, tables):
    got = {(r.source_file, r.batch_no, r.n_rows): r.payload for r in feeds.resend_open_loads(spark, tables).collect()}
    assert set(got) == {(B, 1, 3), (C, 1, 2), (RAW, 1, 1)}
    assert got[RAW, 1, 1].replace(" ", "") == '{"data":[{"MDMSort":"3","QuoteEndDate":null,"Quote-ContactE-mail":"kept","Price":null}]}'


def test_raw_rows_load_only_if_their_batch_arrived(spark, tables, scratch_dir):
    refused = feeds.run_feed(spark, tables, "raw88", f"{scratch_dir}/a", transport=lambda *batch: 500, pause=0)
    assert values(spark.read.parquet(refused["snapshot"]), "record_id") == {(6,)}
    taken = feeds.run_feed(spark, tables, "raw88", f"{scratch_dir}/b", pause=0)
    assert values(spark.read.parquet(taken["snapshot"]), "record_id", "mdm_sort") == {(6, 3.0), (None, 3.0)}


def test_quote_renewals(spark, tables):
    got = values(feeds.quote_renewals(spark, tables), "contact", "n_items", "n_expired", "n_undated", "next_end")
    day = dt.date(2026, 8, 1)
    assert got == {("ann@x.com", 2, 0, 1, day), ("bob@x.com", 2, 1, 0, dt.date(2026, 7, 1))}


def test_item_states(spark):
    days = [dt.datetime(2026, 1, d) for d in (1, 2, 3, 4, 5)]
    rows = [("f", "7", 3, f"p{i}", day, i, [v]) for i, (day, v) in enumerate(zip(days, ["x", "x", "y", None, "x"]))]
    rows.append(("f", "8", 3, "p0", days[0], 0, ["z"]))
    frame = spark.createDataFrame(rows[::-1], "feed string, mdm_sort string, row_no long, path string, modified_at timestamp, file_id long, fields array<string>")
    got = [tuple(r) for r in ingest.item_states(frame).orderBy("mdm_sort", "version").collect()]
    assert got == [("f", "7", 1, days[0], days[2], 2, "p0", ["x"]), ("f", "7", 2, days[2], days[3], 1, "p2", ["y"]),
                   ("f", "7", 3, days[3], days[4], 1, "p3", [None]), ("f", "7", 4, days[4], None, 1, "p4", ["x"]),
                   ("f", "8", 1, days[0], None, 1, "p0", ["z"])]


def test_sheets_with_headers_only_are_staged(spark, tables, scratch_dir):
    receipts = values(csv_files.sink_csv(spark, tables, scratch_dir), "source_file", "n_rows")
    assert (EMPTY, 0) in receipts and (A, 3) in receipts
    with open(f"{scratch_dir}/NWU WCDM headers only.csv") as f:
        assert f.read() == ",".join(HEAD) + "\n"


def test_stream_keeps_what_each_path_holds_now(spark, tables_dir, scratch_dir):
    from sheetmill.sources import files
    from sheetmill.sources.tables import read_table, specs_of
    from sheetmill.streaming import ingest as stream
    specs, day = specs_of(spark, tables_dir), dt.datetime(2026, 1, 1)
    grid = ingest.folder_ingest(spark, tables_dir, root=f"{scratch_dir}/batch")
    path = grid.filter("feed = 'wide105'").first().path
    one = files.scanned(files.listing_of(read_table(spark, tables_dir, "landed_files"))).filter(F.col("path") == path)
    version = lambda n, content=F.col("content"): one.withColumn("modificationTime", F.lit(day + dt.timedelta(n))).withColumn("content", content)
    work = f"{scratch_dir}/stream"
    counts = lambda: [stream.current(spark, work, name).count() for name in ("rows", "quarantine")]

    first, feeds_ = stream.ingest_batch(version(5), specs, work, 0, files.INBOX)
    full = grid.filter(F.col("path") == path).count()
    assert feeds_ == ["wide105"] and counts() == [full, 1]
    stream.ingest_batch(version(5), specs, work, 0, files.INBOX)  # the batch runs again
    assert counts() == [full, 1]
    stream.ingest_batch(version(3, F.lit(b"")), specs, work, 1, files.INBOX)  # an older version comes late
    assert counts() == [full, 1] and stream.current(spark, work, "quarantine").first().status == "loaded"
    stream.ingest_batch(version(9, F.lit(b"")), specs, work, 2, files.INBOX)
    assert counts() == [0, 1] and stream.current(spark, work, "quarantine").first().status == "failed"
    first.remove()
    assert counts() == [0, 1] and not os.path.exists(first.paths["rows"].removeprefix("file:"))


def test_workbooks_are_recognised_by_their_headers(spark, tables_dir):
    specs = specs_of(spark, tables_dir)
    labels = {n: [c.label for c in specs[n].columns] for n in ("wide105", "wide88", "typed101")}
    half = labels["wide105"][:52]
    heads = [(n, [f" {x.upper()}\t" for x in row] + ["Notes", None]) for n, row in labels.items()]
    heads += [("too few", half), ("enough", half + [labels["wide105"][52]]), ("empty", [])]
    got = {r.name: (r.b.layout, r.b.n_fits) for r in spark.createDataFrame(heads, "name string, cells array<string>")
           .select("name", ingest.recognised(F.col("cells"), specs).alias("b")).collect()}
    assert {n: got[n] for n in labels} == {n: (n, len(row)) for n, row in labels.items()}
    assert got["enough"] == ("wide105", 53) and got["empty"] == (None, 0) and got["too few"][0] != "wide105"

    found = {r.path: r for r in ingest.recognise_workbooks(spark, tables_dir).collect()}
    status = {r.path: r for r in ingest.quarantine_files(spark, tables_dir).filter("status = 'loaded'").collect()}
    assert status and all(found[path].status == "right" for path in status)


def test_a_real_folder_loads(spark, tables, tables_dir, scratch_dir):
    from sheetmill.sources import files
    from sheetmill.sources.tables import read_table, specs_of
    listed = files.listing_of(read_table(spark, tables_dir, "landed_files")).filter(F.col("path").rlike("/NWU WCDM[^/]*[.]xlsm$"))
    for r in files.scanned(listed).orderBy("path").limit(2).collect():
        with open(f"{scratch_dir}/{r.path.rsplit('/', 1)[1]}", "wb") as f:
            f.write(r.content)
    got = ingest.load_folder(files.read_folder(spark, scratch_dir), specs_of(spark, tables_dir),
                             read_table(spark, tables_dir, "target_records"), scratch_dir, f"{scratch_dir}/out")
    status = snapshots.read_current(spark, f"{scratch_dir}/out/quarantine")
    assert status.count() == 2
    assert got.filter("record_id is null").count() == snapshots.read_current(spark, f"{scratch_dir}/out/rows").count()
