"""File round trips through the ingest cycle, CSV bytes, header labels, and keep-first against brute force."""

import datetime as dt
import io
import re
import zipfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetmill.operators.shape import _make_unique
from sheetmill.plans.feeds import load_ready_rows
from sheetmill.plans.ingest import Cycle
from sheetmill.sources.csv_strings import parse_listing
from sheetmill.sources.files import scanned
from sheetmill.spec import PRESETS, LayoutColumn

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def col_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def workbook(rows) -> bytes:
    """A minimal .xlsm-style package holding ``rows`` (lists of str/None) as inline strings."""
    xml_rows = []
    for r, cells in enumerate(rows, start=1):
        cs = "".join(f'<c r="{col_letters(i)}{r}" t="inlineStr"><is><t>{v}</t></is></c>'
                     for i, v in enumerate(cells) if v is not None)
        xml_rows.append(f'<row r="{r}">{cs}</row>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                                      f'<sheet name="Items" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
    return buf.getvalue()


def test_folder_round_trip(spark):
    labels = [f"Col {i}" for i in range(105)]
    spec = PRESETS["wide105"].with_columns(
        [LayoutColumn(i, labels[i], "number" if i == 0 else "text", None, 6 + i) for i in range(105)])
    specs = {**PRESETS, "wide105": spec}
    good = [["title"] + [None] * 104, labels] + [[k] + [f"v{k}"] * 104 for k in ("7", "7.0", "8", None)]
    narrow = [["title"], labels[:50]] + [["1"] + ["x"] * 49]
    when = dt.datetime(2026, 5, 1)
    listing = spark.createDataFrame(
        [(1, "/in/NWU WCDM a.xlsm", when, 0, workbook(good)),
         (2, "/in/NWU WCDM b.xlsm", when, 0, workbook(narrow)),
         (3, "/in/NWU WCDM c.xlsm", when, 0, workbook(good)[:300]),
         (4, "/in/NWU WCDM d.csv", when, 0, b"a,b\n1,2\n"),
         (5, "/in/sub/NWU WCDM e.xlsm", when, 0, workbook(good))],
        "file_id long, path string, modificationTime timestamp, length long, content binary")
    cycle = Cycle(scanned(listing, "/in/"), specs)
    status = {r.path: (r.status, r.reason) for r in cycle.quarantine().collect()}
    assert status == {"/in/NWU WCDM a.xlsm": ("loaded", None), "/in/NWU WCDM b.xlsm": ("failed", "too_narrow"),
                      "/in/NWU WCDM c.xlsm": ("failed", "unreadable")}
    kept = sorted((r.row_no, r.mdm_sort, r.fields[1]) for r in cycle.kept_all().filter("feed = 'wide105'").collect())
    assert kept == [(3, "7", "v7"), (5, "8", "v8"), (6, "", "vNone")]


def test_csv_bytes(spark):
    # Made-up staged CSV: CRLF line ends, a quoted value over two lines, doubled quotes, missing tokens.
    data = 'k,name,note\r\n1,"Smith, J","said ""hi""\r\nthen left"\r\nNA, x ,\r\n'.encode()
    files = spark.createDataFrame([("/in/f.csv", data)], "path string, content binary")
    got = {(r.record_no, r.position): (r.header, r.value) for r in parse_listing(files).collect()}
    assert got[(1, 1)] == ("name", "Smith, J")
    assert got[(1, 2)] == ("note", 'said "hi"\r\nthen left')
    assert got[(2, 0)] == ("k", None) and got[(2, 1)] == ("name", " x ") and got[(2, 2)] == ("note", None)


def test_header_labels_unique():
    assert _make_unique(["a", None, "a", "", "a.1", "a"]) == ["a", "Unnamed: 1", "a.1", "Unnamed: 3", "a.1.1", "a.2"]
    assert _make_unique(["x", "x", "x"]) == ["x", "x.1", "x.2"]


NUMBER = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")
MISSING = {"", "NA", "N/A", "nan", "NaN", "null"}
KEYS = ["1", "1.0", "01", " 2 ", "2e0", "x", None, "", "NA", "3.5", "-0", "0", "1,000"]


def brute_force_first(keys):
    """Keep-first by raw key number, all missing or non-numeric keys being one key."""
    first = {}
    for row_no, k in keys:
        num = float(k) if k is not None and k not in MISSING and NUMBER.fullmatch(k) else None
        num = 0.0 if num == 0 else num
        first.setdefault(num, row_no)
    return sorted(first.values())


@settings(max_examples=8, deadline=None)
@given(st.lists(st.sampled_from(KEYS), min_size=1, max_size=40), st.integers(1, 5))
def test_keep_first_matches_brute_force(spark, keys, parts):
    spec = PRESETS["wide88"].with_columns([LayoutColumn(0, "k", "text", None, 6), LayoutColumn(1, "v", "text", None, 7)])
    rows = [(3 + i, k) for i, k in enumerate(keys)]
    df = spark.createDataFrame([("f", r, [k, "v"], ["s", "s"]) for r, k in rows],
                               "source_file string, row_no long, cells array<string>, kinds array<string>")
    got = sorted(r.row_no for r in load_ready_rows(df.repartition(parts), spec).collect())
    assert got == brute_force_first(rows)
