"""Staged CSV files parse back to their sheet rows, and a rerun overwrites them."""

import csv
import io
import os

from sheetmill.sinks.csv_files import stage_csv
from sheetmill.spec import PRESETS, LayoutColumn

SHEET = "source_file string, row_no long, cells array<string>, kinds array<string>"


def test_staged_csv_round_trip(spark, scratch_dir):
    layout = [LayoutColumn(0, "Key", "number", None, 6), LayoutColumn(1, "Note, text", "text", None, 7),
              LayoutColumn(2, "When", "date", None, 8)]
    specs = {**PRESETS, "wide105": PRESETS["wide105"].with_columns(layout)}
    name = "/in/NWU WCDM items.XLSM"
    rows = [(name, 1, ["title", None, None, None], None), (name, 2, ["Key", "Note, text", "When", "extra"], None),
            (name, 3, ["7.0", 'say "hi"\nbye', "45292", "x"], None), (name, 4, ["x", None, "c:\\tmp", "y"], None),
            (name, 5, ["0012", " pad ", None, None], None)]
    df = spark.createDataFrame([(f, r, c, [None] * len(c)) for f, r, c, _ in rows], SHEET)
    out = os.path.join(scratch_dir, "staged")
    receipts = stage_csv(df, specs, out).collect()
    assert [(r.csv_name, r.n_rows) for r in receipts] == [("NWU WCDM items.csv", 3)]
    stage_csv(df, specs, out).collect()  # a rerun replaces the file
    assert os.listdir(out) == ["NWU WCDM items.csv"]
    text = open(os.path.join(out, "NWU WCDM items.csv"), encoding="utf-8", newline="").read()
    parsed = list(csv.reader(io.StringIO(text.replace("\\\\", "\\"), newline="")))
    assert parsed == [["Key", "Note, text", "When"], ["7", 'say "hi"\nbye', "45292"], ["", "", "c:\\tmp"],
                      ["12", " pad ", ""]]
