"""Values and failures beyond the usual sizes."""

import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sheetmill.functions import cells
from sheetmill.sources import files
from sheetmill.sources.csv_strings import parse_listing


def test_decimals_keep_all_digits(spark):
    want = {0.12345678901234567: "0.12345678901234566", 1e-20: "0.00000000000000000001", -2.5e-7: "-0.00000025",
            12345678.123456789: "12345678.12345679", 0.5: "0.5", 0.001: "0.001", 3.0: "3", -1.25: "-1.25"}
    got = spark.createDataFrame([(x,) for x in want], "x double").select("x", cells.number_text(F.col("x"))).collect()
    assert dict(map(tuple, got)) == want
    assert all(float(text) == x for x, text in got)


def test_long_csv_fields_and_short_records(spark):
    content = ("a,b,c\r\n" + "x" * 200_000 + ",1,2\r\nshort\r\n").encode()
    rows = parse_listing(spark.createDataFrame([("f.csv", content)], "path string, content binary")).collect()
    assert {(r.record_no, r.header): len(r.value or "") for r in rows} == {(1, "a"): 200_000, (1, "b"): 1, (1, "c"): 1, (2, "a"): 5, (2, "b"): 0, (2, "c"): 0}


def test_folder_without_a_scheme(spark, scratch_dir):
    with open(f"{scratch_dir}/NWU WCDM a.xlsm", "wb") as f:
        f.write(b"not a workbook")
    found = files.read_folder(spark, scratch_dir)
    assert found.filter(files.in_folder(F.col("path"), scratch_dir)).count() == 1


class FailingStream:
    """Stands for a stream that fails a number of times, then ends well."""

    isActive = False
    lastProgress = None

    def __init__(self, failures):
        self.failures, self.starts = failures, 0

    def start(self):
        self.starts += 1
        return self

    def awaitTermination(self):
        if self.starts <= self.failures:
            raise StreamingQueryException("made to fail")
