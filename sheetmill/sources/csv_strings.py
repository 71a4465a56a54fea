"""Staged CSV files read with a header row, every column as text.

Whole-field missing tokens become null.  Staged files on storage are read
with Spark's CSV source (:func:`read_staged`); CSV bytes held in a listing are
parsed per file inside tasks (:func:`scan_csv_strings`).
"""

from __future__ import annotations

import csv
import io
import sys

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cells as C
from ..spec import MISSING_TOKENS
from . import files as _files
from .tables import read_table, ship_package
from .workbooks import extension

CELL_SCHEMA = "path string, record_no bigint, position int, header string, value string"
_ARROW = pa.schema([("path", pa.string()), ("record_no", pa.int64()), ("position", pa.int32()),
                    ("header", pa.string()), ("value", pa.string())])


def read_staged(spark: SparkSession, path: str, tokens=MISSING_TOKENS) -> DataFrame:
    """Staged CSV files on storage, all columns as strings, missing tokens as null."""
    df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
          .option("inferSchema", False).option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False).option("nullValue", "\u0000").option("emptyValue", "")
          .csv(path))
    return df.select(*[C.null_missing(F.col(f"`{c}`"), tokens, ()).alias(c) for c in df.columns])


def _parse(batches, tokens):
    tokens = set(tokens)
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        out = {k: [] for k in _ARROW.names}
        cols = batch.to_pydict()
        for path, content in zip(cols["path"], cols["content"]):
            text = (content or b"").decode("utf-8-sig", errors="replace")
            reader = csv.reader(io.StringIO(text, newline=""))
            header = next(reader, None)
            if header is None:
                continue
            for record_no, record in enumerate(reader, start=1):
                if not record:  # a blank line
                    continue
                for pos, value in enumerate([*record, *[None] * (len(header) - len(record))]):
                    out["path"].append(path)
                    out["record_no"].append(record_no)
                    out["position"].append(pos)
                    out["header"].append(header[pos] if pos < len(header) else None)
                    out["value"].append(None if value in tokens else value)
        yield pa.RecordBatch.from_pydict(out, schema=_ARROW)


def parse_listing(files: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """One row per (file, data record, column) of CSV bytes in a listing."""
    toks = tuple(tokens)
    ship_package(files.sparkSession)
    return (files.select("path", "content").repartition("path")
            .mapInArrow(lambda it: _parse(it, toks), CELL_SCHEMA))


def scan_csv_strings(spark, tables_dir: str, folder: str = _files.INBOX) -> DataFrame:
    """The inbox's .csv files, one row per record and column, values as text or null."""
    scan = _files.scanned(_files.listing_of(read_table(spark, tables_dir, "landed_files")), folder)
    return parse_listing(scan.filter(extension(F.col("path")) == ".csv"))
