"""Stage every catalogue sheet as one CSV file named after its workbook.

The lines of a file are built with native expressions and written in order by
Spark, to whatever store the folder is in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cells as C
from ..operators import rules, shape
from ..operators.payloads import csv_text
from ..sources.tables import read_table, specs_of, work_dir
from ..spec import FIXED_FEEDS, file_name
from .snapshots import only_file, remove_own, replace_file


def csv_name(path: F.Column) -> F.Column:
    """The workbook's file name with its last extension, in any case, replaced by ``.csv``."""
    name = file_name(path)
    return F.concat(F.regexp_replace(name, r"\.[^.]*$", ""), F.lit(".csv"))


def _line(values: F.Column) -> F.Column:
    return F.array_join(F.transform(values, lambda v: C.csv_field(F.coalesce(v, F.lit("")))), ",")


def staged_lines(sheet_rows: DataFrame, specs: dict) -> DataFrame:
    """(source_file, header, row_no, line): every file's CSV header and data lines; a line is null in a header's row."""
    parts = []
    for name in FIXED_FEEDS:
        spec = specs[name]
        rows = shape.fitting_rows(shape.feed_rows(sheet_rows, spec), spec).filter(F.col("row_no") >= spec.header_row)
        rows = shape.distinct_rows(rows)
        header = ",".join(csv_text(c.label) for c in spec.columns)
        key = C.number_text(rules.key_number(spec))
        values = F.concat(F.array(key), F.slice("cells", 2, spec.width - 1))
        parts.append(rows.select("source_file", F.lit(header).alias("header"), "row_no",
                                 F.when(F.col("row_no") >= spec.first_data_row, _line(values)).alias("line")))
    raw = specs["raw88"]
    heads = shape.header_labels(sheet_rows, raw).select(
        "source_file", F.array_join(F.transform("labels", C.csv_field), ",").alias("header"))
    data = shape.raw_data_cells(sheet_rows, raw).select("source_file", "row_no", _line(F.col("cells")).alias("line"))
    parts.append(heads.join(data, "source_file", "left").select("source_file", "header", "row_no", "line"))
    return shape._union(parts)


def stage_csv(sheet_rows: DataFrame, specs: dict, folder: str) -> DataFrame:
    """Write one CSV per workbook into ``folder``; returns one receipt row per file.

    Lines are dealt by file, sorted and written one after the other, so no task
    holds a whole file.  Spark writes them next to the old files; then each new
    file takes its name in one step.
    """
    spark = sheet_rows.sparkSession
    lines = staged_lines(sheet_rows, specs)
    files = lines.groupBy("source_file", "header").agg(F.count("line").alias("n_rows"))
    path = work_dir(spark, "staged_receipts", uuid.uuid4().hex)
    files.select("source_file", csv_name(F.col("source_file")).alias("csv_name"), "n_rows", "header").write.parquet(path)
    receipts = spark.read.parquet(path)

    key = F.sha1("source_file").alias("file")
    text = (receipts.select(key, F.lit(0).cast("long").alias("row_no"), F.col("header").alias("line"))
            .union(lines.filter("line is not null").select(key, "row_no", "line")))
    staging = f"{folder.rstrip('/')}/.staging-{uuid.uuid4().hex}"
    (text.repartition("file").sortWithinPartitions("file", "row_no").select("line", "file")
     .write.partitionBy("file").option("compression", "none").text(staging))
    for r in receipts.select(key, "csv_name").toLocalIterator():
        replace_file(spark, only_file(spark, f"{staging}/file={r.file}"), f"{folder.rstrip('/')}/{r.csv_name}")
    remove_own(spark, staging)
    return receipts.select("source_file", "csv_name", "n_rows")


def sink_csv(spark, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Stage every catalogue sheet as a CSV named after its workbook (default: a work folder)."""
    folder = folder or work_dir(spark, "staged_csv")
    return stage_csv(read_table(spark, tables_dir, "sheet_rows"), specs_of(spark, tables_dir), folder)

