"""Ordered batching of a file's rows and delivery progress over service answers.

Numbering a file's rows 1, 2, ... in sheet order is done in two levels so no
task ever holds a whole file: rows are counted per block of consecutive sheet
rows, block offsets are running sums over that small table, and each row's
number is its block offset plus its rank inside the block (at most one block
of rows per window group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..spec import BATCH_SIZE
from ..sources.tables import read_table, specs_of
from . import shape

BLOCK_ROWS = 4096


def number_rows(rows: DataFrame, part: str = "source_file", order: str = "row_no",
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``seq``: 1, 2, ... per ``part`` in ``order`` (values of ``order`` unique per part)."""
    blocked = rows.withColumn("_block", F.floor(F.col(order) / block_rows))
    counts = blocked.groupBy(part, "_block").agg(F.count("*").alias("_n"))
    w = Window.partitionBy(part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(part, "_block", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(part, "_block").orderBy(order)
    return (blocked.join(offsets, [part, "_block"])
            .withColumn("seq", F.col("_offset") + F.row_number().over(inner))
            .drop("_block", "_offset"))


def batch_of(seq, size: int = BATCH_SIZE):
    return (F.floor((seq - 1) / size) + 1).cast("int")


def assign_batches(spark, tables_dir: str) -> DataFrame:
    """Batches of 1,000 raw88 data rows per file, in sheet order, numbered from 1."""
    spec = specs_of(spark, tables_dir)["raw88"]
    rows = shape.distinct_rows(shape.data_rows(shape.feed_rows(read_table(spark, tables_dir, "sheet_rows"), spec),
                                               spec)).select("source_file", "row_no")
    return number_rows(rows).select("source_file", "row_no", batch_of(F.col("seq")).alias("batch_no"))


def delivery_progress_of(responses: DataFrame) -> DataFrame:
    """Running delivered rows per delivery of JSON batches, stopping at the first failure.

    Windows are per file over its answers (a few per batch sent), never over
    the whole table.
    """
    r = responses.dropDuplicates(["response_id"])
    w_file = Window.partitionBy("source_file").orderBy("response_id").rowsBetween(Window.unboundedPreceding, 0)
    r = r.withColumn("delivery_no", F.sum((F.col("batch_no") == 1).cast("int")).over(w_file).cast("int"))
    w_del = (Window.partitionBy("source_file", "delivery_no").orderBy("response_id")
             .rowsBetween(Window.unboundedPreceding, 0))
    r = r.withColumn("stopped", F.max((F.col("status") != 200).cast("int")).over(w_del) == 1)
    r = r.withColumn("delivered_rows",
                     F.sum(F.when(~F.col("stopped"), F.col("n_rows")).otherwise(0)).over(w_del).cast("long"))
    return r.select("source_file", "delivery_no", "batch_no", "status", "n_rows", "delivered_rows", "stopped")


def delivery_progress(spark, tables_dir: str) -> DataFrame:
    """Delivered rows of each JSON batch delivery, from the logged answers of raw88 files."""
    resp = read_table(spark, tables_dir, "load_responses")
    resp = resp.filter(F.col("source_file").contains("SWU MDM")
                       & F.substring_index("source_file", "/", -1).contains("SWU MDM"))
    return delivery_progress_of(resp)
