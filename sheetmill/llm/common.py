"""What the corpus operators share: stored intermediate tables and running totals."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import work_dir

# Words are runs of characters other than these ASCII spaces.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared work folder and read back.

    Later steps start from the files, so they neither repeat the work before
    them nor depend on the executors that did it.  Every call writes a folder
    of its own below ``spark.checkpoint.dir``.  Shuffle files of the job are
    removed from the executors' disks once the table is complete.
    """
    spark = df.sparkSession
    path = work_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    before = spark.conf.get(_REMOVE_SHUFFLES, "false")
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def with_place(df: DataFrame) -> DataFrame:
    """``df`` with __place, the Parquet file and the number of each row in it; other tables are stored first."""
    place = F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return df.select("*", place.alias("__place"))
    except AnalysisException:
        return stored(df, "in-order").select("*", place.alias("__place"))


def file_order(file: Column) -> tuple[Column, Column]:
    """What Spark's part files sort by: a longer name has a higher number, so part-100000 comes after part-99999."""
    return F.length(file), file


def with_row_key(df: DataFrame) -> DataFrame:
    """``df`` with __key, a number of its own for each row, which stays the same whenever the table is read."""
    placed = with_place(df)
    files = placed.select(F.col("__place.file").alias("__file")).distinct()  # one row a file, read from the files' ends
    numbered = files.select("__file", F.row_number().over(Window.orderBy(*file_order(F.col("__file")))).cast("long").alias("__number"))
    key = F.shiftleft("__number", 36) + F.col("__place.row")
    return (placed.join(F.broadcast(numbered), F.col("__place.file") == F.col("__file")).withColumn("__key", key)
            .drop("__place", "__file", "__number"))


def running_total(df: DataFrame, value: str, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the same ``keys``.

    Rows are dealt into ranges of (``keys``, ``order``), so a key that holds
    most rows spans many ranges: each range sums its own rows, and the totals
    of the ranges before it (one row per key and range) are added afterwards.
    ``df`` should be a stored table, as its rows are read twice.
    """
    block, before = f"__{name}_block", f"__{name}_before"
    dealt = stored(df.repartitionByRange(*[F.col(c).asc_nulls_last() for c in [*keys, *order]])
                   .withColumn(block, F.spark_partition_id()), name)
    by_block = Window.partitionBy(*keys, block).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    earlier = Window.partitionBy(*keys or [F.lit(0)]).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    totals = (dealt.groupBy(*keys, block).agg(F.sum(value).alias(before))
              .withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0))))
    here = F.sum(value).over(by_block.rowsBetween(Window.unboundedPreceding, 0)) - F.col(value)
    a, b = dealt.withColumn(name, here).alias("a"), totals.alias("b")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in [*keys, block]]
    on = same[0]
    for c in same[1:]:
        on = on & c
    return (a.join(b, on, "left")
            .select(*[F.col(f"a.{c}") for c in df.columns],
                    (F.col(f"a.{name}") + F.coalesce(F.col(f"b.{before}"), F.lit(0))).cast("long").alias(name)))


def word_count(text: Column) -> Column:
    """How many words a text has; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once per row."""
    return F.transform(F.array(value), body)[0]
