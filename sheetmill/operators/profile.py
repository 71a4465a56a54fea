"""Data-quality reports over fixed-layout sheets: header drift, column profiles, unparsed values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cells as C
from ..spec import FIXED_FEEDS
from ..sources.tables import read_table, specs_of
from . import rules, shape

PASSTHROUGH_CLASSES = ("date", "number", "currency", "percent", "phone")


def schema_drift_of(sheet_rows: DataFrame, specs: dict) -> DataFrame:
    parts = []
    for name in FIXED_FEEDS:
        spec = specs[name]
        heads = shape.distinct_rows(shape.feed_rows(sheet_rows, spec).filter(F.col("row_no") == spec.header_row))
        labels = shape.labels_array(spec)
        n = F.greatest(F.size("cells"), F.lit(spec.width))
        df = heads.select("source_file", "cells", F.explode(F.sequence(F.lit(0), n - 1)).alias("position"))
        df = df.select("source_file", F.col("position").cast("int"),
                       F.get(F.col("cells"), F.col("position")).alias("header"),
                       F.get(labels, F.col("position")).alias("expected"))
        parts.append(df.filter(F.col("expected").isNull() | ~F.col("header").eqNullSafe(F.col("expected"))))
    return shape._union(parts)


def schema_drift(spark, tables_dir: str) -> DataFrame:
    """Header cells that differ from the feed layout or lie beyond it, per file and position."""
    return schema_drift_of(read_table(spark, tables_dir, "sheet_rows"), specs_of(spark, tables_dir))


def _mapped_with_class(spark, tables_dir: str) -> DataFrame:
    """Loaded cells of fitting fixed-layout files with feed, label and class, in one pass."""
    specs = specs_of(spark, tables_dir)
    chosen = [specs[n] for n in FIXED_FEEDS]
    sheet_rows = read_table(spark, tables_dir, "sheet_rows")
    rows = shape.distinct_rows(shape.loadable_rows_multi(sheet_rows, chosen, binary_names_only=False))

    def meta(spec, cols):
        return F.array(*[F.struct(F.lit(c.position).alias("position"), F.lit(c.label).alias("label"),
                                  F.lit(c.cls).alias("class")) for c in cols])

    metas = rules._per_feed(rules._layouts(chosen), "feed", meta)
    df = rows.select("feed", "cells", F.explode(metas).alias("m")).filter(F.col("m.position") < F.size("cells"))
    return df.select("feed", F.col("m.position").cast("int").alias("position"), F.col("m.label").alias("label"),
                     F.col("m.class").alias("class"), F.get(F.col("cells"), F.col("m.position")).alias("value"))


def _passes(df: DataFrame):
    cls = F.col("class")
    v = F.col("value")
    cond = F.lit(False)
    for c in PASSTHROUGH_CLASSES:
        cond = F.when(cls == c, C.passes_through(c, v)).otherwise(cond)
    return (F.col("position") != 0) & ~C.is_missing(v) & cond


def column_profile(spark, tables_dir: str) -> DataFrame:
    """Per feed and loaded column: cells, missing cells, unparsed cells and distinct values."""
    df = _mapped_with_class(spark, tables_dir)
    missing = C.is_missing(F.col("value"))
    return (df.groupBy("feed", "position", "label", "class")
            .agg(F.count("*").alias("n_cells"),
                 F.sum(missing.cast("long")).alias("n_missing"),
                 F.sum(_passes(df).cast("long")).alias("n_passthrough"),
                 F.count_distinct(F.when(~missing, F.col("value"))).alias("n_distinct")))


def passthrough_values(spark, tables_dir: str) -> DataFrame:
    """Raw values that the date, number, currency, percent and phone formatters leave unparsed."""
    df = _mapped_with_class(spark, tables_dir)
    return (df.filter(_passes(df))
            .groupBy("feed", "position", "label", "class", "value")
            .agg(F.count("*").alias("n_cells")))
