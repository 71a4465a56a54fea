"""Shaping decoded sheets: feed tagging, width checks, header handling, positions.

Input is the decoded sheet grid ``(source_file, row_no, cells, kinds)``, one
row per sheet row.  Copies of a sheet row (same file and row number) may occur
and count once.  Every operator here is a narrow projection or a filter, except
the per-file width aggregate and the explicit de-duplication of copies.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType
from pyspark.sql.window import Window

from ..functions import cells as C
from ..spec import FIXED_FEEDS, FeedSpec, ends_with_binary_workbook, file_name, marker_feeds
from ..sources.tables import read_table, ship_package, specs_of

SHEET_COLUMNS = ("source_file", "row_no", "cells", "kinds")


# Reference SQL (DuckDB) for header skipping and width checks.
SKIP_HEADER_ROWS_SQL = """
SELECT DISTINCT source_file, row_no, cells FROM sheet_rows
WHERE row_no > CASE WHEN contains(regexp_replace(source_file, '^.*/', ''), 'SWU MDM') THEN 3 ELSE 2 END
"""

WIDTH_CHECK_SQL = """
WITH f AS (SELECT source_file, regexp_replace(source_file, '^.*/', '') AS name, max(len(cells)) AS n_cells
           FROM sheet_rows GROUP BY source_file),
l AS (SELECT feed, count(*) AS layout_cells FROM (SELECT DISTINCT feed, position FROM feed_layouts) GROUP BY feed),
m AS (SELECT * FROM (VALUES ('wide105', 'NWU WCDM'), ('wide88', 'ESG MDM'), ('typed101', 'SCU WCDM')) v(feed, marker))
SELECT f.source_file, m.feed, CAST(f.n_cells AS INTEGER) AS n_cells, CAST(l.layout_cells AS INTEGER) AS layout_cells,
       f.n_cells >= l.layout_cells AS fits
FROM f JOIN m ON contains(f.name, m.marker) JOIN l ON l.feed = m.feed
"""


def distinct_rows(rows: DataFrame) -> DataFrame:
    """One row per (source_file, row_no); repeated sheet rows are exact copies."""
    return rows.dropDuplicates(["source_file", "row_no"])


def marker_filter(spec: FeedSpec, path: str = "source_file") -> Column:
    """Files of a feed: the marker occurs in the file name (pushed to the scan)."""
    return F.col(path).contains(spec.marker) & file_name(F.col(path)).contains(spec.marker)


def feed_rows(sheet_rows: DataFrame, spec: FeedSpec, binary_names_only: bool = False) -> DataFrame:
    """The sheet rows of one feed's files, with a ``feed`` column."""
    cond = marker_filter(spec)
    if binary_names_only:
        cond = cond & ends_with_binary_workbook(F.col("source_file"))
    return sheet_rows.filter(cond).withColumn("feed", F.lit(spec.name))


def file_widths(rows: DataFrame, path: str = "source_file") -> DataFrame:
    """Cells per row of each file (the largest, should rows differ).

    A partial aggregate: one small row per file crosses the shuffle.
    """
    return rows.groupBy(path).agg(F.max(F.size("cells")).alias("n_cells"))


def fitting_rows(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows of files at least as wide as the feed's layout.

    All rows of a sheet have the same number of cells, so each row tells.
    """
    return rows.filter(F.size("cells") >= spec.width)


def data_rows(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    return rows.filter(F.col("row_no") >= spec.first_data_row)




def loadable_rows(sheet_rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Data rows of the feed's files that load: fitting width (fixed feeds)
    and, for binary-only feeds, a binary workbook name."""
    rows = feed_rows(sheet_rows, spec, binary_names_only=spec.binary_only)
    if spec.fixed:
        rows = fitting_rows(rows, spec)
    return data_rows(rows, spec)


def loadable_rows_multi(sheet_rows: DataFrame, specs, binary_names_only: bool = True, headers: bool = False) -> DataFrame:
    """Loadable data rows of several feeds in one pass, with a ``feed`` column.

    Feeds that read binary workbooks only load files named so; reports on the
    sheets themselves look at all files (``binary_names_only=False``).  With
    ``headers``, rows above the first data row are returned as well.

    One scan reads the rows of every feed (the markers are OR-ed into the
    pushed filter), and each row is checked against its own feed's width and
    first data row; all rows of a sheet have the same number of cells.
    """
    specs = list(specs)
    conds = []
    for spec in specs:
        cond = marker_filter(spec)
        if spec.binary_only and binary_names_only:
            cond = cond & ends_with_binary_workbook(F.col("source_file"))
        conds.append((spec, cond))
    any_feed = conds[0][1]
    for _, cond in conds[1:]:
        any_feed = any_feed | cond
    rows = sheet_rows.filter(any_feed)
    tagged = rows.withColumn("feed", F.explode(F.filter(F.array(*[F.when(c, F.lit(s.name)) for s, c in conds]),
                                                         lambda x: x.isNotNull())))
    width = F.lit(0)
    first = F.lit(1)
    for spec in specs:
        width = F.when(F.col("feed") == spec.name, F.lit(spec.width if spec.fixed else 0)).otherwise(width)
        first = F.when(F.col("feed") == spec.name, F.lit(1 if headers else spec.first_data_row)).otherwise(first)
    checked = (tagged.filter(F.col("row_no") >= first)
               .filter(F.size("cells") >= width))
    # Cell kinds only matter to feeds with early flag columns; drop them for the rest
    # before the rows move.
    flagged = [s.name for s in specs if any(c.early == "flag" for c in s.columns)]
    if "kinds" in checked.columns:
        empty = F.array().cast("array<string>")
        checked = checked.withColumn("kinds", F.when(F.col("feed").isin(*flagged), F.col("kinds")).otherwise(empty)
                                     if flagged else empty)
    return checked


def labels_array(spec: FeedSpec) -> Column:
    return F.array(*[F.lit(c.label) for c in spec.columns])


# ---------------------------------------------------------------------------
# Queries over the sheet grid
# ---------------------------------------------------------------------------

def width_check_of(sheet_rows: DataFrame, specs: dict) -> DataFrame:
    parts = []
    for name in FIXED_FEEDS:
        spec = specs[name]
        parts.append(file_widths(feed_rows(sheet_rows, spec))
                     .select("source_file", F.lit(name).alias("feed"),
                             F.col("n_cells").cast("int").alias("n_cells"),
                             F.lit(spec.width).cast("int").alias("layout_cells"))
                     .withColumn("fits", F.col("n_cells") >= F.col("layout_cells")))
    return _union(parts)


def width_check(spark, tables_dir: str) -> DataFrame:
    """Whether each fixed-layout sheet is at least as wide as its feed's layout."""
    return width_check_of(read_table(spark, tables_dir, "sheet_rows"), specs_of(spark, tables_dir))


def skip_header_rows(spark, tables_dir: str) -> DataFrame:
    """Drop title and header rows: three for raw88 sheets, two for all others."""
    rows = read_table(spark, tables_dir, "sheet_rows")
    n = F.when(file_name(F.col("source_file")).contains("SWU MDM"), 3).otherwise(2)
    return distinct_rows(rows.filter(F.col("row_no") > n)).select("source_file", "row_no", "cells")


def positions_of(rows: DataFrame, spec: FeedSpec, loaded_only: bool = False) -> DataFrame:
    """One row per data row and layout position present in the row."""
    cols = spec.loaded if loaded_only else spec.columns
    pos = F.array(*[F.lit(c.position) for c in cols])
    lab = F.array(*[F.lit(c.label) for c in cols])
    exploded = rows.select("source_file", "row_no", "cells",
                           F.explode(F.arrays_zip(pos.alias("position"), lab.alias("label"))).alias("p"))
    return (exploded.filter(F.col("p.position") < F.size("cells"))
            .select("source_file", "row_no", F.col("p.position").cast("int").alias("position"),
                    F.col("p.label").alias("label"),
                    F.get(F.col("cells"), F.col("p.position")).alias("value")))


def rename_by_position_of(sheet_rows: DataFrame, specs: dict) -> DataFrame:
    parts = []
    for name in FIXED_FEEDS:
        spec = specs[name]
        rows = distinct_rows(data_rows(feed_rows(sheet_rows, spec), spec))
        parts.append(positions_of(rows, spec))
    return _union(parts)


def rename_by_position(spark, tables_dir: str) -> DataFrame:
    """Name the cells of fixed-layout sheets by column position; header text is ignored."""
    return rename_by_position_of(read_table(spark, tables_dir, "sheet_rows"), specs_of(spark, tables_dir))


def project_mapped_of(sheet_rows: DataFrame, specs: dict, with_feed: bool = False) -> DataFrame:
    parts = []
    for name in FIXED_FEEDS:
        spec = specs[name]
        rows = distinct_rows(data_rows(fitting_rows(feed_rows(sheet_rows, spec), spec), spec))
        df = positions_of(rows, spec, loaded_only=True)
        if with_feed:
            df = df.withColumn("feed", F.lit(name))
        parts.append(df)
    return _union(parts)


def project_mapped(spark, tables_dir: str) -> DataFrame:
    """Loaded layout columns in layout order; files narrower than the layout yield nothing."""
    return project_mapped_of(read_table(spark, tables_dir, "sheet_rows"), specs_of(spark, tables_dir))


def blank_missing(spark, tables_dir: str) -> DataFrame:
    """Null, ``nan`` and ``NaN`` cells of fixed-layout data rows become ''."""
    df = rename_by_position(spark, tables_dir)
    return df.withColumn("value", C.blank_missing(F.col("value"), ("nan", "NaN")))


def keep_first_columns(spark, tables_dir: str) -> DataFrame:
    """The first 88 cells of every wide88 and raw88 sheet row, headers included."""
    rows = read_table(spark, tables_dir, "sheet_rows")
    name = file_name(F.col("source_file"))
    rows = rows.filter((F.col("source_file").contains("ESG MDM") & name.contains("ESG MDM"))
                       | (F.col("source_file").contains("SWU MDM") & name.contains("SWU MDM")))
    return distinct_rows(rows).select("source_file", "row_no", F.slice("cells", 1, 88).alias("cells"))


def raw_data_cells(sheet_rows: DataFrame, spec: FeedSpec, binary_names_only: bool = False) -> DataFrame:
    """raw88 data rows with their first ``max_cells`` cells, copies removed."""
    rows = distinct_rows(data_rows(feed_rows(sheet_rows, spec, binary_names_only), spec))
    return rows.select("source_file", "row_no", F.slice("cells", 1, spec.max_cells).alias("cells"))


def null_missing(spark, tables_dir: str) -> DataFrame:
    """raw88 data cells with missing tokens and ``nan`` turned into nulls."""
    spec = specs_of(spark, tables_dir)["raw88"]
    rows = raw_data_cells(read_table(spark, tables_dir, "sheet_rows"), spec)
    return rows.select("source_file", "row_no", F.posexplode("cells").alias("position", "value")).select(
        "source_file", "row_no", F.col("position").cast("int"), C.null_missing(F.col("value")).alias("value"))


def header_labels(sheet_rows: DataFrame, spec: FeedSpec, binary_names_only: bool = False) -> DataFrame:
    """(source_file, labels): unique labels from each raw sheet's header row.

    Only one header row per file reaches Python, where labels are made unique
    in position order (blank -> ``Unnamed: <position>``, repeats get ``.1``,
    ``.2`` ...).
    """
    ship_package(sheet_rows.sparkSession)
    heads = distinct_rows(feed_rows(sheet_rows, spec, binary_names_only)
                          .filter(F.col("row_no") == spec.header_row))
    return heads.select("source_file", unique_labels(F.slice("cells", 1, spec.max_cells)).alias("labels"))


def _make_unique(labels):
    out, counts = [], {}
    for i, lab in enumerate(labels):
        lab = f"Unnamed: {i}" if lab is None or lab == "" else lab
        n = counts.get(lab, 0)
        name = lab
        while n > 0:
            counts[lab] = n + 1
            name = f"{lab}.{n}"
            n = counts.get(name, 0)
        counts[name] = n + 1
        out.append(name)
    return out


@pandas_udf(ArrayType(StringType()))
def _unique_labels(col: pd.Series) -> pd.Series:
    return col.map(lambda a: None if a is None else _make_unique(list(a)))


def unique_labels(cells: Column) -> Column:
    return _unique_labels(cells)


def promote_header(spark, tables_dir: str) -> DataFrame:
    """raw88 column labels from sheet row 2, first 88 cells, made unique."""
    spec = specs_of(spark, tables_dir)["raw88"]
    heads = header_labels(read_table(spark, tables_dir, "sheet_rows"), spec)
    return heads.select("source_file", F.posexplode("labels").alias("position", "label")).select(
        "source_file", F.col("position").cast("int"), "label")


def preview_rows(spark, tables_dir: str) -> DataFrame:
    """The five lowest data rows of every sheet, for a person to eyeball.

    ``dense_rank() <= 5`` plans as a window group limit, so each task keeps the
    rows of five row numbers per file before the shuffle; copies go last.
    """
    rows = read_table(spark, tables_dir, "sheet_rows")
    first = F.when(file_name(F.col("source_file")).contains("SWU MDM"), 4).otherwise(3)
    w = Window.partitionBy("source_file").orderBy("row_no")
    lowest = rows.filter(F.col("row_no") >= first).withColumn("rn", F.dense_rank().over(w)).filter(F.col("rn") <= 5)
    return distinct_rows(lowest).select("source_file", "row_no", "cells")


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
