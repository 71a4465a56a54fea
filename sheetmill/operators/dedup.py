"""Keep-first de-duplication by item key, and the audits built on it.

The first row of a key is the one with the lowest sheet row number in its
file.  Keeping it is an aggregation, ``min(row_no)`` or ``min(struct(row_no,
...))`` grouped by ``(source_file, key)``: Spark combines map-side, so a key
that fills a third of a file still sends one row per task through the shuffle.
Copies of a sheet row carry the same key and row number, so they never change
which row is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cells as C
from ..spec import FIXED_FEEDS
from ..sources.tables import read_table, specs_of
from . import rules, shape


# Reference SQL (DuckDB, tables as views).  KEYED_ROWS_SQL ends with the CTE ``k``: one row per
# distinct data row of every wide enough fixed-layout file with its dedup key.
KEYED_ROWS_SQL = r"""
WITH m AS (SELECT * FROM (VALUES ('wide105', 'NWU WCDM'), ('wide88', 'ESG MDM'), ('typed101', 'SCU WCDM'))
           v(feed, marker)),
w AS (SELECT feed, count(*) AS width FROM (SELECT DISTINCT feed, position FROM feed_layouts) GROUP BY feed),
r AS (SELECT DISTINCT ON (source_file, row_no) source_file, row_no, cells FROM sheet_rows),
f AS (SELECT source_file, max(len(cells)) AS n_cells FROM r GROUP BY source_file),
rows AS (
  SELECT r.source_file, r.row_no, m.feed, r.cells[1] AS raw
  FROM r JOIN f USING (source_file)
  JOIN m ON contains(regexp_replace(r.source_file, '^.*/', ''), m.marker)
  JOIN w ON w.feed = m.feed
  WHERE r.row_no >= 3 AND f.n_cells >= w.width),
n AS (
  SELECT *, CASE WHEN raw IS NULL OR raw IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                 '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
            WHEN regexp_full_match(raw, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(trim(raw) AS DOUBLE) END AS x
  FROM rows),
k AS (
  SELECT source_file, row_no, feed,
         CASE WHEN x IS NULL THEN ''
              WHEN x = floor(x) THEN CAST(CAST(x AS HUGEINT) AS VARCHAR)
              WHEN feed = 'wide88' THEN CAST(x AS VARCHAR)
              ELSE printf('%.2f', x) END AS dedup_key
  FROM n)
"""

# First sheet row per dedup key within each loadable file.
DEDUP_KEEP_FIRST_SQL = KEYED_ROWS_SQL + """
SELECT source_file, min(row_no) AS row_no, dedup_key FROM k GROUP BY source_file, feed, dedup_key
"""

# Rows read, kept, removed and unkeyed per loadable file, raw88 files included.
LOAD_AUDIT_SQL = KEYED_ROWS_SQL + """,
raw AS (
  SELECT DISTINCT source_file, row_no, 'raw88' AS feed, CAST(row_no AS VARCHAR) AS dedup_key FROM sheet_rows
  WHERE contains(regexp_replace(source_file, '^.*/', ''), 'SWU MDM') AND lower(source_file) LIKE '%.xlsb'
    AND row_no >= 4),
a AS (SELECT source_file, row_no, feed, dedup_key FROM k WHERE feed <> 'wide88' OR lower(source_file) LIKE '%.xlsb'
      UNION ALL SELECT * FROM raw)
SELECT source_file, feed, count(DISTINCT row_no) AS rows_read, count(DISTINCT dedup_key) AS rows_kept,
       count(DISTINCT row_no) - count(DISTINCT dedup_key) AS rows_removed,
       count(DISTINCT row_no) FILTER (WHERE dedup_key = '' AND feed <> 'raw88') AS unkeyed_rows
FROM a GROUP BY source_file, feed
"""


def with_key(rows: DataFrame, specs, keep) -> DataFrame:
    """``keep`` plus ``dedup_key``, the text by which each row's feed tells items apart ('' when missing).

    Feeds that de-duplicate after cleansing compare the formatted key; the
    others compare the key number itself, printed with all its digits.
    """
    df = rows.select(*keep, rules.key_number(specs[0]).alias("_k"))
    df = df.select(*keep, F.coalesce(C.number_text(F.col("_k")), F.lit("")).alias("_t"))
    key = F.col("_t")
    for spec in specs:
        if spec.dedup != "before":
            key = F.when(F.col("feed") == spec.name, C.formatter(spec.columns[0].cls)(F.col("_t"))).otherwise(key)
    return df.select(*keep, key.alias("dedup_key"))


def all_key_rows(sheet_rows: DataFrame, specs: dict, binary_names_only: bool = False) -> DataFrame:
    """(source_file, row_no, feed, dedup_key) of all fixed-layout feeds in one pass."""
    chosen = [specs[n] for n in FIXED_FEEDS]
    rows = shape.loadable_rows_multi(sheet_rows, chosen, binary_names_only)
    return with_key(rows, chosen, ("source_file", "row_no", "feed"))


def first_per_key(rows: DataFrame, key: str, keep_cols=(), group=("source_file",)) -> DataFrame:
    """The lowest-``row_no`` row of every (group, key), with ``keep_cols`` carried along."""
    best = F.min(F.struct("row_no", *keep_cols)).alias("first")
    return rows.groupBy(*group, key).agg(best).select(*group, key, "first.*")


def kept_keys(sheet_rows: DataFrame, specs: dict) -> DataFrame:
    keys = all_key_rows(sheet_rows, specs)
    return first_per_key(keys, "dedup_key", group=("source_file", "feed"))


def dedup_keep_first(spark, tables_dir: str) -> DataFrame:
    """The first sheet row of every item key within each fixed-layout file."""
    kept = kept_keys(read_table(spark, tables_dir, "sheet_rows"), specs_of(spark, tables_dir))
    return kept.select("source_file", "row_no", "dedup_key")


def removed_duplicates(spark, tables_dir: str) -> DataFrame:
    """Every row that de-duplication drops, with the row kept in its place.

    The kept row numbers (one per key) are joined back to the rows on
    (file, key); adaptive execution splits a hot key's partition on the
    row side.
    """
    specs = specs_of(spark, tables_dir)
    keys = shape.distinct_rows(all_key_rows(read_table(spark, tables_dir, "sheet_rows"), specs))
    kept = (keys.groupBy("source_file", "feed", "dedup_key").agg(F.min("row_no").alias("kept_row_no")))
    return (keys.join(kept, ["source_file", "feed", "dedup_key"])
            .filter(F.col("row_no") > F.col("kept_row_no"))
            .select("source_file", "row_no", "dedup_key", "kept_row_no"))


def unkeyed_rows(spark, tables_dir: str) -> DataFrame:
    """Data rows whose item key is blank or not a number."""
    specs = specs_of(spark, tables_dir)
    sheet_rows = read_table(spark, tables_dir, "sheet_rows")
    parts = []
    for name in FIXED_FEEDS:
        spec = specs[name]
        rows = shape.data_rows(shape.fitting_rows(shape.feed_rows(sheet_rows, spec), spec), spec)
        parts.append(rows.filter(rules.key_number(spec).isNull()).select(
            "source_file", "row_no", F.get(F.col("cells"), 0).alias("raw_key"),
            F.forall("cells", lambda x: x.isNull()).alias("blank_row")))
    return shape.distinct_rows(shape._union(parts))


def audit_of(sheet_rows: DataFrame, specs: dict) -> DataFrame:
    """Per loadable file: rows read, kept, removed and without a usable key.

    Two partial aggregations: distinct rows per (file, key), then per file.
    """
    keys = all_key_rows(sheet_rows, specs, binary_names_only=True).select("source_file", "feed", "row_no", "dedup_key")
    raw = specs["raw88"]
    raw_rows = shape.loadable_rows(sheet_rows, raw).select(
        "source_file", F.lit(raw.name).alias("feed"), "row_no",
        F.col("row_no").cast("string").alias("dedup_key"))
    per_key = (keys.unionByName(raw_rows)
               .groupBy("source_file", "feed", "dedup_key")
               .agg(F.count_distinct("row_no").alias("n")))
    unkeyed = F.when((F.col("dedup_key") == "") & (F.col("feed") != raw.name), F.col("n")).otherwise(0)
    return (per_key.groupBy("source_file", "feed")
            .agg(F.sum("n").alias("rows_read"), F.count("*").alias("rows_kept"),
                 F.sum(unkeyed).alias("unkeyed_rows"))
            .select("source_file", "feed", F.col("rows_read").cast("long"), F.col("rows_kept").cast("long"),
                    (F.col("rows_read") - F.col("rows_kept")).cast("long").alias("rows_removed"),
                    F.col("unkeyed_rows").cast("long")))


def load_audit(spark, tables_dir: str) -> DataFrame:
    """Rows read, duplicates removed, rows kept and unkeyed rows per loadable file."""
    return audit_of(read_table(spark, tables_dir, "sheet_rows"), specs_of(spark, tables_dir))


def approx_key_count(spark, tables_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct item keys per file and per feed."""
    keys = all_key_rows(read_table(spark, tables_dir, "sheet_rows"), specs_of(spark, tables_dir))
    k = F.when(F.col("dedup_key") != "", F.col("dedup_key"))
    per_file = keys.groupBy("source_file").agg(F.approx_count_distinct(k, 0.01).alias("n")).select(
        F.lit("file").alias("scope"), F.col("source_file").alias("name"), F.col("n").cast("double").alias("approx_keys"))
    per_feed = keys.groupBy("feed").agg(F.approx_count_distinct(k, 0.01).alias("n")).select(
        F.lit("feed").alias("scope"), F.col("feed").alias("name"), F.col("n").cast("double").alias("approx_keys"))
    return per_file.unionByName(per_feed)


def key_conflicts_of(kept: DataFrame) -> DataFrame:
    return (kept.filter(F.col("mdm_sort") != "")
            .groupBy("feed", "mdm_sort")
            .agg(F.count_distinct("source_file").alias("n_files"),
                 F.count_distinct(C.digest("fields")).alias("n_versions"),
                 F.min("source_file").alias("first_file"), F.max("source_file").alias("last_file"))
            .filter(F.col("n_files") >= 2))


def key_conflicts(spark, tables_dir: str) -> DataFrame:
    """Item keys kept in more than one file of a feed, and whether their rows disagree."""
    from ..plans.feeds import kept_rows_all
    return key_conflicts_of(kept_rows_all(spark, tables_dir))


def cross_file_dedup_of(kept: DataFrame, target: DataFrame) -> DataFrame:
    """One row per feed and item key across all files: the row of the latest file.

    Files are ordered by name, which carries the drop date; within a file the
    kept row is already unique.  Rows without a key ('' after cleansing) stay
    one per file.  One partial aggregation does both.  Each row says whether
    its key is already in the feed's target.
    """
    scope = F.when(F.col("mdm_sort") == "", F.col("source_file"))
    best = (kept.withColumn("_scope", scope)
            .groupBy("feed", "mdm_sort", "_scope")
            .agg(F.max(F.struct("source_file", F.negative("row_no").alias("neg_row"), "fields")).alias("b"),
                 F.count("*").alias("n_files"))
            .select("feed", F.col("b.source_file").alias("source_file"),
                    F.negative(F.col("b.neg_row")).alias("row_no"), "mdm_sort", F.col("b.fields").alias("fields"),
                    "n_files"))
    in_target = (target.filter(F.col("mdm_sort").isNotNull())
                 .select("feed", F.col("mdm_sort").alias("key_value")).distinct()
                 .withColumn("in_target", F.lit(True)))
    out = best.withColumn("key_value", F.col("mdm_sort").try_cast("double"))
    return (out.join(in_target, ["feed", "key_value"], "left")
            .select("feed", "source_file", "row_no", "mdm_sort", "fields", "n_files",
                    F.coalesce("in_target", F.lit(False)).alias("in_target")))


def cross_file_dedup(spark, tables_dir: str) -> DataFrame:
    """Kept rows of every fixed-layout feed with each item key loaded once across files."""
    from ..plans.feeds import kept_rows_all
    return cross_file_dedup_of(kept_rows_all(spark, tables_dir), read_table(spark, tables_dir, "target_records"))
