"""Column rules: early typed coercion and per-class cleansing of sheet cells.

For each feed the layout becomes constant arrays (class and early coercion
per position) that drive native array transforms over a row's ``cells``.
The plan is the same small size for any layout width, every parse runs once
per cell, and nothing here touches rows in Python.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import cells as C
from ..spec import FIXED_FEEDS, FeedSpec, LayoutColumn
from ..sources.tables import read_table, specs_of
from . import shape


def cell(i: int, cells: str = "cells") -> Column:
    return F.get(F.col(cells), i)


def key_number(spec: FeedSpec, cells: str = "cells") -> Column:
    """The item key (position 0) parsed as a number; missing or non-numbers give null."""
    return C.coerce_number(C.null_missing(cell(0, cells)))


def _early(col: LayoutColumn) -> str | None:
    return "number" if col.position == 0 else col.early


def _lits(values) -> Column:
    """A constant array<string> as one literal (nulls allowed)."""
    return F.lit([v for v in values]).cast("array<string>") if any(v is not None for v in values) else \
        F.array_repeat(F.lit(None).cast("string"), len(values))


def pick(arr: str, positions) -> Column:
    """The elements of array column ``arr`` at ``positions`` (ascending), as one small expression."""
    positions = list(positions)
    head = F.slice(F.col(arr), 1, positions[-1] + 1)
    if positions == list(range(len(positions))):
        return head
    return F.filter(head, lambda x, i: F.array_contains(F.lit(positions), i))


def _session_key() -> str:
    from pyspark import SparkContext
    sc = SparkContext._active_spark_context
    return sc.applicationId if sc is not None else ""


def _effective_class(spec: FeedSpec, c: LayoutColumn) -> str:
    cls = spec.key_class if (c.position == 0 and spec.key_class) else c.cls
    return "email_trim" if cls == "email" and spec.email_rule == "trim" else cls


def _per_feed(layouts, feed: str, build) -> Column:
    """One per-row value chosen by the row's feed (a constant when there is one layout)."""
    if len(layouts) == 1:
        return build(*layouts[0][1:])
    out = None
    for name, spec, cols in layouts:
        cond = F.col(feed) == name
        out = F.when(cond, build(spec, cols)) if out is None else out.when(cond, build(spec, cols))
    return out


@lru_cache(maxsize=64)
def _printed_stages(layouts: tuple, keep: tuple, cells: str, kinds: str, feed: str, session: str):
    """Stages: null missing cells; parse early columns; print them back.

    ``layouts`` is a tuple of ``(feed name, spec, columns)``; each row uses the
    layout of its feed, so several feeds share one pass.  Lambdas only read
    the element they are given (side arrays are zipped first), so a stage
    costs the same however Catalyst fuses projections.
    """
    names = list(keep)
    all_cols = [c for _, _, cols in layouts for c in cols]
    has_early = any(_early(c) for c in all_cols)
    has_flag = any(_early(c) == "flag" for c in all_cols)
    has_ts = any(_early(c) == "timestamp" for c in all_cols)
    picked = _per_feed(layouts, feed, lambda spec, cols: pick(cells, [c.position for c in cols]))
    first = [F.transform(picked, lambda v: C.null_missing(v)).alias("_m")]
    if not has_early:
        return [names + first, names + [F.transform("_m", lambda v: F.coalesce(v, F.lit(""))).alias("_p")]]
    first.append(_per_feed(layouts, feed, lambda spec, cols: _lits([_early(c) for c in cols])).alias("_e"))
    first.append(_per_feed(layouts, feed, lambda spec, cols: pick(kinds, [c.position for c in cols])).alias("_k")
                 if has_flag else F.transform("_m", lambda v: F.lit(None).cast("string")).alias("_k"))

    def parse(s):
        return F.struct(s["_m"].alias("m"), s["_e"].alias("e"), s["_k"].alias("k"),
                        F.when(s["_e"] == "number", C.coerce_number(s["_m"])).alias("n"),
                        (F.when(s["_e"] == "timestamp", C.coerce_timestamp(s["_m"])) if has_ts
                         else F.lit(None).cast("timestamp_ntz")).alias("t"))

    def printed(s):
        e = s["e"]
        out = F.when(e == "number", C.number_text(s["n"]))
        if has_ts:
            out = out.when(e == "timestamp", C.timestamp_text(s["t"]))
        if has_flag:
            out = out.when(e == "flag", C.flag_strict(s["m"], s["k"]))
        return F.coalesce(out.when(e.isNull(), s["m"]), F.lit(""))

    return [names + first,
            names + [F.transform(F.arrays_zip("_m", "_e", "_k"), parse).alias("_s")],
            names + [F.transform("_s", printed).alias("_p")]]


@lru_cache(maxsize=64)
def _format_stages(layouts: tuple, keep: tuple, feed: str, session: str):
    names = list(keep)
    classes = _per_feed(layouts, feed, lambda spec, cols: _lits([_effective_class(spec, c) for c in cols]))

    def parse(s):
        cls = s["_c"]
        return F.struct(s["_p"].alias("p"), cls.alias("c"),
                        F.when(cls.isin("number", "currency", "percent"), C.plain_number(s["_p"])).alias("x"),
                        F.when(cls == "date", C.serial_value(s["_p"])).alias("d"))

    fields = F.transform("_s", lambda s: C.format_by_class(s["c"], s["p"], s["x"], s["d"]))
    return [names + ["_p", classes.alias("_c")],
            names + [F.transform(F.arrays_zip("_p", "_c"), parse).alias("_s")],
            names + [fields.alias("fields")]]


def _run(df: DataFrame, stages) -> DataFrame:
    for cols in stages:
        df = df.select(*cols)
    return df


def _layouts(specs, columns=None) -> tuple:
    return tuple((s.name, s, tuple(s.loaded if columns is None else columns)) for s in specs)


def printed_frame(rows: DataFrame, spec: FeedSpec, keep=("source_file", "row_no"),
                  cells: str = "cells", kinds: str = "kinds", columns=None) -> DataFrame:
    """``keep`` plus ``_p``: each chosen cell as its class formatter sees it.

    Missing cells become ''; the key and typed101's early columns are parsed
    and printed back as text ('' when they do not parse).  Stages are narrow
    projections over arrays, driven by a per-position array of early
    coercions, so each parse runs once per cell and the plan has the same
    small size for an 8-column and a 105-column layout.  The stage
    expressions are built once per feed and session.
    """
    return _run(rows, _printed_stages(_layouts([spec], columns), tuple(keep), cells, kinds, "feed", _session_key()))


def cleansed_frame(rows: DataFrame, spec: FeedSpec, keep=("source_file", "row_no"),
                   cells: str = "cells", kinds: str = "kinds", columns=None) -> DataFrame:
    """``keep`` columns plus ``fields``: the cleansed loaded values in position order.

    After :func:`printed_frame`, numbers and day serials are parsed once per
    cell into side arrays, and one class-driven formatter produces the field.
    """
    return cleansed_frame_multi(rows, [spec], keep, cells, kinds, columns=columns)


def cleansed_frame_multi(rows: DataFrame, specs, keep=("source_file", "row_no"), cells: str = "cells",
                         kinds: str = "kinds", feed: str = "feed", columns=None) -> DataFrame:
    """Cleansed ``fields`` for rows of several feeds at once, each by its own layout (``feed`` column)."""
    layouts = _layouts(specs, columns)
    keep = tuple(keep)
    df = _run(rows, _printed_stages(layouts, keep, cells, kinds, feed, _session_key()))
    return _run(df, _format_stages(layouts, keep, feed, _session_key()))


def coerced_frame(rows: DataFrame, spec: FeedSpec, keep=("source_file", "row_no")) -> DataFrame:
    """``keep`` plus ``values``: typed101's early columns coerced and printed, null on failure."""
    early_cols = [c for c in spec.columns if c.early]
    df = printed_frame(rows, spec, keep, columns=early_cols)
    return df.select(*keep, F.transform("_p", lambda v: F.nullif(v, F.lit(""))).alias("values"))


def key_text(spec: FeedSpec, rows: DataFrame, keep=("source_file", "row_no")) -> DataFrame:
    """``keep`` plus ``dedup_key``: the text a feed compares to keep the first row of each key.

    Feeds that de-duplicate after cleansing compare the formatted key ('' when
    missing); the others compare the parsed number, printed as an integer when
    whole and else as its shortest decimal ('' when missing).
    """
    df = rows.select(*keep, key_number(spec).alias("_k"))
    df = df.select(*keep, F.coalesce(C.number_text(F.col("_k")), F.lit("")).alias("_t"))
    if spec.dedup == "before":
        return df.withColumnRenamed("_t", "dedup_key")
    return df.select(*keep, C.formatter(spec.columns[0].cls)(F.col("_t")).alias("dedup_key"))


# ---------------------------------------------------------------------------
# Queries
# ---------------------------------------------------------------------------

def apply_column_rules_of(sheet_rows: DataFrame, specs: dict, with_labels: bool = False) -> DataFrame:
    """Cleansed loaded cells of every fixed-layout feed, one pass over the sheet rows."""
    chosen = [specs[n] for n in FIXED_FEEDS]
    rows = shape.distinct_rows(shape.loadable_rows_multi(sheet_rows, chosen, binary_names_only=False))
    df = cleansed_frame_multi(rows, chosen, keep=("feed", "source_file", "row_no"))

    def meta(spec, cols):
        return F.array(*[F.struct(F.lit(c.position).alias("position"), F.lit(c.label).alias("label"),
                                  F.lit(c.cls).alias("class")) for c in cols])

    metas = _per_feed(_layouts(chosen), "feed", meta)
    df = df.select("source_file", "row_no", F.explode(F.arrays_zip(metas.alias("m"), F.col("fields").alias("value")))
                   .alias("z"))
    cols = [F.col("source_file"), F.col("row_no"), F.col("z.m.position").cast("int").alias("position")]
    if with_labels:
        cols += [F.col("z.m.label").alias("label"), F.col("z.m.class").alias("class")]
    return df.select(*cols, F.col("z.value").alias("value"))


def apply_column_rules(spark, tables_dir: str) -> DataFrame:
    """Every loaded fixed-layout cell cleansed by its column class."""
    return apply_column_rules_of(read_table(spark, tables_dir, "sheet_rows"), specs_of(spark, tables_dir))


def coerce_columns(spark, tables_dir: str) -> DataFrame:
    """typed101's early-typed columns coerced and printed back as text (null on failure)."""
    spec = specs_of(spark, tables_dir)["typed101"]
    sheet_rows = read_table(spark, tables_dir, "sheet_rows")
    rows = shape.distinct_rows(shape.data_rows(shape.fitting_rows(shape.feed_rows(sheet_rows, spec), spec), spec))
    early = [c for c in spec.columns if c.early]
    pos = F.array(*[F.lit(c.position) for c in early])
    vals = coerced_frame(rows, spec)
    return vals.select("source_file", "row_no", F.explode(F.arrays_zip(pos.alias("p"), F.col("values").alias("v"))
                                                           ).alias("z")).select("source_file", "row_no", F.col("z.p").cast("int").alias("position"),
                                F.col("z.v").alias("value"))


def typed_item_view(spark, tables_dir: str) -> DataFrame:
    """Cleansed values with typed columns for analysis (date, double, decimal, boolean)."""
    df = apply_column_rules_of(read_table(spark, tables_dir, "sheet_rows"), specs_of(spark, tables_dir),
                               with_labels=True)
    text = F.col("value")
    cls = F.col("class")
    num = C.coerce_number(text)
    return df.select(
        "source_file", "row_no", "position", "label", "class", text.alias("text"),
        F.when((cls == "date") & text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
        .alias("as_date"),
        F.when(cls == "number", num).alias("as_double"),
        F.when(cls.isin("currency", "percent"), num.try_cast("decimal(18,2)")).alias("as_decimal"),
        F.when(cls == "flag", F.when(text == "Y", True).when(text == "N", False)).alias("as_flag"),
    )


# Distinct-value tables of each formatter, over the cells of the columns it serves.

def _class_cells(spark, tables_dir: str, classes, feeds=FIXED_FEEDS, early=None) -> DataFrame:
    """Distinct (value, kind) of data-row cells at positions of the given classes."""
    specs = specs_of(spark, tables_dir)
    sheet_rows = read_table(spark, tables_dir, "sheet_rows")
    parts = []
    for name in feeds:
        spec = specs[name]
        if early is not None:
            cols = [c for c in spec.columns if c.early == early]
        else:
            cols = [c for c in spec.columns if c.cls in classes]
        if not cols:
            continue
        rows = shape.data_rows(shape.feed_rows(sheet_rows, spec), spec)
        pos = F.array(*[F.lit(c.position) for c in cols])
        parts.append(rows.select(F.explode(pos).alias("p"), "cells", "kinds").select(
            F.get(F.col("cells"), F.col("p")).alias("value"), F.get(F.col("kinds"), F.col("p")).alias("kind")))
    return shape._union(parts)


def _value_table(spark, tables_dir, classes, fn, feeds=FIXED_FEEDS) -> DataFrame:
    vals = _class_cells(spark, tables_dir, classes, feeds).select("value").distinct()
    return vals.select("value", fn(F.col("value")).alias("result"))


def excel_serial_date(spark, tables_dir):
    """Distinct date-class texts and their ISO form."""
    return _value_table(spark, tables_dir, ("date",), C.excel_serial_date)


def normalize_number(spark, tables_dir):
    """Distinct number-class texts and their printed form."""
    return _value_table(spark, tables_dir, ("number",), C.normalize_number)


def normalize_currency(spark, tables_dir):
    """Distinct currency-class texts of wide105 and typed101 and their two-place form."""
    return _value_table(spark, tables_dir, ("currency",), C.normalize_currency, ("wide105", "typed101"))


def normalize_percent(spark, tables_dir):
    """Distinct percent-class texts of wide105 and typed101 and their two-place form."""
    return _value_table(spark, tables_dir, ("percent",), C.normalize_percent, ("wide105", "typed101"))


def flag_lenient(spark, tables_dir):
    """Distinct flag-class texts and their Y/N or upper-cased form."""
    return _value_table(spark, tables_dir, ("flag",), C.flag_lenient)


def normalize_phone(spark, tables_dir):
    """Distinct phone-class texts and their (ddd) ddd-dddd form."""
    return _value_table(spark, tables_dir, ("phone",), C.normalize_phone)


def normalize_email(spark, tables_dir):
    """Distinct email-class texts of wide105 and typed101, trimmed and lower-cased."""
    return _value_table(spark, tables_dir, ("email",), C.normalize_email, ("wide105", "typed101"))


def trim_email(spark, tables_dir):
    """Distinct email-class texts of wide88, trimmed."""
    return _value_table(spark, tables_dir, ("email",), C.trim_email, ("wide88",))


def clean_text(spark, tables_dir):
    """Distinct text-class texts and their escaped, trimmed form."""
    return _value_table(spark, tables_dir, ("text",), C.clean_text)


def sanitize_xml_value(spark, tables_dir):
    """Distinct text-class texts made safe for a per-record XML field."""
    return _value_table(spark, tables_dir, ("text",), C.sanitize_xml_value)


def coerce_number(spark, tables_dir):
    """Distinct item-key texts and typed101 early-number texts, parsed as numbers."""
    specs = specs_of(spark, tables_dir)
    sheet_rows = read_table(spark, tables_dir, "sheet_rows")
    parts = []
    for name in FIXED_FEEDS:
        spec = specs[name]
        positions = [0] + [c.position for c in spec.columns if c.early == "number" and c.position != 0]
        rows = shape.data_rows(shape.feed_rows(sheet_rows, spec), spec)
        parts.append(rows.select(F.explode(F.array(*[F.lit(p) for p in positions])).alias("p"), "cells")
                     .select(F.get(F.col("cells"), F.col("p")).alias("value")))
    vals = shape._union(parts).distinct()
    return vals.select("value", C.coerce_number(F.col("value")).alias("number"))


def coerce_timestamp(spark, tables_dir):
    """Distinct typed101 early-timestamp texts, parsed as timestamps."""
    vals = _class_cells(spark, tables_dir, (), ("typed101",), early="timestamp").select("value").distinct()
    return vals.select("value", C.coerce_timestamp(F.col("value")).alias("ts"))


def flag_strict(spark, tables_dir):
    """Distinct typed101 early-flag (text, kind) pairs, looked up to Y/N."""
    vals = _class_cells(spark, tables_dir, (), ("typed101",), early="flag").distinct()
    return vals.select("value", "kind", C.flag_strict(F.col("value"), F.col("kind")).alias("flag"))
