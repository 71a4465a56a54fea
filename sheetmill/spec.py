"""Feed specifications: what a catalogue feed looks like and how it is loaded.

A feed is recognised by a marker in the file name and is described by a layout
(position, label, column class, early coercion, target field id).  Layouts are
data: they come from a ``feed_layouts`` table, are tiny and fixed in size, and
are the only thing this library ever brings to the driver besides headers.
Everything else about a feed (marker, first data row, width, dedup timing,
payload format) lives in :data:`PRESETS`.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole-cell, case-sensitive texts that a spreadsheet-to-table read treats as
# missing (the default missing-value list of the pandas CSV reader).
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Column classes, each with its own cell formatter.
CLASSES = ("text", "date", "number", "currency", "percent", "flag", "phone", "email")

# Rows per JSON batch and per bulk payload block.
BATCH_SIZE = 1000


@dataclass(frozen=True)
class LayoutColumn:
    position: int
    label: str
    cls: str
    early: str | None = None
    field_id: int | None = None


@dataclass(frozen=True)
class FeedSpec:
    """How one feed's files are found, shaped, cleansed and loaded."""

    name: str
    marker: str                       # case-sensitive substring of the file name
    route_extensions: tuple[str, ...] | None  # name must contain one (any case); None = any
    binary_only: bool                 # reads binary workbooks only
    header_row: int                   # 1-based sheet row holding the labels
    first_data_row: int               # 1-based first data row
    max_cells: int | None             # keep only this many leading cells
    dedup: str | None                 # 'after' or 'before' cleansing, None = no dedup
    email_rule: str = "lower"         # 'lower' or 'trim'
    key_class: str | None = None      # class override for the key column
    payload: str = "xml"              # 'xml' bulk load or 'json' batches
    purge: bool = True                # purge keys above zero before a load
    columns: tuple[LayoutColumn, ...] = field(default_factory=tuple)

    @property
    def fixed(self) -> bool:
        return self.payload == "xml"

    @property
    def width(self) -> int:
        return len(self.columns)

    @property
    def loaded(self) -> tuple[LayoutColumn, ...]:
        return tuple(c for c in self.columns if c.field_id is not None)

    def with_columns(self, columns) -> "FeedSpec":
        cols = tuple(sorted(columns, key=lambda c: c.position))
        labels = [c.label for c in cols]
        if len(set(labels)) != len(labels):
            raise ValueError(f"feed {self.name}: duplicate labels in layout")
        if [c.position for c in cols] != list(range(len(cols))):
            raise ValueError(f"feed {self.name}: layout positions must be 0..n-1")
        return replace(self, columns=cols)


# The four feed presets.  Markers are the case-sensitive name parts that
# identify each feed's files.
PRESETS: dict[str, FeedSpec] = {
    "wide105": FeedSpec("wide105", "NWU WCDM", (".xlsb", ".xlsm"), False, 2, 3, None, "after"),
    "wide88": FeedSpec("wide88", "ESG MDM", None, True, 2, 3, 88, "before",
                       email_rule="trim", key_class="text"),
    "typed101": FeedSpec("typed101", "SCU WCDM", (".xlsb", ".xlsm"), False, 2, 3, None, "after"),
    "raw88": FeedSpec("raw88", "SWU MDM", None, True, 2, 4, 88, None, payload="json", purge=False),
}

FIXED_FEEDS = ("wide105", "wide88", "typed101")
ALL_FEEDS = ("wide105", "wide88", "typed101", "raw88")


def load_specs(layouts: DataFrame, feeds=ALL_FEEDS) -> dict[str, FeedSpec]:
    """Attach the layouts of a ``feed_layouts`` table to the presets.

    The table holds one row per feed and position (a few hundred rows that do
    not grow with the data), so it is collected once.  Repeated identical rows
    are tolerated.
    """
    rows = (layouts.select("feed", "position", "label", "class", "early", "field_id")
            .dropDuplicates(["feed", "position"]).collect())
    by_feed: dict[str, list[LayoutColumn]] = {}
    for r in rows:
        by_feed.setdefault(r["feed"], []).append(
            LayoutColumn(int(r["position"]), r["label"], r["class"], r["early"],
                         None if r["field_id"] is None else int(r["field_id"])))
    specs = {}
    for name in feeds:
        spec = PRESETS[name]
        specs[name] = spec.with_columns(by_feed.get(name, [])) if spec.fixed else spec
    return specs


def file_name(path: Column) -> Column:
    """The text after the last ``/`` of a path."""
    return F.substring_index(path, "/", -1)


def marker_feeds(path: Column, specs, require_extension: bool = False) -> Column:
    """Array of the feeds whose marker occurs in the file name of ``path``.

    With ``require_extension`` the feeds that insist on a workbook extension
    (any case) must also find it in the name, as the folder router does.
    """
    name = file_name(path)
    lowered = F.lower(name)
    hits = []
    for spec in specs:
        cond = name.contains(spec.marker)
        if require_extension and spec.route_extensions:
            ext_ok = F.lit(False)
            for ext in spec.route_extensions:
                ext_ok = ext_ok | lowered.contains(ext)
            cond = cond & ext_ok
        hits.append(F.when(cond, F.lit(spec.name)))
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def ends_with_binary_workbook(path: Column) -> Column:
    return F.lower(path).endswith(".xlsb")
