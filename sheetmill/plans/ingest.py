"""One ingest cycle over a landed folder: list, route, decode, check, shape, cleanse.

The decoded grid is the only expensive Python step, so a cycle decodes each
(file, decoder) once and materialises the grid with ``checkpoint()`` in the
session's checkpoint folder before the quarantine report, the audit and the
load-ready rows read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import cells as C
from ..operators import profile, shape, target
from ..sinks.releases import Release
from ..sources import files as _files
from ..sources.tables import read_table, specs_of, work_dir
from ..sources.workbooks import decode, extension
from ..spec import ALL_FEEDS, FIXED_FEEDS, file_name
from .feeds import load_ready_rows_multi, raw_records


def decoder_for(feed: F.Column, path: F.Column) -> F.Column:
    """wide105 and typed101 pick by extension; wide88 and raw88 read binary workbooks only."""
    ext = extension(path)
    by_ext = F.when(ext == ".xlsb", F.lit("xlsb")).when(ext == ".xlsm", F.lit("xlsx")).otherwise(F.lit("none"))
    return F.when(feed.isin("wide88", "raw88"), F.lit("xlsb")).otherwise(by_ext)


class Cycle:
    """The frames of one ingest cycle over ``files``, listing rows with one version per path.

    Files from :func:`sources.files.scanned` are ``dealt`` out to tasks already.
    """

    def __init__(self, files: DataFrame, specs: dict, dealt: bool = True):
        self.specs = specs
        self.routed = _files.routes(files).distinct().withColumn("decoder", decoder_for(F.col("feed"), F.col("path")))
        # the path alone tells who reads a file, so its content joins nothing
        decoders = F.array_distinct(F.transform(_files.feeds_of(F.col("path")), lambda feed: decoder_for(feed, F.col("path"))))
        jobs = files.select("path", "content", F.explode(decoders).alias("decoder"))
        self.grid = decode(jobs, F.col("decoder"), dealt).checkpoint(eager=True)

    def _by_feed(self, value) -> F.Column:
        return F.create_map(*[F.lit(x) for n in ALL_FEEDS for x in (n, value(self.specs[n]))])[F.col("feed")]

    def _judged(self) -> DataFrame:
        facts = (self.grid.groupBy("path", "decoder")
                 .agg(F.max("error").alias("error"), F.max(F.size("cells")).alias("n_cells")))
        df = self.routed.join(facts, ["path", "decoder"], "left")
        unreadable = (F.col("decoder") == "none") | F.col("error").isNotNull()
        narrow = F.coalesce(F.col("n_cells"), F.lit(0)) < self._by_feed(lambda s: s.width if s.fixed else 0)
        reason = F.when(unreadable, F.lit("unreadable")).when(narrow, F.lit("too_narrow"))
        return df.select("path", "feed", "decoder", F.when(reason.isNull(), "loaded").otherwise("failed").alias("status"),
                         reason.alias("reason"))

    def quarantine(self) -> DataFrame:
        """(path, feed, status, reason) for every routed file and feed."""
        return self._judged().drop("decoder")

    def loaded_files(self) -> DataFrame:
        """(feed, source_file) of the files that load."""
        return self.quarantine().filter("status = 'loaded'").select("feed", F.col("path").alias("source_file"))

    def rows(self, feeds=ALL_FEEDS) -> DataFrame:
        """(feed, source_file, row_no, cells, kinds): all sheet rows of the loaded files, for each of their feeds."""
        loaded = self._judged().filter((F.col("status") == "loaded") & F.col("feed").isin(*feeds))
        readable = self.grid.filter(F.col("error").isNull() & F.col("row_no").isNotNull())
        return (readable.join(loaded.select("path", "decoder", "feed"), ["path", "decoder"])
                .select("feed", F.col("path").alias("source_file"), "row_no", "cells", "kinds"))

    def data(self, feeds=ALL_FEEDS) -> DataFrame:
        """The rows below each sheet's headers."""
        return self.rows(feeds).filter(F.col("row_no") >= self._by_feed(lambda s: s.first_data_row))

    def kept_all(self) -> DataFrame:
        """Load-ready rows of the fixed-layout feeds that have a layout."""
        chosen = [self.specs[n] for n in FIXED_FEEDS if self.specs[n].columns]
        kept = load_ready_rows_multi(self.data([s.name for s in chosen]), chosen)
        return kept.withColumnRenamed("source_file", "path")

    def audit(self, kept: DataFrame) -> DataFrame:
        """(feed, path, rows_read, rows_kept, rows_removed) of every loaded file; ``kept`` are its load-ready rows."""
        read = self.data().groupBy("feed", F.col("source_file").alias("path")).agg(F.count_distinct("row_no").alias("rows_read"))
        n = kept.groupBy("feed", "path").agg(F.count("*").alias("n"))
        rows_kept = F.when(F.col("feed").isin(*FIXED_FEEDS), F.coalesce("n", F.lit(0))).otherwise(F.col("rows_read"))
        return (read.join(n, ["feed", "path"], "left").withColumn("rows_kept", rows_kept)
                .select("feed", "path", "rows_read", "rows_kept", (F.col("rows_read") - F.col("rows_kept")).alias("rows_removed")))

    def unmapped_headers(self) -> DataFrame:
        """Headers of fixed-layout sheets that no layout column takes."""
        return profile.schema_drift_of(self.rows(FIXED_FEEDS).drop("feed"), self.specs).filter("expected is null")

    def publish(self, release: Release) -> DataFrame:
        """Add the load-ready rows and the cycle's reports to a release; returns the rows."""
        release.add("quarantine", self.quarantine())
        release.add("unmapped_headers", self.unmapped_headers())
        kept = release.add("rows", self.kept_all())
        release.add("audit", self.audit(kept))
        return kept

    def report(self) -> DataFrame:
        files = self.quarantine().groupBy("feed").agg(
            F.count("*").alias("files_routed"), F.count_if(F.col("status") == "loaded").alias("files_loaded"),
            F.count_if(F.col("status") == "failed").alias("files_failed"))
        counts = self.audit(self.kept_all()).groupBy("feed").agg(F.sum("rows_read").alias("rows_read"),
                                                                F.sum("rows_kept").alias("rows_kept"))
        return (files.join(counts, "feed", "left")
                .select("feed", "files_routed", "files_loaded", "files_failed",
                        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_read", "rows_kept")]))


def _cycle(spark, tables_dir: str, folder: str) -> Cycle:
    listing = _files.listing_of(read_table(spark, tables_dir, "landed_files"))
    return Cycle(_files.scanned(listing, folder), specs_of(spark, tables_dir))


def quarantine_files(spark, tables_dir: str, folder: str = _files.INBOX) -> DataFrame:
    """Whether each routed inbox file loads or fails for each of its feeds, and why."""
    return _cycle(spark, tables_dir, folder).quarantine()


def folder_ingest(spark, tables_dir: str, folder: str = _files.INBOX, root: str | None = None) -> DataFrame:
    """Load-ready rows of all fixed-layout feeds from one cycle over the inbox.

    The rows, the failed files, the audit per file and the headers without a
    target field become a release of tables below ``root`` (default: the
    session's work folder).
    """
    release = Release(spark, root or work_dir(spark, "folder_ingest"))
    kept = _cycle(spark, tables_dir, folder).publish(release)
    release.commit()
    return kept


def cycle_report(spark, tables_dir: str, folder: str = _files.INBOX) -> DataFrame:
    """Per feed: files routed, loaded and failed, and rows read and kept in one cycle."""
    return _cycle(spark, tables_dir, folder).report()


def load_folder(listing: DataFrame, specs: dict, current: DataFrame, folder: str, root: str) -> DataFrame:
    """One full cycle from a folder's listing to the new targets of all four feeds.

    ``listing`` comes from :func:`sources.files.read_folder` or a table of file
    versions, ``current`` holds the target records.  Fixed-layout feeds are
    purged and reloaded, raw88 is appended to, and a feed without a loaded file
    keeps its records.  The reports of :meth:`Cycle.publish`, the records
    purged per feed and the targets become one release of tables below ``root``.
    """
    cycle = Cycle(_files.scanned(listing, folder), specs)
    release = Release(current.sparkSession, root)
    kept = cycle.publish(release).withColumnRenamed("path", "source_file")
    loading = cycle.loaded_files().filter(F.col("feed").isin(*FIXED_FEEDS))
    fixed = current.filter(F.col("feed").isin(*FIXED_FEEDS))
    purged = target.purge_counts(fixed.join(F.broadcast(loading.select("feed").distinct()), "feed", "left_semi"))
    release.add("purged", purged)
    raw = shape.distinct_rows(cycle.data(("raw88",))).withColumn("cells", F.slice("cells", 1, specs["raw88"].max_cells))
    records = (target.refresh_feeds(fixed, kept, loading)
               .unionByName(current.filter("feed = 'raw88'").select(*target.SNAPSHOT_COLUMNS)).unionByName(raw_records(raw)))
    targets = release.add("target", records)
    release.commit()
    return targets


def _all_listed(spark, tables_dir: str) -> DataFrame:
    """The folder's listing, whose binary workbooks have a table of their own."""
    return _files.listing_of(read_table(spark, tables_dir, "landed_files")).unionByName(
        _files.listing_of(read_table(spark, tables_dir, "landed_binaries")))


def inbox_to_target(spark, tables_dir: str, folder: str = _files.INBOX, root: str | None = None) -> DataFrame:
    """The new targets of all four feeds after one cycle over every workbook of the inbox."""
    return load_folder(_all_listed(spark, tables_dir), specs_of(spark, tables_dir),
                       read_table(spark, tables_dir, "target_records"), folder, root or work_dir(spark, "inbox_to_target"))


def recognised(headers: Column, specs: dict) -> Column:
    """The layout that a header row fits best, as a struct (layout, n_fits); a null layout if none fits by half.

    A header fits if it equals the label at its position, whatever its case and the
    space around it.  The largest share of fitting labels wins, then the longer
    layout, then the first by name.
    """
    plain = lambda text: F.lower(C.strip(text))
    found = []
    for spec in (specs[n] for n in FIXED_FEEDS if specs[n].columns):
        labels = F.lit([c.label for c in spec.columns])
        same = F.zip_with(headers, labels, lambda header, label: plain(header) == plain(label))
        fits = F.coalesce(F.size(F.filter(same, lambda fit: F.coalesce(fit, F.lit(False)))), F.lit(0))
        found.append(F.struct((-fits / spec.width).alias("share"), F.lit(-spec.width).alias("size"), F.lit(spec.name).alias("layout"), fits.alias("n_fits")))
    best = F.array_min(F.array(*found))
    return F.when(best["share"] <= -0.5, F.struct(best["layout"].alias("layout"), best["n_fits"].alias("n_fits"))).otherwise(
        F.struct(F.lit(None).cast("string").alias("layout"), F.lit(0).alias("n_fits")))


def recognise_workbooks(spark, tables_dir: str, folder: str = _files.INBOX) -> DataFrame:
    """Which layout each readable workbook of the inbox has by its headers, and whether its name says so.

    The status is ``right``, ``misfiled`` (named for another feed), ``missed``
    (named for none) or ``unknown`` (no layout fits).  raw88 sheets look like wide88.
    """
    files = _files.scanned(_all_listed(spark, tables_dir), folder)
    grid = decode(files, F.lit("headers"), dealt=True)
    heads = grid.filter("error is not null or row_no = 2").select("path", "error", "cells").checkpoint(eager=True)
    readable = files.select("path").join(heads.filter("error is not null"), "path", "left_anti")
    best = recognised(F.coalesce("cells", F.array().cast("array<string>")), specs_of(spark, tables_dir))
    named = F.array_sort(_files.feeds_of(F.col("path")))
    right = F.array_contains("named", F.col("layout")) | (F.array_contains("named", "raw88") & (F.col("layout") == "wide88"))
    status = (F.when(F.col("layout").isNull(), "unknown").when(right, "right").when(F.size("named") == 0, "missed").otherwise("misfiled"))
    return (readable.join(heads, "path", "left").select("path", named.alias("named"), best.alias("best"))
            .select("path", "named", "best.*").withColumn("status", status))


def item_states(rows: DataFrame) -> DataFrame:
    """Each state of every item with the time it held.

    ``rows`` has feed, mdm_sort, fields, path, modified_at, file_id and row_no.  An
    item has one row per file version, which bounds its window by the number
    of versions, whatever the number of items.
    """
    order = Window.partitionBy("feed", "mdm_sort").orderBy("modified_at", "file_id", "row_no")
    rows = rows.withColumn("row", C.digest("fields"))
    numbered = rows.select("*", F.row_number().over(order).alias("at"), F.lag("row").over(order).alias("before"),
                           F.count("*").over(Window.partitionBy("feed", "mdm_sort")).alias("n"))
    return (numbered.filter(~F.col("row").eqNullSafe(F.col("before")))
            .select("feed", "mdm_sort", F.row_number().over(order).alias("version"), F.col("modified_at").alias("valid_from"),
                    F.lead("modified_at").over(order).alias("valid_to"),
                    (F.coalesce(F.lead("at").over(order), F.col("n") + 1) - F.col("at")).cast("long").alias("n_issues"),
                    "path", "fields"))


def item_history(spark, tables_dir: str, folder: str = _files.INBOX) -> DataFrame:
    """Every state of every catalogue item over all file versions of the inbox, overwritten ones included."""
    listing = _all_listed(spark, tables_dir).filter(_files.in_folder(F.col("path"), folder))
    # versions share their path, so each is read under a path of its own that ends in the same file name
    own = F.concat_ws("/", F.coalesce(F.col("file_id").cast("string"), F.lit("")),
                      F.unix_micros(F.col("modificationTime").cast("timestamp")), file_name(F.col("path")))
    versions = listing.withColumn("own", own)
    names = versions.select("own", "path", F.col("modificationTime").alias("modified_at"), "file_id").distinct()
    cycle = Cycle(versions.drop("path").withColumnRenamed("own", "path"), specs_of(spark, tables_dir), dealt=False)
    rows = cycle.kept_all().filter(F.col("mdm_sort").try_cast("double") > 0).withColumnRenamed("path", "own")
    return item_states(rows.join(names, "own"))
