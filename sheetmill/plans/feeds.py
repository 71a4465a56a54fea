"""The four catalogue feeds as chains of DataFrame transforms.

Fixed-layout feeds (wide105, wide88, typed101) turn sheet rows into cleansed,
per-file de-duplicated load-ready rows ``(source_file, row_no, mdm_sort,
fields)``.  The raw88 feed turns sheet rows into 1,000-row JSON batches keyed
by the sheet's own header.  :func:`run_feed` adds the side effects of a load
cycle: quarantine report, audit, staged CSVs, payloads and a published
snapshot.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cells as C
from ..operators import batches, dedup, payloads, profile, responses, rules, shape, target
from ..sinks import csv_files, delivery, releases, snapshots
from ..sources.tables import read_table, specs_of, work_dir
from ..spec import ALL_FEEDS, FIXED_FEEDS, FeedSpec


def load_ready_rows_multi(rows: DataFrame, specs) -> DataFrame:
    """Keep the first row of each key per file and cleanse it, for rows of several feeds at once.

    ``rows`` are loadable data rows ``(feed, source_file, row_no, cells,
    kinds)``.  The key comes from the first cell alone, so only the rows that
    stay are cleansed, after the shuffle that finds them.
    """
    specs = list(specs)
    keyed = dedup.with_key(rows, specs, ("feed", "source_file", "row_no", "cells", "kinds"))
    first = dedup.first_per_key(keyed, "dedup_key", ("cells", "kinds"), group=("feed", "source_file"))
    kept = rules.cleansed_frame_multi(first, specs, keep=("feed", "source_file", "row_no"))
    return kept.select("feed", "source_file", "row_no", F.get(F.col("fields"), 0).alias("mdm_sort"), "fields")


def load_ready_rows(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Cleanse and keep the first row of each key, per file, for one feed's loadable data rows."""
    if "feed" not in rows.columns:
        rows = rows.withColumn("feed", F.lit(spec.name))
    return load_ready_rows_multi(rows, [spec]).drop("feed")


def load_ready_table(rows: DataFrame, spec: FeedSpec, names) -> DataFrame:
    """Load-ready rows of any sheet and layout, one named column per loaded column.

    ``rows`` are sheet rows ``(source_file, row_no, cells, kinds)`` including
    their title and header rows; ``names`` name the loaded columns in order.
    """
    kept = load_ready_rows(shape.data_rows(rows, spec), spec)
    return kept.select("source_file", "row_no", *[F.get(F.col("fields"), i).alias(n) for i, n in enumerate(names)])


def kept_rows(sheet_rows: DataFrame, spec: FeedSpec, specs: dict | None = None) -> DataFrame:
    """One feed's load-ready rows.  With ``specs`` (all feed specs) the cleansing
    expressions are the shared, memoized ones of the three fixed-layout feeds."""
    layouts = [specs[n] for n in FIXED_FEEDS] if specs and spec.name in FIXED_FEEDS else [spec]
    return load_ready_rows_multi(shape.loadable_rows_multi(sheet_rows, [spec]), layouts).drop("feed")


def kept_rows_all(spark, tables_dir: str, feeds=FIXED_FEEDS) -> DataFrame:
    """Kept rows of all fixed-layout feeds, with a ``feed`` column."""
    specs = [specs_of(spark, tables_dir)[n] for n in feeds]
    sheet_rows = read_table(spark, tables_dir, "sheet_rows")
    return load_ready_rows_multi(shape.loadable_rows_multi(sheet_rows, specs), specs)


def loading_files_all(spark, tables_dir: str, feeds=FIXED_FEEDS) -> DataFrame:
    """(feed, source_file) of the files that load now, those with headers only included: a cheap scan, no cleansing."""
    specs = [specs_of(spark, tables_dir)[n] for n in feeds]
    rows = shape.loadable_rows_multi(read_table(spark, tables_dir, "sheet_rows"), specs, headers=True)
    return rows.select("feed", "source_file").distinct()


def _cycled(spark, tables_dir: str, feed: str, root: str | None, table: str) -> DataFrame:
    """A table that one load cycle of the feed released."""
    result = run_feed(spark, tables_dir, feed, root or work_dir(spark, "feeds", uuid.uuid4().hex))
    return releases.released(spark, result["root"], table)


def feed_wide105(spark, tables_dir: str, root: str | None = None) -> DataFrame:
    """wide105 sheets as cleansed rows, first row per formatted key in each file, loaded by one cycle (:func:`run_feed`)."""
    return _cycled(spark, tables_dir, "wide105", root, "rows").drop("feed")


def feed_wide88(spark, tables_dir: str, root: str | None = None) -> DataFrame:
    """wide88 binary sheets as cleansed rows, first row per raw key number in each file, loaded by one cycle."""
    return _cycled(spark, tables_dir, "wide88", root, "rows").drop("feed")


def feed_typed101(spark, tables_dir: str, root: str | None = None) -> DataFrame:
    """typed101 sheets after early coercion, cleansed, first row per formatted key in each file, loaded by one cycle."""
    return _cycled(spark, tables_dir, "typed101", root, "rows").drop("feed")


def raw_batches(sheet_rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """raw88 rows as 1,000-row JSON batches keyed by each sheet's own header.

    Values are not cleansed: null, missing tokens and ``nan`` become JSON null.
    Header labels (one row per file) are joined to the rows by file.
    """
    heads = shape.header_labels(sheet_rows, spec, binary_names_only=True)
    rows = shape.raw_data_cells(sheet_rows, spec, binary_names_only=True)
    rows = rows.join(heads, "source_file")
    n = F.least(F.size("labels"), F.size("cells"))
    values = F.transform(F.slice("cells", 1, n), lambda v: C.null_missing(v))
    obj = F.to_json(F.map_from_arrays(F.slice("labels", 1, n), values))
    return payloads.json_batches(rows, obj)


def feed_raw88(spark, tables_dir: str, root: str | None = None) -> DataFrame:
    """raw88 sheets as 1,000-row JSON batches keyed by their own header, in sheet order, sent by one cycle."""
    return _cycled(spark, tables_dir, "raw88", root, "batches")


def quarantine_of(sheet_rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """(source_file, status, reason) for every file of one feed in the sheet rows."""
    files = shape.file_widths(shape.feed_rows(sheet_rows, spec))
    name_ok = (shape.ends_with_binary_workbook(F.col("source_file")) if spec.binary_only else F.lit(True))
    narrow = F.lit(spec.fixed) & (F.col("n_cells") < F.lit(spec.width if spec.fixed else 0))
    reason = F.when(~name_ok, F.lit("unreadable")).when(narrow, F.lit("too_narrow"))
    return files.select("source_file", F.when(reason.isNull(), "loaded").otherwise("failed").alias("status"),
                        reason.alias("reason"))


def _delivered(rows: DataFrame, receipts: DataFrame) -> DataFrame:
    """The rows whose batch was sent with status 200."""
    numbered = batches.number_rows(rows).withColumn("batch_no", batches.batch_of(F.col("seq")))
    return numbered.join(receipts.filter("status = 200"), ["source_file", "batch_no"], "left_semi")


def run_feed(spark, tables_dir: str, feed: str, out_root: str, transport=None, pause: float = 1.0) -> dict:
    """One load cycle of a feed over the decoded sheets, with all its side effects.

    Writes these tables under ``out_root/<feed>/`` as one release: the
    quarantine report, the per-file audit, headers without a target field
    (fixed layouts), the receipts of staged CSVs and of deliveries, the rows or
    batches, and the feed's target, which starts from that of the release before.
    If the cycle stops halfway, the old release stays current.  The workbooks
    are staged as CSV files in ``staged_csv``.

    Fixed-layout feeds send one XML payload per file through ``transport`` (see
    :func:`sinks.delivery.deliver_bulk`), purge keys above zero and load the
    files that the service accepts; if there is none, the target stays as it
    is.  raw88 sends JSON batches (see :func:`sinks.delivery.deliver`) and
    appends the rows of those that arrived, without a purge.  Without a
    transport, payloads are kept in ``delivered`` and count as accepted.
    """
    specs = specs_of(spark, tables_dir)
    spec = specs[feed]
    root = f"{snapshots.qualified(spark, out_root)}/{feed}"
    sheet_rows = read_table(spark, tables_dir, "sheet_rows")
    feed_sheet = shape.feed_rows(sheet_rows, spec).drop("feed")

    release = releases.Release(spark, root)
    release.add("quarantine", quarantine_of(sheet_rows, spec))
    release.add("audit", dedup.audit_of(feed_sheet, specs).filter(F.col("feed") == feed))
    release.add("staged_receipts", csv_files.stage_csv(feed_sheet, specs, f"{root}/staged_csv"))

    current = releases.released(spark, root, "target")
    if current is None:
        current = read_table(spark, tables_dir, "target_records").filter(F.col("feed") == feed).select(
            *target.SNAPSHOT_COLUMNS)
    result = {"root": root}
    if spec.fixed:
        release.add("unmapped_headers", profile.schema_drift_of(feed_sheet, specs).filter("expected is null"))
        kept = release.add("rows", kept_rows(sheet_rows, spec, specs).withColumn("feed", F.lit(feed)))
        answers = send_bulk(kept, specs, read_table(spark, tables_dir, "feed_layouts"), root, transport)
        accepted = answers.filter("success").select("source_file")
        result["purged"] = 0 if accepted.isEmpty() else current.filter(~target.purge_keeps(F.col("mdm_sort"))).count()
        snapshot = target.refresh(current, kept.join(accepted, "source_file", "left_semi"), accepted, feed)
    else:
        payloads_ = release.add("batches", raw_batches(sheet_rows, spec))
        receipts = release.add("receipts", delivery.deliver(payloads_, transport or delivery.FileTransport(f"{root}/delivered"), pause))
        rows = _delivered(shape.raw_data_cells(sheet_rows, spec, binary_names_only=True), receipts)
        snapshot = current.unionByName(raw_records(rows))
    release.add("target", snapshot)
    release.commit()
    result["snapshot"] = release.paths["target"]
    return result


def raw_records(rows: DataFrame) -> DataFrame:
    """raw88 data rows as target records: the first cell is the key, missing cells are null."""
    return rows.select(F.lit(None).cast("long").alias("record_id"), F.lit("raw88").alias("feed"),
                       C.coerce_number(rules.cell(0)).alias("mdm_sort"), "source_file",
                       F.transform("cells", lambda v: C.null_missing(v)).alias("fields"))


def send_bulk(kept: DataFrame, specs: dict, layouts: DataFrame, root: str, transport=None,
              last: DataFrame | None = None) -> DataFrame:
    """Send the kept rows of every file as one payload; the judged answers, one per file.

    ``last`` gives files their ``last_status`` and ``last_body``, which the
    default transport answers again.
    """
    bulk = payloads.bulk_parts(kept, specs, payloads.field_ids_of(layouts))
    if last is not None:
        bulk = bulk.join(last, "source_file", "left")
    return responses.judged(delivery.deliver_bulk(bulk, transport or delivery.KeepingTransport(f"{root}/delivered"), root))


def publish_accepted(spark, tables_dir: str, root: str | None = None, transport=None, batch_transport=None,
                     pause: float = 1.0) -> DataFrame:
    """Send the payloads of all four feeds and release the targets that follow from the service's answers.

    Fixed-layout feeds are purged and reloaded with their accepted files; one
    without an accepted file keeps its records.  raw88 gains the rows of its
    accepted batches; a file stops at its first batch that isn't accepted.  By
    default payloads are kept as files, and the service's last logged answer to
    each counts as its answer.  The targets, the quarantine report, the receipts
    and the records purged per feed become one release of tables below ``root``,
    which starts from the targets of the release before; by default ``root`` is a
    new folder and the cycle starts from the target table.
    """
    root = snapshots.qualified(spark, root or work_dir(spark, "accepted", uuid.uuid4().hex))
    specs, release = specs_of(spark, tables_dir), releases.Release(spark, root)
    sheet_rows = read_table(spark, tables_dir, "sheet_rows")
    judged = [quarantine_of(sheet_rows, specs[n]).withColumn("feed", F.lit(n)) for n in ALL_FEEDS]
    release.add("quarantine", functools.reduce(DataFrame.unionByName, judged))
    current = releases.released(spark, root, "target")
    if current is None:
        current = read_table(spark, tables_dir, "target_records").select(*target.SNAPSHOT_COLUMNS)

    kept = release.add("rows", kept_rows_all(spark, tables_dir))
    answers = release.add("bulk_receipts", send_bulk(kept, specs, read_table(spark, tables_dir, "feed_layouts"), root, transport,
                                                     last_answers(spark, tables_dir, "source_file")))
    loaded = kept.join(answers.filter("success").select("source_file"), "source_file", "left_semi")
    loading = loaded.select("feed", "source_file").distinct()

    raw = specs["raw88"]
    sent = raw_batches(sheet_rows, raw).join(last_answers(spark, tables_dir, "source_file", "batch_no").drop("last_body"), ["source_file", "batch_no"], "left")
    receipts = release.add("batch_receipts", delivery.deliver(sent, batch_transport or delivery.FileTransport(f"{root}/delivered"), pause))
    arrived = raw_records(_delivered(shape.raw_data_cells(sheet_rows, raw, binary_names_only=True), receipts))

    fixed = current.filter(F.col("feed").isin(*FIXED_FEEDS))
    release.add("purged", target.purge_counts(fixed.join(F.broadcast(loading.select("feed").distinct()), "feed", "left_semi")))
    targets = release.add("target", target.refresh_feeds(fixed, loaded, loading)
                          .unionByName(current.filter("feed = 'raw88'")).unionByName(arrived))
    release.commit()
    return targets


def last_answers(spark, tables_dir: str, *keys: str) -> DataFrame:
    """last_status and last_body: the service's latest logged answer for each value of ``keys``."""
    return (read_table(spark, tables_dir, "load_responses").groupBy(*keys)
            .agg(F.max(F.struct("response_id", "status", "body")).alias("a"))
            .select(*keys, F.col("a.status").alias("last_status"), F.col("a.body").alias("last_body")))


def deliver_bulk_loads(spark, tables_dir: str, root: str | None = None, transport=None) -> DataFrame:
    """Send every fixed-layout file's payload once, judge the answers and load what was accepted.

    Returns one receipt per file.  The new targets of all fixed-layout feeds
    become a version of the table ``target`` below ``root`` (default: the
    session's work folder).  By default payloads are kept as files and the
    service's last logged answer for each file is taken as its answer.
    """
    root = snapshots.qualified(spark, root or work_dir(spark, "bulk_loads"))
    specs = specs_of(spark, tables_dir)
    kept = snapshots.published(kept_rows_all(spark, tables_dir), f"{root}/rows")
    answers = send_bulk(kept, specs, read_table(spark, tables_dir, "feed_layouts"), root, transport,
                        last_answers(spark, tables_dir, "source_file"))
    accepted = answers.filter("success").select("source_file")
    loaded = kept.join(accepted, "source_file", "left_semi")
    current = read_table(spark, tables_dir, "target_records").filter(F.col("feed").isin(*FIXED_FEEDS))
    snapshots.publish(target.refresh_feeds(current, loaded, loaded.select("feed", "source_file").distinct()), f"{root}/target")
    return answers.select("source_file", "n_rows", "status", "success", "added", "errtext")


def resend_open_loads(spark, tables_dir: str) -> DataFrame:
    """Every payload that the target service has not accepted yet, to resume loading after failures.

    A fixed-layout file is open unless its latest answer is a success, as each
    load replaces the last; a JSON batch is open unless any of its answers has
    status 200, as batches add up.
    """
    specs = specs_of(spark, tables_dir)
    answers = responses.parse_responses(read_table(spark, tables_dir, "load_responses"))
    done = answers.groupBy("source_file").agg(F.max(F.struct("response_id", "success")).alias("last")).filter("last.success")
    kept = kept_rows_all(spark, tables_dir).join(done, "source_file", "left_anti")
    bulk = payloads.bulk_payloads(payloads.assemble_csv(kept, specs),
                                  payloads.field_ids_of(read_table(spark, tables_dir, "feed_layouts"))).drop("feed")
    arrived = answers.filter("status = 200").select("source_file", "batch_no").distinct()
    return bulk.unionByName(raw_batches(read_table(spark, tables_dir, "sheet_rows"), specs["raw88"]).join(arrived, ["source_file", "batch_no"], "left_anti"))


def quote_renewals(spark, tables_dir: str, day: str = "2026-07-01") -> DataFrame:
    """Per supplier contact: items quoted, quotes that end before ``day`` or without a date, and the next end.

    Items are keys above zero of the fixed-layout feeds.  If several rows of an
    item name the same contact, the latest known end date counts.
    """
    specs = specs_of(spark, tables_dir)

    def value(label):
        at = {n: [c.label for c in specs[n].loaded].index(label) for n in FIXED_FEEDS
              if label in [c.label for c in specs[n].loaded]}
        place = F.create_map(*[F.lit(x) for pair in at.items() for x in pair])[F.col("feed")]
        return F.get(F.col("fields"), place)

    rows = (kept_rows_all(spark, tables_dir).filter(F.col("mdm_sort").try_cast("double") > 0)
            .select("feed", "mdm_sort", C.normalize_email(value("Quote - Contact E-mail")).alias("contact"),
                    C.coerce_timestamp(C.null_missing(value("Quote End Date"))).cast("date").alias("ends"))
            .filter("contact <> ''"))
    items = rows.groupBy("contact", "feed", "mdm_sort").agg(F.max("ends").alias("ends"))
    ended = F.col("ends") < F.lit(day).cast("date")
    return items.groupBy("contact").agg(
        F.count("*").alias("n_items"), F.count_if(ended).alias("n_expired"), F.count_if(F.col("ends").isNull()).alias("n_undated"),
        F.min(F.when(~ended, F.col("ends"))).alias("next_end"))
