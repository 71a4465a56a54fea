"""Continuous ingest of a landed folder, and continuously republished feed snapshots.

The folder listing arrives as a stream of file versions.  Each micro-batch runs
one ingest cycle over its own versions and merges the result into the current
tables: the load-ready rows, failures and counts of every path's newest version
seen so far.  A rewritten file replaces its earlier rows and a late older version
replaces nothing.  The merged tables are released together, so a batch costs what
its own files and the current rows cost, however long the stream has run, and a
batch that runs again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import target as _target
from ..plans.ingest import Cycle
from ..sinks import snapshots
from ..sinks.releases import Release, released
from ..sources import files as _files
from ..sources.tables import read_table, specs_of
from ..spec import FIXED_FEEDS
from .audit import read_stream
from .runner import run, stream_dir, trigger_options

# The current tables of a stream: the newest version of each path, load-ready rows, failed and loaded files, and counts per file.
_TABLES = {"versions": "path string, modificationTime timestamp, file_id long, fresh boolean",
           "rows": "feed string, path string, row_no long, mdm_sort string, fields array<string>",
           "quarantine": "feed string, path string, status string, reason string",
           "audit": "feed string, path string, rows_read long, rows_kept long, rows_removed long"}
# Releases that stay readable while the stream that made them goes on.
_KEPT_RELEASES = 3


def ingest_batch(listing: DataFrame, specs: dict, work: str, batch_id: int, folder: str) -> tuple[Release, list[str]]:
    """Merge one micro-batch of file versions into the current tables; returns their release and the feeds it loaded files of.

    What failed and how much was read in this batch is also added to the tables
    ``batch_quarantine`` and ``batch_audit``, under a name for each attempt at it.
    """
    spark = listing.sparkSession
    release = Release(spark, f"{work}/current")
    cycle = Cycle(_files.scanned(listing, folder), specs)
    rows = release.add("batch_rows", cycle.kept_all())
    found = {"rows": rows, "quarantine": cycle.quarantine(), "audit": cycle.audit(rows)}
    attempt = uuid.uuid4().hex
    for name in ("quarantine", "audit"):
        found[name] = release.add(f"batch_{name}", found[name])
        (found[name].withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("attempt", F.lit(attempt))
         .write.mode("append").parquet(f"{work}/batch_{name}"))

    seen = _files.latest_ids(listing.filter(_files.in_folder(F.col("path"), folder)))
    # of equal versions the one just read counts, as after a batch that runs again
    known = current(spark, work, "versions").withColumn("fresh", F.lit(False)).unionByName(
        seen.select("path", "modificationTime", "file_id", F.lit(True).alias("fresh")))
    versions = release.add("versions", known.groupBy("path").agg(F.max(F.struct("modificationTime", "file_id", "fresh")).alias("v"))
                           .select("path", "v.*"))
    fresh = versions.filter("fresh").select("path")
    for name, new in found.items():
        columns = new.columns
        release.add(name, current(spark, work, name).select(*columns).join(fresh, "path", "left_anti").select(*columns)
                    .unionByName(new.join(fresh, "path", "left_semi").select(*columns)))
    release.commit()
    return release, [r.feed for r in found["quarantine"].filter("status = 'loaded'").select("feed").distinct().collect()]  # four at most


def current(spark: SparkSession, work: str, name: str = "rows") -> DataFrame:
    """The current table ``name`` of a stream, empty if nothing was ingested yet."""
    table = released(spark, f"{work}/current", name)
    empty = spark.createDataFrame([], _TABLES[name])
    return empty if table is None else table.select(*empty.columns)


def run_ingest(spark: SparkSession, listing_stream: DataFrame, specs: dict, work: str, folder: str = _files.INBOX,
               once: bool = True, on_batch=None) -> DataFrame:
    """Run the ingest stream; ``on_batch(feeds)`` runs after each batch is merged, with the feeds it loaded files of.

    Tables that this run made are removed once a few later batches have replaced them.
    """
    own: list[Release] = []

    def each(batch: DataFrame, batch_id: int) -> None:
        release, feeds = ingest_batch(batch, specs, work, batch_id, folder)
        own.append(release)
        if len(own) > _KEPT_RELEASES:
            own.pop(0).remove()
        if on_batch is not None:
            on_batch(feeds)

    def start():
        return (listing_stream.writeStream.option("checkpointLocation", f"{work}/checkpoint")
                .foreachBatch(each).trigger(**trigger_options(once)).start())

    run(start, once)
    return current(spark, work)


def _landed_stream(spark, tables_dir):
    path = f"{tables_dir.rstrip('/')}/landed_files.parquet"
    return path, _files.listing_of(read_stream(spark, path))


def stream_ingest(spark, tables_dir: str, folder: str = _files.INBOX) -> DataFrame:
    """Load-ready rows of the inbox, ingested by a checkpointed stream of file versions."""
    path, stream = _landed_stream(spark, tables_dir)
    work = stream_dir(spark, "ingest", path, folder)
    return run_ingest(spark, stream, specs_of(spark, tables_dir), work, folder)


def republish(spark: SparkSession, target: DataFrame, work: str, feed: str, root: str) -> bool:
    """Publish ``feed``'s snapshot from everything ingested so far; skip when nothing of it loads."""
    kept = current(spark, work).filter(F.col("feed") == feed).withColumnRenamed("path", "source_file")
    loading = (current(spark, work, "quarantine").filter((F.col("feed") == feed) & (F.col("status") == "loaded"))
               .select(F.col("path").alias("source_file")).distinct())
    if loading.isEmpty():
        return False
    snapshots.publish(_target.refresh(target, kept, loading, feed), root)
    return True


def stream_refresh(spark, tables_dir: str, folder: str = _files.INBOX) -> DataFrame:
    """Each fixed-layout feed's snapshot, republished whenever the ingest stream loads files of it."""
    path, stream = _landed_stream(spark, tables_dir)
    work = stream_dir(spark, "refresh", path, folder)
    target = read_table(spark, tables_dir, "target_records")
    roots = {f: f"{work}/snapshots/{f}" for f in FIXED_FEEDS}

    def after(feeds: list[str]) -> None:
        for f in set(feeds) & set(FIXED_FEEDS):
            republish(spark, target, work, f, roots[f])

    run_ingest(spark, stream, specs_of(spark, tables_dir), work, folder, on_batch=after)
    parts = []
    for f in FIXED_FEEDS:
        snap = snapshots.read_current(spark, roots[f])
        parts.append(snap if snap is not None else target.filter(F.col("feed") == f).select(*_target.SNAPSHOT_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
