"""The landed folder: listing, latest versions, routing to feeds, change detection.

A listing has one row per file version with the binary-file schema ``path,
modificationTime, length, content``.  It comes either from a folder on
storage (:func:`read_folder`, Spark's ``binaryFile`` source) or from a table
of landed versions (:func:`listing_of`).  Content bytes are only carried
where a decoder needs them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..spec import PRESETS, file_name, marker_feeds
from .tables import read_table

INBOX = "/library/inbox/"


# Reference SQL (DuckDB) for the listing queries.
LATEST_FILE_VERSIONS_SQL = """
SELECT path, arg_max(file_id, (modified_at, file_id)) AS file_id, max(modified_at) AS modified_at,
       arg_max(size_bytes, (modified_at, file_id)) AS size_bytes, count(*) AS n_versions
FROM landed_files GROUP BY path
"""

FILE_SCAN_SQL = """
SELECT path, regexp_replace(path, '^.*/', '') AS file_name, max(modified_at) AS modified_at,
       arg_max(size_bytes, (modified_at, file_id)) AS size_bytes
FROM landed_files
WHERE starts_with(path, '/library/inbox/') AND NOT contains(substr(path, 16), '/') AND length(path) > 15
GROUP BY path
"""


def read_folder(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """A storage folder as a listing (Spark's ``binaryFile`` source)."""
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(folder).withColumn("file_id", F.lit(None).cast("long"))


def listing_of(landed: DataFrame) -> DataFrame:
    """A table of landed file versions in the listing schema (plus ``file_id``)."""
    return landed.select("file_id", "path", F.col("modified_at").alias("modificationTime"),
                         F.col("size_bytes").alias("length"), "content")


def in_folder(path: Column, folder: str) -> Column:
    """Direct children of ``folder`` (no recursion)."""
    folder = folder if folder.endswith("/") else folder + "/"
    if folder.startswith("/"):  # Spark lists local files as file:/...
        path = F.regexp_replace(path, "^file:/+", "/")
    rest = F.substring(path, len(folder) + 1, 1 << 30)
    return path.startswith(folder) & ~rest.contains("/") & (F.length(rest) > 0)


def latest_ids(listing: DataFrame) -> DataFrame:
    """(path, file_id, modificationTime, length, n_versions): the newest version per path.

    Ties on modification time go to the larger file id.  Only the small
    listing columns are aggregated; content stays behind.
    """
    newest = F.max(F.struct("modificationTime", "file_id", "length")).alias("v")
    return (listing.groupBy("path").agg(newest, F.count("*").alias("n_versions"))
            .select("path", F.col("v.file_id").alias("file_id"), F.col("v.modificationTime").alias("modificationTime"),
                    F.col("v.length").alias("length"), "n_versions"))


def latest_versions(listing: DataFrame) -> DataFrame:
    """The listing rows (content included) of each path's newest version.

    Versions are chosen by the small columns alone; the join then deals the
    contents out to tasks, which is the one time that they move.
    """
    ids = latest_ids(listing).select(F.col("path").alias("_p"), F.col("file_id").alias("_id"),
                                     F.col("modificationTime").alias("_t"))
    cond = ((listing["path"] == ids["_p"]) & listing["file_id"].eqNullSafe(ids["_id"])
            & (listing["modificationTime"] == ids["_t"]))
    return listing.join(ids.hint("merge"), cond, "left_semi")


def scanned(listing: DataFrame, folder: str = INBOX) -> DataFrame:
    """The folder's direct children at their latest version, content included."""
    return latest_versions(listing.filter(in_folder(F.col("path"), folder)))


def feeds_of(path: Column, feeds=None) -> Column:
    """The feeds whose marker and extension rules a file name meets."""
    return marker_feeds(path, [PRESETS[n] for n in (feeds or PRESETS)], require_extension=True)


def routes(files: DataFrame, feeds=None) -> DataFrame:
    """(path, feed) for every feed whose marker and extension rules a file name meets."""
    return files.select("path", F.explode(feeds_of(F.col("path"), feeds)).alias("feed"))


def _listing(spark, tables_dir):
    return listing_of(read_table(spark, tables_dir, "landed_files"))


def latest_file_versions(spark, tables_dir: str) -> DataFrame:
    """The newest version of every landed path, from any folder, with its version count."""
    return latest_ids(_listing(spark, tables_dir)).select(
        "path", "file_id", F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes"),
        "n_versions")


def file_scan_of(listing: DataFrame, folder: str = INBOX) -> DataFrame:
    ids = latest_ids(listing.filter(in_folder(F.col("path"), folder)))
    return ids.select("path", file_name(F.col("path")).alias("file_name"),
                      F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes"))


def file_scan(spark, tables_dir: str, folder: str = INBOX) -> DataFrame:
    """The inbox's direct children, one per path at its latest version."""
    return file_scan_of(_listing(spark, tables_dir), folder)


def route_files(spark, tables_dir: str, folder: str = INBOX) -> DataFrame:
    """(path, feed) for each scanned file and each feed whose name rules it meets."""
    return routes(file_scan_of(_listing(spark, tables_dir), folder))


def new_files_since_of(listing: DataFrame, since: str, folder: str = INBOX) -> DataFrame:
    scan = file_scan_of(listing, folder)
    return scan.filter(F.col("modified_at") > F.lit(since)).select("path", "modified_at")


def new_files_since(spark, tables_dir: str, since: str = "2026-07-01 00:00:00", folder: str = INBOX) -> DataFrame:
    """Scanned files modified strictly after the last check time."""
    return new_files_since_of(_listing(spark, tables_dir), since, folder)
