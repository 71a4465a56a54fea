"""Versioned snapshot tables: write a complete new version, then make it current.

A snapshot root holds folders ``v=<number>``.  A version is written in full
by Spark's committer, which adds ``_SUCCESS`` last; readers take the newest
version that has it, so they see the old snapshot until the new one is
complete.  Old versions are left in place for readers still using them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")


def filesystem(spark: SparkSession, root: str):
    """Spark's file system for a path, and the path on it."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its store: a plain path lies in Spark's default file system."""
    fs, p = filesystem(spark, path)
    return fs.makeQualified(p).toString()


def only_file(spark: SparkSession, folder: str) -> str:
    """The one data file in a folder that Spark wrote."""
    fs, p = filesystem(spark, folder)
    (found,) = [st.getPath().toString() for st in fs.listStatus(p) if not st.getPath().getName().startswith(("_", "."))]
    return found


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to ``target`` in one step, over the file that may be there."""
    jvm = spark.sparkContext._jvm
    fs, to = filesystem(spark, target)
    source = jvm.org.apache.hadoop.fs.Path(source)
    if fs.getScheme() == "file":  # without the checksum file that Spark keeps beside local files
        if not fs.getRawFileSystem().rename(source, to):
            raise OSError(f"could not write {target}")
        return
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(source, to, options)


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller made in this run."""
    fs, p = filesystem(spark, folder)
    fs.delete(p, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``; an unreachable store is an error."""
    fs, p = filesystem(spark, path)
    return fs.exists(p)


def versions(spark: SparkSession, root: str, complete_only: bool = True) -> list[int]:
    """Version numbers under ``root``, ascending; by default only complete ones."""
    fs, path = filesystem(spark, root)
    if not fs.exists(path):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for st in fs.listStatus(path):
        m = _VERSION.match(st.getPath().getName())
        if not m or not st.isDirectory():
            continue
        if complete_only and not fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            continue
        out.append(int(m.group(1)))
    return sorted(out)


def current_path(spark: SparkSession, root: str) -> str | None:
    done = versions(spark, root)
    return f"{root.rstrip('/')}/v={done[-1]}" if done else None


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete snapshot, or None when there is none."""
    path = current_path(spark, root)
    return spark.read.parquet(path) if path else None


def publish(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version under ``root`` and return its path.

    The new version number is above every existing folder, complete or not,
    so a half-written earlier attempt is never reused.
    """
    spark = df.sparkSession
    existing = versions(spark, root, complete_only=False)
    path = f"{root.rstrip('/')}/v={(existing[-1] + 1) if existing else 1}"
    df.write.mode("errorifexists").parquet(path)
    return path


def published(df: DataFrame, root: str) -> DataFrame:
    """``df`` written as the next version under ``root`` and read back from there."""
    return df.sparkSession.read.schema(df.schema).parquet(publish(df, root))
