"""Releases: the tables of one cycle, which become current together.

Each table is written as a new version below a common root.  A small record then
names the version of every table.  Readers follow the newest whole record, so they
see all tables of a cycle or none of them, and a cycle that stops halfway leaves
the tables of the one before it current.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession

from . import snapshots

_RECORD = re.compile(r"^(\d+)\.json$")


def _records(spark: SparkSession, root: str):
    """The file system, the folder of records, and their numbers, newest first."""
    fs, folder = snapshots.filesystem(spark, f"{root.rstrip('/')}/releases")
    names = [st.getPath().getName() for st in fs.listStatus(folder)] if fs.exists(folder) else []
    return fs, folder, sorted((int(m[1]) for m in map(_RECORD.match, names) if m), reverse=True)


def current_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each table as of the newest release below ``root``; empty if there is none."""
    jvm = spark.sparkContext._jvm
    fs, folder, numbers = _records(spark, root)
    for n in numbers:
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, f"{n}.json"))
        try:
            return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        except json.JSONDecodeError:  # its writer stopped: the release never happened
            continue
        finally:
            stream.close()
    return {}


def released(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The table ``name`` of the newest release below ``root``, or None."""
    path = current_tables(spark, root).get(name)
    return spark.read.parquet(path) if path else None


class Release:
    """Tables written below ``root`` one by one, and made current together by :meth:`commit`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.paths = spark, root.rstrip("/"), {}

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the release's table ``name`` and read it back."""
        self.paths[name] = snapshots.publish(df, f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(self.paths[name])

    def commit(self) -> None:
        """Make the tables current.  Tables of earlier releases that this one lacks stay as they are.

        If another release took the same number meanwhile, this one fails and changes nothing.
        """
        fs, folder, numbers = _records(self.spark, self.root)
        text = json.dumps({**current_tables(self.spark, self.root), **self.paths})
        number = numbers[0] + 1 if numbers else 1
        out = fs.create(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"{number}.json"), False)
        out.write(text.encode())
        out.close()

    def remove(self) -> None:
        """Remove the tables that this release wrote, except those that are still current."""
        in_use = set(current_tables(self.spark, self.root).values())
        for path in set(self.paths.values()) - in_use:
            snapshots.remove_own(self.spark, path)
