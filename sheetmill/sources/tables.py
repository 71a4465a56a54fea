"""Reading the input tables of a run from one folder of Parquet tables."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession

from ..spec import load_specs


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


_SPECS: dict = {}


def session_id(spark: SparkSession) -> str:
    """An identifier of the running application, for per-session memoization."""
    try:
        return spark.sparkContext.applicationId
    except Exception:  # sessions without a local SparkContext
        return spark.conf.get("spark.app.id", "") or str(id(spark))


def specs_of(spark: SparkSession, tables_dir: str):
    """Feed specs with the layouts of the folder's ``feed_layouts`` table.

    Layouts are a fixed, tiny table; they are read once per session and folder.
    """
    key = (session_id(spark), tables_dir)
    if key not in _SPECS:
        _SPECS[key] = load_specs(read_table(spark, tables_dir, "feed_layouts"))
    return _SPECS[key]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's shared checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as
    given.  Only when it is unset (a local session) is a fresh local folder
    created and registered as the checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="sheetmill-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return "/".join([base.rstrip("/"), "sheetmill", *parts])


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Workbook decoding, CSV-bytes parsing, header labels, file staging and
    delivery run Python inside tasks; the workers import this package, so it
    is zipped and added to the session's Python files, as ``--py-files`` does.
    """
    key = session_id(spark)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    root = os.path.dirname(pkg_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="sheetmill-pkg-"), "sheetmill.zip")
    with zipfile.ZipFile(out, "w") as z:
        for dirpath, _, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    z.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(out)
    _SHIPPED.add(key)
