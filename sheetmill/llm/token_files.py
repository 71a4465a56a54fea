"""Token ids of documents as ORC files, in ascending order of doc_id.

ORC stores integers in run-length encoded, bit-packed streams, cut into stripes
that tasks read side by side.  Each stripe has minima and maxima of doc_id for
every group of rows and a Bloom filter on it, so a reader that asks for some
documents skips the rest of the file.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table, ship_package, work_dir
from .common import running_total, stored
from .encoding import encoder, tokenizer_file

_BATCH_IDS = 1 << 22


def _encoded(path: str | None, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def made(docs, ids):
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
        values = pa.array(np.frombuffer(b"".join(ids), np.int32))
        return pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), values)], ["doc_id", "ids"])

    def run(batches):
        encode = encoder(tokenizer_file(path)).encode
        for batch in batches:
            docs, ids, held = [], [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc)
                ids.append(encode(text.as_py() or "") + end)
                held += len(ids[-1]) // 4
                if held > _BATCH_IDS:
                    yield made(docs, ids)
                    docs, ids, held = [], [], 0
            yield made(docs, ids)
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2) -> None:
    """Encode every whole text, append ``end_id`` and write the ids to ORC files under the new folder ``path``.

    Files, and rows in each, are in ascending order of doc_id (null first).
    A null text gives the end id alone; repeated rows are written as often as
    they occur.  Columns of ``docs`` other than doc_id and text are ignored.
    """
    ship_package(docs.sparkSession)
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_encoded(tokenizer, end_id), "doc_id long, ids array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
     .option("orc.row.index.stride", 1000).option("compression", "zstd").orc(path))


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, ids) from a folder written by :func:`write_tokens`; with ``doc_ids`` only of those documents."""
    rows = spark.read.schema("doc_id long, ids array<int>").orc(path)
    return rows if doc_ids is None else rows.filter(F.col("doc_id").isin(doc_ids))


def _sums(batches):
    for batch in batches:
        ids = batch.column(1)
        values, offsets = ids.values.to_numpy(), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[s:e].tobytes()) for s, e in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
                                         ["doc_id", "n_tokens", "ids_crc32"])


def token_file_index(files: DataFrame) -> DataFrame:
    """For each document of the files: ids of all documents before it, its own ids and their CRC-32."""
    sums = stored(files.mapInArrow(_sums, "doc_id long, n_tokens long, ids_crc32 long"), "token-sums")
    return running_total(sums, "n_tokens", [], ["doc_id"], "start").select("doc_id", "start", "n_tokens", "ids_crc32")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files in the work folder and return the index of what they hold."""
    path = work_dir(spark, "llm", f"token-files-{uuid.uuid4().hex}")
    write_tokens(read_table(spark, tables_dir, "documents"), path)
    return token_file_index(read_tokens(spark, path))
