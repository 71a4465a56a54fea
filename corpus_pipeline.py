"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the documents its predecessor kept.  Its result is written as
Parquet and read back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.llm.common import stored, with_row_key
from sheetmill.llm.curriculum import plan_mix, training_order
from sheetmill.llm.line_dedup import remove_repeated_lines
from sheetmill.llm.packing import pack
from sheetmill.llm.quality import good_documents
from sheetmill.llm.simhash import near_duplicates
from sheetmill.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the rules learned from the labels table reject."""
    return good_documents(docs, read_table(spark, tables_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines that resemble an earlier line out of the texts."""
    return remove_repeated_lines(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest doc_id, or any if all lack one."""
    keyed = with_row_key(docs)
    groups = near_duplicates(keyed.select(F.col("__key").alias("doc_id"), "text")).select(F.col("doc_id").alias("__key"), "component_id")
    by_id = F.struct(F.col("doc_id").isNull(), F.col("doc_id").cast("long"), "__key")
    first = keyed.select("__key", "doc_id").join(groups, "__key").groupBy("component_id").agg(F.min_by("__key", by_id).alias("__key"))
    return keyed.join(first, "__key", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents as their source's share of the training asks, in order of use."""
    keyed = with_row_key(docs)
    return training_order(keyed, plan_mix(keyed, key="__key"), key="__key").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents' token ids as training sequences, which follow the order of the mix."""
    return pack(docs, stretch=128)


STAGES = [
    ("quality-rules", keep_good),
    ("line-dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_copy),
    ("source-mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents table; returns the training sequences, piece by piece."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
