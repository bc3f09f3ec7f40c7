"""From raw documents to packed training sequences, in stages that each write a table.

A stage takes (session, documents, folder of the input tables) and returns a table; all but
the last return documents again, with the same columns and ``__row_key``. The first stage gives
every row such a key of its own, as ids can be missing or stand for several texts.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import civicpanel
from civicpanel.llm import exact_dedup, near_dedup, packing, secret_scan, toxicity
from civicpanel.llm.common import read_table, stored

# executors receive the library's functions by value, so they need not import it
cloudpickle.register_pickle_by_value(civicpanel)


ROW = "__row_key"  # reserved: an input column of this name is replaced


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a key per row, written so that it stays the same however often it is read."""
    return docs if ROW in docs.columns else stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def texts_by_row(docs: DataFrame) -> DataFrame:
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def one_per_group(docs: DataFrame, groups: DataFrame, chosen: F.Column) -> DataFrame:
    """Of the rows that share a ``group``, keeps the one whose key ``chosen`` picks."""
    kept = docs.select(ROW, "doc_id").join(groups, ROW).groupBy("group").agg(chosen.alias(ROW)).select(ROW)
    return docs.join(kept, ROW, "left_semi").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that a model of the labelled ones finds toxic."""
    model = toxicity.fit_labelled(docs, read_table(spark, folder, "labels"))
    return toxicity.without_toxic(docs.withColumn(ROW, F.monotonically_increasing_id()), model)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, keeps one row, that with the largest id."""
    docs = with_row_keys(docs)
    groups = exact_dedup.exact_duplicates(texts_by_row(docs)).select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("group"))
    return one_per_group(docs, groups, F.max(F.struct("doc_id", ROW))[ROW])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each class of near duplicates, keeps one row, that with the smallest id."""
    docs = with_row_keys(docs)
    groups = near_dedup.near_duplicates(texts_by_row(docs)).select(F.col("doc_id").alias(ROW), F.col("class_id").alias("group"))
    return one_per_group(docs, groups, F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", ROW))[ROW])


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in the texts; every document stays."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    docs = with_row_keys(docs)
    return packing.packed(texts_by_row(docs)).withColumnRenamed("doc_id", ROW).join(docs.select(ROW, "doc_id"), ROW)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents`` in ``folder``, each to what the one before wrote."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
