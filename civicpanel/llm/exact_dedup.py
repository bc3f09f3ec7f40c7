"""Exact duplicates by deterministic block naming, in DataFrame operations only.

Texts are cut into fixed-size blocks. Distinct blocks are sorted and numbered, then
distinct pairs of neighbouring names are numbered, level by level, until each text has one
integer. Two texts get the same integer only if all their blocks agree, so nothing depends
on the luck of a hash function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.llm.common import keyed_texts, read_table, stored

BLOCK_CHARS = 8192
NO_NAME = -(2**62)  # stands for the missing neighbour of a last odd block


def _named(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``name``, one integer per distinct value of ``keys``, in sorted order
    within each partition of the written name table."""
    names = rows.select(*keys).distinct().sortWithinPartitions(*keys)
    names = stored(names.withColumn("name", F.monotonically_increasing_id()), "names")
    return rows.join(names, keys)


def _first_names(blocks: DataFrame) -> DataFrame:
    """Names of blocks by content.

    Block texts are shuffled once, grouped under a 64-bit print: the smallest and largest
    text of a print show whether it stands for one content. Names then join on the print,
    which is narrow. Contents that share a print with another are named by their text.
    """
    prints = blocks.groupBy("print").agg(
        F.min("block").alias("low"), F.max("block").alias("high")
    )
    prints = stored(
        prints.select("print", (F.col("low") != F.col("high")).alias("mixed"))
        .sortWithinPartitions("print")
        .withColumn("name", F.monotonically_increasing_id()),
        "names",
    )
    narrow = blocks.drop("block").join(prints.where("not mixed").select("print", "name"), "print")
    mixed = prints.where("mixed").select("print")
    if mixed.isEmpty():
        return narrow.drop("print")
    clash = blocks.join(mixed, "print", "left_semi")
    # negative, so that they never meet the names above
    by_text = _named(clash, ["block"]).withColumn("name", -1 - F.col("name")).drop("block")
    return narrow.unionByName(by_text).drop("print")


def text_identities(docs: DataFrame, block_chars: int = BLOCK_CHARS, print_of=F.xxhash64) -> DataFrame:
    """One row per distinct (``doc_id``, text): ``doc_id``, ``text_sha256``, ``blocks``, ``name``.

    Texts are equal exactly when ``blocks`` and ``name`` are. An empty text is one empty
    block. Rows that repeat both id and text count once. ``print_of`` is the hash that
    narrows the first join; results don't depend on it.
    """
    texts = keyed_texts(docs).withColumn("text_sha256", F.sha2("text", 256))
    last = F.floor(F.greatest(F.length("text") - 1, F.lit(0)) / block_chars).cast("int")
    blocks = texts.select(
        "doc_id", "text_sha256", (last + 1).alias("blocks"), F.explode(F.sequence(F.lit(0), last)).alias("at"), "text"
    ).select(
        "doc_id", "text_sha256", "blocks", "at",
        F.expr(f"substring(text, at * {int(block_chars)} + 1, {int(block_chars)})").alias("block"),
    ).withColumn("print", print_of("block"))
    level = stored(_first_names(blocks).distinct(), "level")
    done = level.where("blocks = 1").drop("at")
    open_, width = level.where("blocks > 1"), 1
    most = level.agg(F.max("blocks")).first()[0] or 1
    while width < most:
        width *= 2
        pairs = open_.groupBy("doc_id", "text_sha256", "blocks", F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(NO_NAME)).alias("right"),
        )
        open_ = stored(_named(pairs, ["left", "right"]).drop("left", "right"), "level")
        done = done.unionByName(open_.where(f"blocks > {width // 2} and blocks <= {width}").drop("at"))
        open_ = open_.where(f"blocks > {width}")
    return done


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS, print_of=F.xxhash64) -> DataFrame:
    """Groups of documents with equal texts; the one with the largest ``doc_id`` stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per distinct
    (``doc_id``, text). An empty table gives an empty result.
    """
    named = stored(text_identities(docs, block_chars, print_of), "identities")
    groups = named.groupBy("blocks", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return named.join(groups, ["blocks", "name"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_duplicates(read_table(spark, folder, "documents"))
