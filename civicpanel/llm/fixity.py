"""Fixity audit of archive replicas with Merkle trees over offset ranges.

Each record is hashed, records of a range of offsets are hashed together in order, and so
are runs of neighbouring ranges, up to one root per archive. Replicas with equal roots are
equal. Where roots differ, only differing branches are followed down to the records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.llm.common import stored

RANGE_BYTES = 1 << 18
BRANCHES = 16


def _records(copy: DataFrame) -> DataFrame:
    """One hash per place of an archive; records that share a place are hashed together."""
    rows = copy.where("archive is not null and offset is not null").select(
        "archive", F.col("offset").cast("long").alias("offset"), "record_id",
        F.sha2(F.coalesce(F.col("payload").cast("binary"), F.lit(b"")), 256).alias("hash"),
    )
    return rows.groupBy("archive", "offset").agg(
        F.min("record_id").alias("record_id"), F.count("*").alias("n"), F.min("hash").alias("low"),
        F.max("hash").alias("high"), F.expr("bit_xor(conv(substr(hash, 1, 15), 16, 10) :: long)").alias("all"),
    ).select("archive", "offset", "record_id",
             F.when(F.col("n") == 1, F.col("low")).otherwise(F.sha2(F.concat_ws(":", "n", "low", "high", "all"), 256)).alias("hash"))


def _parents(nodes: DataFrame, place: F.Column) -> DataFrame:
    """The level above: hashes of ``nodes`` (``archive``, ``node``, ``hash``), in order, per ``place``.

    A node has at most ``BRANCHES`` children, or the records that begin in one range.
    """
    return nodes.groupBy("archive", place.alias("node")).agg(
        F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "hash"))),
                                        lambda x: F.concat_ws(":", x["at"], x["hash"])), ","), 256).alias("hash")
    )


def merkle_tree(copy: DataFrame, levels: int) -> list[DataFrame]:
    """Levels of the trees of all archives, records first, one root per archive last."""
    leaves = stored(_records(copy).withColumnRenamed("offset", "node"), "leaves")
    tree = [leaves]
    for level in range(levels):
        width = RANGE_BYTES if level == 0 else BRANCHES
        below = tree[-1].withColumn("at", F.col("node"))
        tree.append(stored(_parents(below, F.floor(F.col("node") / width)), "nodes"))
    return tree


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which ``replica`` differs from ``original``.

    Both have ``archive``, ``offset`` (where a record begins), ``record_id`` and ``payload``;
    a null payload counts as empty, and rows without archive or offset are left out. Returns
    ``archive``, ``offset``, ``record_id`` and ``fault``: 'altered', 'missing' (only in the
    original) or 'unexpected' (only in the replica). Equal or empty copies give no rows.
    """
    last = max(c.agg(F.max("offset")).first()[0] or 0 for c in (original, replica))
    levels, nodes = 1, last // RANGE_BYTES + 1
    while nodes > 1:
        levels, nodes = levels + 1, -(-nodes // BRANCHES)
    trees = merkle_tree(original, levels), merkle_tree(replica, levels)
    branch = None
    for level in range(levels, -1, -1):
        ours, theirs = (t[level] for t in trees)
        if branch is not None:
            width = RANGE_BYTES if level == 0 else BRANCHES
            above = branch.select("archive", F.col("node").alias("parent"))
            ours, theirs = (
                t.withColumn("parent", F.floor(F.col("node") / width)).join(above, ["archive", "parent"], "left_semi").drop("parent")
                for t in (ours, theirs)
            )
        theirs = reduce(lambda t, c: t.withColumnRenamed(c, f"their_{c}"), set(theirs.columns) - {"archive", "node"}, theirs)
        branch = stored(ours.join(theirs, ["archive", "node"], "full").where("not hash <=> their_hash"), "branches")
    fault = F.when(F.col("their_hash").isNull(), "missing").when(F.col("hash").isNull(), "unexpected").otherwise("altered")
    return branch.select("archive", F.col("node").alias("offset"), F.coalesce("record_id", "their_record_id").alias("record_id"),
                         fault.alias("fault"))
