"""What the operators share: reading documents, written intermediate tables, components."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.config import shared_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` (long) and ``text`` of every row with an id; null text becomes empty."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )


def new_folder(spark: SparkSession, name: str) -> str:
    """A never-used path under the cluster's shared folder."""
    return f"{shared_dir(spark)}/civicpanel/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared storage and read back: cuts lineage and survives lost executors."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected ``links`` (``a``, ``b``), as rows (``id``, ``root``).

    ``root`` is the smallest id reachable; roots themselves have no row. Alternates two
    steps until every component is a star around its smallest id: each id's larger
    neighbours move to its smallest neighbour, then its smaller neighbours do. Both are
    partial aggregations and joins, so a hub with many links is never gathered in one task.
    """
    pairs = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    while not _are_stars(pairs):
        both = pairs.union(pairs.select(F.col("root"), F.col("id"))).toDF("u", "v")
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = stored(
            both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(),
            "links",
        )
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").where("v <> m").select("v", "m").union(smallest)
        pairs = stored(small.toDF("id", "root").distinct(), "links")
    return pairs


def _are_stars(pairs: DataFrame) -> bool:
    shared = pairs.groupBy("id").count().where("count > 1").select("id")
    chained = pairs.join(pairs.select(F.col("root").alias("id")).distinct(), "id", "left_semi").select("id")
    return shared.union(chained).isEmpty()
