"""Near-duplicate embeddings by lattice hashing with exact cosine checks.

Random projections take each unit vector to eight dimensions, twice per table, and the
nearest points of the E8 lattice there name its cell. Vectors at a small angle land in the same cell or in
neighbouring ones, so every vector is filed under its own cell and looks into the nearest
few. Pairs that meet in any table are compared in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.llm.common import components, read_table, stored
from civicpanel.llm.words import mix

COSINE = 0.9
TABLES, PROBES, SCALE, SEED = 14, 4, 0.55, 7  # finds 97% of pairs at a cosine of 0.9, over 99.9% from 0.95


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Twice the nearest E8 point of each row of eight numbers (doubled, it has integers only).

    E8 is the integer points of even sum, together with those shifted by a half.
    """

    def even(y: np.ndarray) -> np.ndarray:
        near = np.rint(y)
        worst = np.abs(y - near).argmax(axis=1)
        row = np.flatnonzero(near.sum(axis=1) % 2)
        off = y[row, worst[row]] - near[row, worst[row]]
        near[row, worst[row]] += np.where(off >= 0, 1, -1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return (2 * np.where(closer[:, None], whole, half)).astype(np.int64)


def e8_neighbours() -> np.ndarray:
    """Twice the 240 shortest E8 vectors, after a zero vector."""
    steps = np.stack(np.meshgrid(*[[-1, 0, 1]] * 8), axis=-1).reshape(-1, 8)
    whole = 2 * steps[np.abs(steps).sum(axis=1) == 2]
    half = steps[(np.abs(steps).sum(axis=1) == 8) & (steps.sum(axis=1) % 4 == 0)]
    return np.concatenate([np.zeros((1, 8), np.int64), whole, half])


def cells(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES, scale: float = SCALE) -> np.ndarray:
    """Hashes of the nearest cells per vector and table, the vector's own first.

    A cell is a pair of lattice points, from two projections; the ``probes`` nearest points of
    each are combined.
    """
    rng = np.random.default_rng(SEED)
    unit = _unit(vectors)
    around = e8_neighbours()
    out = np.zeros((len(unit), tables, probes * probes), np.uint64)
    for table in range(tables):
        near = []
        for half in range(2):
            x = unit @ rng.standard_normal((unit.shape[1], 8)) / (np.sqrt(8) * scale) + rng.random(8)
            own = nearest_e8(x)
            # squared distance to each neighbour, less the part that is the same for all
            far = (around**2).sum(axis=1) / 4 - (x - own / 2) @ around.T
            closest = np.argpartition(far[:, 1:], probes - 1, axis=1)[:, : probes - 1] + 1
            point = own[:, None, :] + around[np.insert(closest, 0, 0, axis=1)]
            hashed = np.full(point.shape[:2], 2 * table + half + 1, np.uint64)
            for k in range(8):
                hashed = mix(hashed * np.uint64(31) + point[:, :, k].astype(np.uint64))
            near.append(hashed)
        out[:, table] = mix(near[0][:, :, None] + np.uint64(3) * near[1][:, None, :]).reshape(len(unit), -1)
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square overflows
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _by_size(column: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors of each length."""
    size = column.map(len).to_numpy()
    for n in np.unique(size):
        rows = np.flatnonzero(size == n)
        yield rows, np.stack(column.iloc[rows].to_list()).astype(float)


def _file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for rows, vectors in _by_size(batch["embedding"]):
            found = cells(vectors).view(np.int64)
            yield pd.DataFrame({"first": batch["first"].to_numpy()[rows], "own": list(found[:, :, 0]),
                                "near": list(found.reshape(len(rows), -1))})


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch = batch[batch["left"].map(len) == batch["right"].map(len)]
        for rows, left in _by_size(batch["left"]):
            right = np.stack(batch["right"].iloc[rows].to_list()).astype(float)
            close = np.einsum("ij,ij->i", _unit(left), _unit(right)) >= COSINE
            yield batch[["a", "b"]].iloc[rows[close]]


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """Links between vectors of cosine 0.9 or more, and the groups they form.

    Takes ``vec_id`` and ``embedding`` (an array of numbers). Returns per row with an id:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest id
    reachable) and ``kept`` (whether the two ids are equal). Vectors that are null, empty or
    zero, or hold a null or non-finite number, link with nothing, nor do vectors of different
    lengths. Equal vectors are compared as one and counted singly.
    """
    rows = embeddings.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    usable = F.expr(
        "coalesce(forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x <> 0), false)"
    )
    valid = rows.where(usable)
    classes = stored(
        valid.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vectors"
    )
    filed = stored(classes.mapInPandas(_file, "first long, own array<long>, near array<long>"), "cells")
    own = filed.select(F.col("first").alias("a"), F.explode("own").alias("cell"))
    near = filed.select(F.col("first").alias("b"), F.explode("near").alias("cell"))
    pairs = own.join(near, "cell").where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    left = classes.select(F.col("first").alias("a"), F.col("embedding").alias("left"))
    right = classes.select(F.col("first").alias("b"), F.col("embedding").alias("right"))
    links = stored(pairs.distinct().join(left, "a").join(right, "b").mapInPandas(_compare, "a long, b long"), "links")

    both = links.union(links.select("b", "a")).toDF("first", "other")
    others = classes.select(F.col("first").alias("other"), "copies")
    linked = both.join(others, "other").groupBy("first").agg(F.sum("copies").alias("linked"))
    described = classes.join(linked, "first", "left").join(
        components(links).withColumnRenamed("id", "first"), "first", "left"
    ).select("embedding", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
             F.coalesce("root", "first").alias("component_id"))
    found = valid.join(described, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return found.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups over all stored embeddings."""
    return near_vectors(read_table(spark, folder, "embeddings"))
