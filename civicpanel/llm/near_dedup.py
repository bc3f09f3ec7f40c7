"""Near duplicates by BagMinHash: weighted-Jaccard signatures of five-word runs.

How often a run of words occurs is its weight. Weights are cut into strips (0-1, 1-2, 2-4,
4-8, ...), and each strip of each run has its own Poisson process, the same in every
document: points arrive at a rate equal to the strip's width, each hits one register, and
counts only if it lies below the document's weight. A register keeps its earliest point, so
two documents share a register with probability equal to their weighted Jaccard similarity.
Points later than every register's current one can't matter, which ends each process early.

Equal bags of runs collapse into one representative first. Registers are then cut into
bands. Documents that share a band, directly or through others, form a cluster, and the texts of
each cluster come together to be compared exactly. Only as many links as hold its classes
together leave a cluster, so a group of copies costs rows in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.llm.common import components, keyed_texts, read_table, stored
from civicpanel.llm.words import chunks, mix, shingles, space_table

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 8  # two texts at 0.8 share a band with probability 0.988, at 0.85 with 0.9993
BLOCK_RUNS = 1_000_000  # word runs of a cluster that are compared as one block
_STRIP, _STEP, _PLACE = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15), np.uint64(0xA0761D6478BD642F)


def _multiple(k: int, of: np.uint64) -> np.uint64:
    return np.uint64(k * int(of) & 0xFFFFFFFFFFFFFFFF)


def signatures(text: np.ndarray, item: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """Earliest point per register, for weighted items (integers from 1) of ``texts`` texts.

    A text without items keeps infinity in all its registers.
    """
    strips = [(text, mix(item), np.zeros(len(item)), np.ones(len(item)), weight)]
    low = 1
    while len(more := np.flatnonzero(weight > low)):
        seed = mix(item[more] + _multiple(low, _STRIP))
        strips.append((text[more], seed, np.full(len(more), low), np.full(len(more), low), weight[more]))
        low *= 2
    text, seed, lower, width, weight = (np.concatenate(parts) for parts in zip(*strips))
    first = np.full(texts * registers, np.inf)
    limit, time = np.full(texts, np.inf), np.zeros(len(text))
    arrival, check = 0, 1
    while len(text):
        draw = mix(seed + _multiple(arrival + 1, _STEP))
        time = time - np.log(((draw >> np.uint64(11)) + np.uint64(1)).astype(float) * 2.0**-53) / width
        place = mix(draw ^ _PLACE)
        hit = text * registers + (place % np.uint64(registers)).astype(np.int64)
        counts = lower + (place >> np.uint64(32)).astype(float) * 2.0**-32 * width < weight
        np.minimum.at(first, hit[counts], time[counts])
        arrival += 1
        if arrival == check:  # ever rarer, as ever fewer processes are left
            limit = first.reshape(texts, registers).max(axis=1)
            check += max(1, arrival // 8)
        alive = time < limit[text]
        if not alive.all():
            text, seed, lower, width, weight, time = (
                x[alive] for x in (text, seed, lower, width, weight, time)
            )
    return first.reshape(texts, registers)


def _sketches(texts: list[str], inside: np.ndarray) -> dict[str, list]:
    """Per text: a 128-bit print of its bag of word runs (none without words), their number and
    one hash per band."""
    text, run, weight = shingles(texts, inside, WORDS)
    first = signatures(text, run, weight, len(texts), BANDS * ROWS)
    values = mix(first.view(np.uint64)).reshape(len(texts), BANDS, ROWS)
    bands = np.zeros((len(texts), BANDS), np.uint64)
    for row in range(ROWS):
        bands = mix(bands * _STRIP + values[:, :, row])
    bands = mix(bands + np.arange(BANDS, dtype=np.uint64) * _STEP).view(np.int64)
    bag = np.zeros((len(texts), 2), np.uint64)
    for k, salt in enumerate((_STEP, _PLACE)):
        np.add.at(bag[:, k], text, mix(run ^ salt) * (mix(weight.astype(np.uint64) + salt) | np.uint64(1)))
    some = np.bincount(text, minlength=len(texts)) > 0
    return {
        "bag": [b.tobytes() if s else None for b, s in zip(bag, some)],
        "runs": np.bincount(text, weight, len(texts)).astype(np.int64),
        "bands": list(bands),
    }


def bag_elements(texts: list[str], inside: np.ndarray) -> list[np.ndarray]:
    """Per text one 64-bit hash for each occurrence of each word run: a bag as a set."""
    text, run, weight = shingles([t.lower() for t in texts], inside, WORDS)
    nth = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
    element = mix(np.repeat(run, weight) + nth.astype(np.uint64) * _STRIP)
    owner = np.repeat(text, weight)
    order = np.argsort(owner, kind="stable")
    return np.split(element[order], np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1])


def spanning_links(bags: list[np.ndarray], side: np.ndarray) -> list[tuple[int, int]]:
    """Links (i, j) of similarity ``SIMILARITY`` or more that join the same classes as all such links do.

    Where ``side`` has two values, only bags of different sides are compared.
    """
    sizes = np.fromiter(map(len, bags), np.int64, len(bags))
    owner = np.repeat(np.arange(len(bags)), sizes)
    _, element = np.unique(np.concatenate(bags), return_inverse=True)
    holders = owner[np.argsort(element, kind="stable")]  # the bags that hold each element, one element after another
    first = np.concatenate([[0], np.cumsum(np.bincount(element))])
    own = np.split(element, np.cumsum(sizes)[:-1])
    crossed, group, links = side.min() != side.max(), np.arange(len(bags)), []
    for i in range(len(bags)):
        other = group != group[i]
        other[: i + 1] = False
        if crossed:
            other &= side != side[i]
        # the smaller bag divided by the larger is the most that their similarity can be
        other &= np.minimum(sizes, sizes[i]) >= SIMILARITY * np.maximum(sizes, sizes[i])
        if not other.any():
            continue
        begin, count = first[own[i]], first[own[i] + 1] - first[own[i]]
        row = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
        common = np.bincount(holders[row], minlength=len(bags))
        for j in np.flatnonzero(other & (common >= SIMILARITY * (sizes + sizes[i] - common) - 1e-9)).tolist():
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((i, j))
    return links


def _blocks(clusters: DataFrame) -> DataFrame:
    """``clusters`` (``doc_id``, ``runs``, ``cluster``) dealt to groups in which every two documents of a
    cluster meet: ``doc_id``, ``cluster``, ``low``, ``high`` and ``block``.

    A cluster of up to ``BLOCK_RUNS`` is one group. A larger one is cut into blocks by a hash, and
    each two of them make a group, so that no task holds more than two blocks.
    """
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.sum("runs") / BLOCK_RUNS).alias("blocks"))
    dealt = clusters.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "doc_id", "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block"
    )


def _linked(grouped: DataFrame) -> DataFrame:
    """Spanning links (``a``, ``b``) of the texts in each group (``cluster``, ``low``, ``high``)."""
    key = ["cluster", "low", "high"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inside, open_, held = space_table(), None, []

        def links() -> pd.DataFrame:
            ids, sides, bags = zip(*held)
            return pd.DataFrame([(ids[i], ids[j]) for i, j in spanning_links(list(bags), np.array(sides))], columns=["a", "b"], dtype="int64")

        for batch in batches:
            texts = batch["text"].tolist()
            bags = (bag for c in chunks(texts) for bag in bag_elements(texts[c], inside))
            for *group, doc_id, block, bag in zip(*[batch[c] for c in [*key, "doc_id", "block"]], bags):
                if group != open_ and held:
                    yield links()
                    held = []
                open_ = group
                held.append((doc_id, block, bag))
        if held:
            yield links()

    return grouped.repartition(*key).sortWithinPartitions(*key).mapInPandas(link, "a long, b long")


def _classes(sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Components (``id``, ``root``) of similar documents among ``sketches`` (``doc_id``, ``runs``, ``bands``)."""
    buckets = sketches.select("doc_id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a <> last")
    near = components(buckets.join(shared, "bucket").select("a", F.col("doc_id").alias("b")))
    # the smallest document of a cluster has no row of its own
    members = near.select(F.col("id").alias("doc_id"), F.col("root").alias("cluster")).union(
        near.select("root", "root").distinct()
    )
    groups = _blocks(sketches.select("doc_id", "runs").distinct().join(members, "doc_id"))
    return components(_linked(texts.join(groups, "doc_id")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Classes of documents linked by a weighted Jaccard similarity of at least 0.8.

    Words are runs of characters between white space, case aside; a text of fewer than five
    words counts as one run. Returns ``doc_id``, ``class_id`` (smallest id of the class) and
    ``kept`` (whether the two are equal) per row with an id. A text without words, null or
    empty, is a class of its own; rows that repeat an id share its class.
    """
    texts = keyed_texts(docs)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inside = space_table()
        for batch in batches:
            texts = batch["text"].tolist()
            for c in chunks(texts):
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[c].to_numpy(), **_sketches([t.lower() for t in texts[c]], inside)})

    schema = "doc_id long, bag binary, runs long, bands array<long>"
    sketches = stored(texts.mapInPandas(sketch, schema), "sketches")
    alike = sketches.where("bag is not null").groupBy("bag").agg(F.min("doc_id").alias("first"))
    chosen = sketches.join(alike.select(F.col("first").alias("doc_id"), "bag"), ["doc_id", "bag"])
    classes = _classes(chosen, texts)
    firsts = alike.join(classes.withColumnRenamed("id", "first"), "first", "left").select(
        "bag", F.coalesce("root", "first").alias("class_id")
    )
    members = sketches.select("doc_id", "bag").join(firsts, "bag", "left")
    return members.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")).withColumn(
        "kept", F.col("doc_id") == F.col("class_id")
    )


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
