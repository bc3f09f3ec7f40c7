"""Packing documents into fixed-length training sequences by hierarchical best fit.

Each partition packs its own pieces by best fit, longest first. After that, no two of its
bins fit into one, so at most one bin is half full or less. Only the emptiest bins of each
partition can still gain from others; they go on as items to the next round, where groups
of partitions are merged and packed again, until one group is left. What a group passes on
has a fixed size, so no task grows with the data.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.llm.common import keyed_texts, read_table, stored

CAPACITY = 1024
MERGED = 16  # groups merged per round, and so the most bins one group can complete in others
END_ID = 2
# how the byte-level vocabulary splits texts before merging
SPACES = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_RUN = re.compile(SPACES + "{1000,}")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder:
    """Ids of texts by a byte-pair rank file.

    The split pattern looks back over every character of a run of white space, which fails on
    very long ones. Such a run is one piece anyhow, but for its last character if text follows.
    """

    def __init__(self, ranks: str):
        import tiktoken

        with open(ranks, "rb") as lines:
            table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.split, self.whole = (
            tiktoken.Encoding("pieces", pat_str=pattern, mergeable_ranks=table, special_tokens={}) for pattern in (SPLIT, r"[\s\S]+")
        )

    def encode(self, text: str) -> np.ndarray:
        parts, done = [], 0
        for run in LONG_RUN.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts += [self.split.encode_to_numpy(text[done : run.start()], disallowed_special=()),
                      self.whole.encode_to_numpy(text[run.start() : end], disallowed_special=())]
            done = end
        return np.concatenate([*parts, self.split.encode_to_numpy(text[done:], disallowed_special=())])


def token_pieces(docs: DataFrame, ranks: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids per document, ended by ``end_id``, as pieces of at most ``capacity`` tokens.

    Only longer documents are cut; their first piece takes the remainder. An empty or null
    text is ``end_id`` alone. ``ranks`` is a byte-pair rank file that every executor can open.
    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` (little-endian unsigned 32-bit).
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coding = ByteEncoder(ranks)
        end = np.array([end_id], "<u4")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.concatenate([coding.encode(text), end])
                first = (len(ids) - 1) % capacity + 1
                edges = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc_id, k, i, j - i, ids[i:j].tobytes()) for k, (i, j) in enumerate(zip(edges, edges[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return keyed_texts(docs).mapInPandas(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best fit, longest first: bin and offset of each item, and the fill of each bin.

    Open bins are listed by free space, and an integer's bits say which sizes occur, so the
    tightest bin that still fits is found in one step.
    """
    place, offset, fill = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    sizes = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        if fits := sizes >> need:
            room = need + (fits & -fits).bit_length() - 1
            at = free[room].pop()
            if not free[room]:
                sizes ^= 1 << room
        else:
            room, at = capacity, len(fill)
            fill.append(0)
        place[i], offset[i] = at, fill[at]
        fill[at] += need
        if left := room - need:
            free[left].append(at)
            sizes |= 1 << left
    return place, offset, np.array(fill, np.int64)


def _emptiest(fill: np.ndarray) -> np.ndarray:
    """Marks the bins that other groups may still complete, or that may complete theirs."""
    marked = np.zeros(len(fill), bool)
    marked[np.argsort(fill, kind="stable")[:MERGED]] = True
    return marked


def pack(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset`` (place in the sequence, without gaps).

    ``items`` has any columns and an integer ``length`` from 1 to ``capacity``. An empty
    table stays empty. Columns named like the two results are replaced.
    """
    own = ["sequence_id", "offset"]
    kept = [c for c in items.columns if c not in own]

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, rows = TaskContext.get().partitionId(), [b for b in batches if len(b)]
        if rows:
            rows = pd.concat(rows, ignore_index=True)
            place, offset, fill = best_fit(rows["length"].to_numpy(), capacity)
            yield rows.assign(sequence_id=(part << 32) + place, offset=offset, __part=part,
                              __fill=fill[place], __open=_emptiest(fill)[place])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        place, offset, fill = best_fit(rows["fill"].to_numpy(), capacity)
        held: list[list] = [[] for _ in fill]
        for i in np.argsort(offset, kind="stable"):
            held[place[i]] += [{"bin": b["bin"], "at": b["at"] + int(offset[i])} for b in rows["bins"].iloc[i]]
        part = int(rows["part"].iloc[0]) // MERGED
        return pd.DataFrame({"part": part, "fill": fill, "open": _emptiest(fill), "bins": held})

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema if f.name in kept)
    placed = stored(
        items.select(*kept).mapInPandas(
            local, f"{types}, sequence_id long, offset long, __part int, __fill long, __open boolean"
        ),
        "packed",
    )
    bins = placed.where("offset = 0").select(
        F.col("__part").alias("part"), F.col("__fill").alias("fill"), F.col("__open").alias("open"), F.expr("array(struct(sequence_id as bin, 0L as at))").alias("bins")
    )
    rounds, groups = [], (placed.agg(F.max("__part")).first()[0] or 0) + 1
    while groups > 1:
        merged = bins.where("open").groupBy(F.floor(F.col("part") / MERGED)).applyInPandas(
            merge, "part int, fill long, open boolean, bins array<struct<bin:long,at:long>>"
        )
        bins = stored(merged, "merged")
        rounds.append(bins)
        groups = -(-groups // MERGED)
    if not rounds:
        return placed.select(*kept, "sequence_id", "offset")
    # a bin's last round has its final place
    moves = reduce(DataFrame.union, (
        r.select(F.expr("bins[0].bin").alias("to"), F.explode("bins").alias("b")).select(
            F.col("b.bin").alias("sequence_id"), F.struct(F.lit(k).alias("round"), "to", "b.at").alias("last")
        )
        for k, r in enumerate(rounds)
    )).groupBy("sequence_id").agg(F.max("last").alias("last"))
    return placed.join(moves, "sequence_id", "left").select(
        *kept, F.coalesce("last.to", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("last.at", F.lit(0))).alias("offset"),
    )


def packed_documents(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    return packed(read_table(spark, folder, "documents"), ranks)


def packed(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Tokenizes and packs ``docs``; ``ranks`` defaults to the byte-level file in ``TOKENIZER_DIR``."""
    pieces = token_pieces(docs, ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    # written first, as tokenizing and packing in one stage would hold two Python workers per task
    return pack(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"))
