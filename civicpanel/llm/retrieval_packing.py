"""Training sequences of related documents, packed by lexical retrieval.

Documents are cut into token ids and dealt into shards, those with the same rare token close
together. Each shard has an inverted index with BM25 weights over token ids, whose statistics
come from all documents. A sequence opens with a seed document; the unused documents that the
index ranks highest for it follow until the sequence is full. What doesn't fit of the last one
opens the next sequence and is its seed, so no sequence but a task's last one has room left.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.llm.common import keyed_texts, read_table, stored
from civicpanel.llm.token_store import END_ID, WordEncoder
from civicpanel.llm.words import chunks, mix

CAPACITY = 2048
SHARD_TOKENS = 1_000_000  # a shard's index closes once its documents hold this many tokens
COMMON_IDS = 5_000  # merges of lower ids are too common to say what a text is about
K1, B = 1.2, 0.75
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Statistics(NamedTuple):
    """What BM25 needs to know of all documents: how many hold each id, and their mean length."""

    documents: int
    mean_length: float
    holding: np.ndarray


def encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id``, ``n`` and ``ids`` of every text, with a ``topic`` that similar texts often share."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer)
        size = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        width = "<u2" if size <= 1 << 16 else "<u4"
        spread = (mix(np.arange(size, dtype=np.uint64)) >> np.uint64(2)).astype(np.int64)
        spread[:COMMON_IDS] += 1 << 62  # only for texts without any rarer id
        for batch in batches:
            texts = batch["text"].tolist()
            for c in chunks(texts):
                ids = [np.append(np.frombuffer(i, "<u4"), end_id) for i in encoder.encode(texts[c])]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[c], "n": [len(i) for i in ids],
                    "ids": [i.astype(width).tobytes() for i in ids], "topic": [int(spread[i].min()) for i in ids],
                })

    return keyed_texts(docs).mapInPandas(encode, "doc_id long, n long, ids binary, topic long")


def _ids(row) -> np.ndarray:
    return np.frombuffer(row.ids, f"<u{len(row.ids) // row.n}")


def statistics(tokens: DataFrame) -> Statistics:
    """One number per token id of the vocabulary, whatever the number of documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding = np.zeros(0, np.int64)
        for batch in batches:
            for row in batch.itertuples():
                held = np.bincount(_ids(row)) > 0
                if len(held) > len(holding):
                    holding = np.pad(holding, (0, len(held) - len(holding)))
                holding[: len(held)] += held
        found = np.flatnonzero(holding)
        yield pd.DataFrame({"id": found, "documents": holding[found]})

    counted = tokens.select("n", "ids").mapInPandas(count, "id long, documents long")
    rows = counted.groupBy("id").agg(F.sum("documents").alias("documents")).toPandas()
    whole = tokens.agg(F.count("*").alias("documents"), F.avg("n").alias("mean")).first()
    holding = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, np.int64)
    holding[rows["id"]] = rows["documents"]
    return Statistics(whole.documents, whole.mean or 1.0, holding)


class Index:
    """Inverted index of one shard: per token id the documents that hold it, with their BM25 weights."""

    def __init__(self, ids: list[np.ndarray], known: Statistics):
        self.size, vocabulary = len(ids), len(known.holding)
        length = np.fromiter(map(len, ids), np.int64, self.size)
        key, times = np.unique(
            np.concatenate(ids).astype(np.int64) * self.size + np.repeat(np.arange(self.size), length), return_counts=True
        )
        token, self.document = np.divmod(key, self.size)
        # an id that over half of all documents hold says nothing about any of them
        rarity = np.log(np.maximum((known.documents - known.holding + 0.5) / (known.holding + 0.5), 1.0))
        norm = K1 * (1 - B + B * length / known.mean_length)
        self.weight = rarity[token] * times * (K1 + 1) / (times + norm[self.document])
        telling = self.weight > 0
        token, self.document, self.weight = token[telling], self.document[telling], self.weight[telling]
        self.first = np.searchsorted(token, np.arange(vocabulary + 1))
        order = np.argsort(self.document, kind="stable")
        self.tokens, self.owned = token[order], np.searchsorted(self.document[order], np.arange(self.size + 1))

    def neighbours(self, seed: int) -> np.ndarray:
        """All documents, those most like ``seed`` first; ties in their own order."""
        token = self.tokens[self.owned[seed] : self.owned[seed + 1]]
        start, count = self.first[token], self.first[token + 1] - self.first[token]
        row = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
        return np.argsort(-np.bincount(self.document[row], self.weight[row], self.size), kind="stable")


def fill(lengths: list[int], index: Index, capacity: int, at: int) -> Iterator[tuple[int, int, int, int]]:
    """Pieces (document, start, length, offset) in the order in which they fill sequences of
    ``capacity``, the first of which is full up to ``at``. Every document is used up."""
    unused = np.ones(len(lengths), bool)
    document, ranking = 0, None
    while document is not None:
        unused[document], start = False, 0
        while start < lengths[document]:
            if at == 0:
                ranking = None
            length = min(lengths[document] - start, capacity - at)
            yield document, start, length, at
            start, at = start + length, (at + length) % capacity
        if ranking is None:  # this document opened the sequence
            ranking = iter(index.neighbours(document).tolist())
        document = next((d for d in ranking if unused[d]), None)


def in_powers_of_two(pieces: list[tuple], filled: int) -> Iterator[tuple]:
    """Deals ``pieces`` (document, start, length) of one sequence to shorter ones, whose lengths are
    the powers of two that add up to ``filled``: (document, start, length, number, offset)."""
    number, at, room = 0, 0, 1 << max(filled.bit_length() - 1, 0)
    for document, start, length in pieces:
        while length:
            if at == room:
                filled -= room
                number, at, room = number + 1, 0, 1 << (filled.bit_length() - 1)
            part = min(length, room - at)
            yield document, start, part, number, at
            start, length, at = start + part, length - part, at + part


def pack_related(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Where the pieces of every document lie in sequences of at most ``capacity`` tokens.

    Documents are cut where a sequence ends. A task's last sequence is dealt out in powers of two,
    which need no padding. Returns ``doc_id``, ``start`` (ids of its document before the piece),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` (without gaps). Null and
    empty texts are ``end_id`` alone, rows without an id are left out, and rows that repeat an id are
    packed apart. ``tokenizer`` is a file that every executor can open.
    """
    tokens = stored(encoded(docs, tokenizer, end_id), "tokens")
    known = tokens.sparkSession.sparkContext.broadcast(statistics(tokens))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence, last, at = TaskContext.get().partitionId() << 32, [], 0

        def placed(rows: list) -> Iterator[pd.DataFrame]:
            """Pieces of all sequences that ``rows`` fill; those of the open one wait in ``last``."""
            nonlocal sequence, last, at
            ids = [_ids(r) for r in rows]
            done = []
            for d, start, length, offset in fill([r.n for r in rows], Index(ids, known.value), capacity, at):
                crc = zlib.crc32(ids[d][start : start + length].astype("<u4").tobytes())
                last.append((rows[d].doc_id, start, length, crc, rows[d].n, sequence, offset, ids[d][start : start + length]))
                at = offset + length
                if at == capacity:
                    done += [p[:-1] for p in last]
                    sequence, last, at = sequence + 1, [], 0
            yield pd.DataFrame(done, columns=names)

        names = [c.split()[0] for c in PIECES.split(", ")]
        rows, held = [], 0
        for batch in batches:
            for row in batch.itertuples():
                rows.append(row)
                held += row.n
                if held >= SHARD_TOKENS:
                    yield from placed(rows)
                    rows, held = [], 0
        if rows:
            yield from placed(rows)
        rest = []
        for k, start, length, number, offset in in_powers_of_two([(k, 0, p[2]) for k, p in enumerate(last)], at):
            doc_id, first, _, _, doc_tokens, _, _, ids = last[k]
            crc = zlib.crc32(ids[start : start + length].astype("<u4").tobytes())
            rest.append((doc_id, first + start, length, crc, doc_tokens, sequence + number, offset))
        yield pd.DataFrame(rest, columns=names)

    ordered = tokens.repartitionByRange("topic", "doc_id").sortWithinPartitions("topic", "doc_id", "ids")
    return ordered.mapInPandas(pack, PIECES)


def related_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Packs all documents; ``tokenizer`` defaults to the word-level file in ``TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_related(read_table(spark, folder, "documents"), path)
