"""Phrases whose words stand together more often than chance, per language.

Texts are cut into shards of words. Each shard counts its runs of words over an index of two
Burrows-Wheeler transforms, of the words and of their reverse: a run is an interval of rows in
both, and one step finds all words that stand before (or after) it, how often, and the
intervals of the longer runs. Counts are then added up across shards.

Most pairs of words are rare and every longer phrase consists of frequent pairs. So shards
first report single words and pairs as hashed cells only. Where a pair's cell stays rare over
all shards, a shard cuts its text there and indexes what is left. The phrases themselves are
counted as text, so two pairs in one cell cost time but never change a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpanel.llm.common import read_table, stored
from civicpanel.llm.words import mix

SHARD_WORDS = 2_000_000  # a shard closes once it holds this many words
CELL_BITS = 24  # cells of one group that are counted together
GROUP_WORDS = 4_000_000  # words per group of cells, so groups become more, not larger
MIN_COUNT, MAX_WORDS, TOP = 100, 5, 2000
_BREAK = b"\xff"  # never occurs in UTF-8
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _folded() -> bytes:
    """A-Z as a-z, tab as blank, and what ends a piece of text as ``_BREAK``."""
    table = bytearray(bytes(range(256)).lower())
    table[9] = 32
    for sign in b".,;:!?\n\v\f\r":
        table[sign] = _BREAK[0]
    return bytes(table)


def word_shards(docs: DataFrame) -> DataFrame:
    """Texts as shards: ``lang``, ``vocabulary``, ``n_words`` and ``words``.

    ``words`` are places in the vocabulary counted from 1; 0 ends a piece.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, part, number, held = _folded(), TaskContext.get().partitionId(), 0, 0
        open_: dict[str, tuple[dict[bytes, int], list[np.ndarray]]] = {}

        def closed() -> Iterator[pd.DataFrame]:
            nonlocal number
            for lang, (places, parts) in open_.items():
                words = np.concatenate(parts)
                yield pd.DataFrame([{
                    "shard": (part << 32) + number, "lang": lang, "words": words.astype("<u4").tobytes(),
                    "vocabulary": [w.decode() for w in places if w != _BREAK],
                    "n_words": np.count_nonzero(words),
                }])
                number += 1

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                places, parts = open_.setdefault(lang, ({_BREAK: 0}, [np.zeros(1, np.int32)]))
                found = text.encode("utf-8", "surrogatepass").translate(table).replace(_BREAK, b" \xff ").split()
                for word in dict.fromkeys(found):
                    places.setdefault(word, len(places))
                parts.append(np.fromiter(map(places.__getitem__, [*found, _BREAK]), np.int32, len(found) + 1))
                held += len(found)
                if held >= SHARD_WORDS:
                    yield from closed()
                    open_.clear()
                    held = 0
        yield from closed()

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(cut, "shard long, lang string, words binary, vocabulary array<string>, n_words long")


class Runs(NamedTuple):
    """Distinct runs of words: the words, how often they occur, and their first row on each side."""

    words: np.ndarray
    count: np.ndarray
    first: tuple[np.ndarray, np.ndarray]


class WordIndex:
    """Burrows-Wheeler transforms of ``words`` (0: a break; first and last are breaks) and of
    their reverse, sorted by as many words as ``depth``, the longest run that can be looked up."""

    def __init__(self, words: np.ndarray, depth: int):
        self.text, self.depth, self.size = words, depth, len(words)
        self.words = int(words.max(initial=0)) + 1
        self.counts = np.bincount(words, minlength=self.words)
        self.sides: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _side(self, side: int) -> tuple[np.ndarray, np.ndarray]:
        """The word before each row, and rows by that word, so that a search gives its rank at any row."""
        if side not in self.sides:
            text = self.text[::-1] if side else self.text
            key = text.astype(np.int64)
            for k in range(1, self.depth):
                # rank the runs of k words, then put the next word behind
                _, key = np.unique(key, return_inverse=True)
                key = key * self.words + np.roll(text, -k)
            before = text[np.argsort(key, kind="stable") - 1]
            self.sides[side] = before, np.sort(before * self.size + np.arange(self.size))
        return self.sides[side]

    def single(self) -> Runs:
        word = np.flatnonzero(self.counts)
        first = (np.cumsum(self.counts) - self.counts)[word]
        keep = word > 0
        return Runs(word[keep, None], self.counts[word][keep], (first[keep], first[keep]))

    def extended(self, runs: Runs, side: int) -> Runs:
        """All runs that are one word longer, at the front (``side`` 0) or at the end (1)."""
        before, ranks = self._side(side)
        start = np.cumsum(runs.count) - runs.count
        row = np.arange(runs.count.sum()) + np.repeat(runs.first[side] - start, runs.count)
        owner = np.repeat(np.arange(len(runs.count)), runs.count)
        pair, count = np.unique(owner * self.words + before[row], return_counts=True)
        owner, word = np.divmod(pair, self.words)
        # on the other side the interval shrinks to the rows of this word, after those of smaller ones
        other = runs.first[1 - side][owner] + np.cumsum(count) - count - start[owner]
        same = np.searchsorted(ranks, word * self.size + runs.first[side][owner])
        keep = word > 0
        old, new = runs.words[owner][keep], word[keep, None]
        first = (same[keep], other[keep])
        return Runs(np.hstack([old, new] if side else [new, old]), count[keep], first[::-1] if side else first)


def _hashes(lang: str, vocabulary: list[str]) -> np.ndarray:
    """One hash per word, the same in every shard of a language; the first stands for a break."""
    found = pd.util.hash_array(np.array([lang, *vocabulary], object), categorize=False)
    return mix(found + found[0])


def _cells(lang: str, vocabulary: list[str], words: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed cells of a shard's words and pairs, each cell once with its count, and the cell number
    of the pair that starts at each word (that of a break is meaningless)."""
    index, hashes = WordIndex(words, 1), _hashes(lang, vocabulary)
    single = index.single()
    pairs = index.extended(single, 0)
    width = np.uint64(64 - bits)
    cell = np.concatenate([
        hashes[single.words[:, 0]] >> width, mix(hashes[pairs.words[:, 0]] * _STEP + hashes[pairs.words[:, 1]]) >> width
    ])
    cell, place = np.unique(cell, return_inverse=True)
    count = np.bincount(place, np.concatenate([single.count, pairs.count]), len(cell)).astype(np.int64)
    return cell, count, place


def _rare_cells(shards: DataFrame, groups: int, min_count: int) -> DataFrame:
    """Per shard and group of cells: a bit for each of its cells, set where all shards together
    reach ``min_count``."""
    group_bits = groups.bit_length() - 1

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                cell, count, _ = _cells(s.lang, s.vocabulary, np.frombuffer(s.words, "<u4").astype(np.int64), CELL_BITS + group_bits)
                edges = np.searchsorted(cell, np.arange(groups + 1, dtype=np.uint64) << np.uint64(CELL_BITS))
                inner = (cell & np.uint64((1 << CELL_BITS) - 1)).astype("<u4")
                # enough is enough: counts beyond the limit needn't be told apart
                count = np.minimum(count, min_count).astype("<u4")
                yield pd.DataFrame([
                    {"shard": s.shard, "group": g, "cells": inner[i:j].tobytes(), "counts": count[i:j].tobytes()}
                    for g, (i, j) in enumerate(zip(edges, edges[1:])) if i < j
                ], columns=["shard", "group", "cells", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(1 << CELL_BITS, np.uint32)
        for cells, counts in zip(rows["cells"], rows["counts"]):
            total[np.frombuffer(cells, "<u4")] += np.frombuffer(counts, "<u4")
        often = total >= min_count
        bits = [np.packbits(often[np.frombuffer(c, "<u4")]).tobytes() for c in rows["cells"]]
        return pd.DataFrame({"shard": rows["shard"], "group": rows["group"], "n": [len(c) // 4 for c in rows["cells"]], "bits": bits})

    reported = shards.mapInPandas(report, "shard long, group int, cells binary, counts binary")
    return reported.groupBy("group").applyInPandas(add, "shard long, group int, n int, bits binary")


def _without_rare_pairs(words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """``words`` cut wherever two neighbours aren't one of ``pairs``, without what is left single."""
    size = int(words.max(initial=0)) + 1
    known, here = np.sort(pairs[:, 0] * size + pairs[:, 1]), words[:-1] * size + words[1:]
    joined = np.zeros(len(words) + 1, bool)  # whether a word belongs to the one before it
    if len(known):
        joined[1:-1] = known[np.minimum(np.searchsorted(known, here), len(known) - 1)] == here
    used = np.stack([joined[1:] | joined[:-1], joined[:-1] & ~joined[1:]], axis=1)
    # a break follows the last word of each run
    return np.concatenate([[0], np.stack([words, np.zeros_like(words)], axis=1)[used]])


def phrase_counts(shards: DataFrame, min_count: int = MIN_COUNT, longest: int = MAX_WORDS) -> DataFrame:
    """Every run of one to ``longest`` words that a language has ``min_count`` times: ``lang``,
    ``phrase`` (joined by blanks) and ``n``."""
    total = shards.agg(F.sum("n_words")).first()[0] or 0
    groups = 1 << max(0, int(total // GROUP_WORDS)).bit_length()
    kept = _rare_cells(shards, groups, min_count).groupBy("shard").agg(
        F.sort_array(F.collect_list(F.struct("group", "n", "bits"))).alias("kept")
    )

    def spelled(s: NamedTuple, words: np.ndarray, count: np.ndarray) -> Iterator[pd.DataFrame]:
        """Runs of words as text, dealt to groups by their hash, a row per group."""
        names, hashes = np.array(["", *s.vocabulary], object), _hashes(s.lang, s.vocabulary)
        phrase, key = names[words[:, 0]], hashes[words[:, 0]]
        for column in words.T[1:]:
            phrase, key = phrase + " " + names[column], mix(key * _STEP + hashes[column])
        group = (key % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[order], np.arange(groups + 1))
        phrase, count = phrase[order], count[order]
        yield pd.DataFrame([
            {"lang": s.lang, "group": g, "phrases": phrase[i:j], "counts": count[i:j]}
            for g, (i, j) in enumerate(zip(edges, edges[1:])) if i < j
        ], columns=["lang", "group", "phrases", "counts"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                words = np.frombuffer(s.words, "<u4").astype(np.int64)
                _, _, place = _cells(s.lang, s.vocabulary, words, CELL_BITS + groups.bit_length() - 1)
                often = np.concatenate([np.unpackbits(np.frombuffer(k["bits"], np.uint8), count=k["n"]) for k in s.kept])[place] > 0
                index = WordIndex(words, 1)
                single = index.single()
                pairs = index.extended(single, 0)
                often_alone, often_paired = often[: len(single.count)], often[len(single.count) :]
                yield from spelled(s, single.words[often_alone], single.count[often_alone])
                text = _without_rare_pairs(words, pairs.words[often_paired])
                runs = (index := WordIndex(text, longest)).single()
                for k in range(2, longest + 1):
                    runs = index.extended(runs, k % 2)
                    yield from spelled(s, runs.words, runs.count)

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total: dict[str, int] = {}
        for phrases, counts in zip(rows["phrases"], rows["counts"]):
            for phrase, n in zip(phrases, counts.tolist()):
                total[phrase] = total.get(phrase, 0) + n
        found = [(rows["lang"].iloc[0], phrase, n) for phrase, n in total.items() if n >= min_count]
        return pd.DataFrame(found, columns=["lang", "phrase", "n"])

    # the same join at every size: texts are never sent whole to all tasks
    given = shards.drop("n_words").join(kept.hint("merge"), "shard")
    counted = given.mapInPandas(count, "lang string, group int, phrases array<string>, counts array<long>")
    return counted.groupBy("lang", "group").applyInPandas(add, "lang string, phrase string, n long")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words per language (null: ``und``).

    Words are runs of characters other than blanks and tabs, with A-Z as a-z; phrases don't cross
    ``.,;:!?`` or line ends. A phrase is split where its parts explain it best: ``score`` is the
    smallest of 1000 times its count ``a`` over that expected from the counts ``l`` and ``r`` of the
    two parts, among ``n`` words. Phrases that occur only within one longer phrase are left out.
    Null and empty texts add nothing, repeated rows count again, and no texts give no rows.
    """
    shards = stored(word_shards(docs), "shards")
    counts = stored(phrase_counts(shards, min_count, longest), "phrases")
    sizes = shards.groupBy("lang").agg(F.sum("n_words").alias("n"))
    words = F.split("phrase", " ")
    phrases = counts.withColumnRenamed("n", "a").withColumn("words", words).where(F.size("words") > 1)

    def part(first, length) -> F.Column:
        return F.array_join(F.slice("words", first, length), " ")

    size = F.size("words")
    # a longer phrase that takes up all occurrences does so already with one word more
    longer = phrases.where(size > 2).select(
        "lang", F.col("a").alias("a"), F.explode(F.array(part(1, size - 1), part(2, size - 1))).alias("phrase")
    ).distinct()
    own = phrases.join(longer, ["lang", "phrase", "a"], "left_anti")
    cuts = own.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, size - F.col("k")).alias("tail")
    )
    parts = cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"]).join(
        counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"]
    ).join(sizes, "lang")
    wide = "decimal(18,0)"
    score = F.expr(f"(1000BD * (cast(a as {wide}) * cast(n as {wide}))) div (cast(l as {wide}) * cast(r as {wide}))")
    best = parts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return collocations(read_table(spark, folder, "documents"))
