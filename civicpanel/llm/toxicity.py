"""Toxicity by multiple-instance learning: sentences are scored, documents are labelled.

A sentence's probability is logistic in the cues it holds, and a document is toxic if any
sentence is: the sentence probabilities are combined by noisy-or. Only documents have labels,
so the fit goes through that combination, and afterwards the same sentence scores say where
in a document the toxic passages are. Cues are words and five-letter word beginnings that are
clearly more frequent in toxic documents; nothing but the text is looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.llm.common import keyed_texts, read_table
from civicpanel.llm.words import chunks, letter_table, lowered, mix, split_words

SAMPLE_DOCS = 12_000  # the most labelled documents that a fit uses, picked by a hash of their id
PREFIX = 5
MIN_DOCS, MIN_RATIO = 5, 3.0  # toxic documents that hold a cue, and how much likelier it is there
MERGED = 8  # chunks of texts whose feature counts are held before adding them up
STEPS, RATE, PENALTY = 400, 0.05, 1e-4
_SENTENCE_ENDS = [ord(c) for c in ".!?\n|"]
_BEGINNING = np.uint64(0x8EBC6AF09C88C6E3)


class Model(NamedTuple):
    cues: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float


def held_out() -> F.Column:
    """Whether a document is kept from every fit, for measuring: by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _features(texts: list[str], letters: np.ndarray):
    """Hashes of words and word beginnings, with text, sentence, and each sentence's text and span."""
    lower = [lowered(t) for t in texts]
    words = split_words(lower, letters)
    starts = split_words(lower, letters, PREFIX)
    ends = np.zeros(len(words.codes) + 1, np.int64)
    np.cumsum(np.isin(words.codes, _SENTENCE_ENDS), out=ends[1:])
    key = ends[words.start]
    first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (words.text[1:] != words.text[:-1])])[: len(key)])
    sentence = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(key))))
    last = np.append(first[1:], len(key)) - 1
    base = words.offset[words.text[first]]
    spans = np.stack([words.start[first] - base, words.end[last] - base], axis=1)
    hashes = np.concatenate([words.hash, mix(starts.hash ^ _BEGINNING)])
    return hashes, np.tile(words.text, 2), np.tile(sentence, 2), words.text[first], spans


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _cue_at(cues: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are cues, and which cue each of those is."""
    if not len(cues):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(cues, hashes), len(cues) - 1)
    found = np.flatnonzero(cues[at] == hashes)
    return found, at[found]


def _summed(counts: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts per feature over several tables of them."""
    features, bad, good = (np.concatenate(part) for part in zip(*counts))
    found, which = np.unique(features, return_inverse=True)
    return found, np.bincount(which, bad, len(found)), np.bincount(which, good, len(found))


def fit(texts: list[str], toxic: np.ndarray) -> Model:
    """Learns cue weights from labelled documents; without toxic ones, everything scores near 0."""
    letters, toxic = letter_table(), np.asarray(toxic, float)
    n_toxic, n_clean = toxic.sum(), (1 - toxic).sum()
    counts = np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)  # feature, toxic and clean documents with it
    waiting = [counts]
    for c in chunks(texts):
        hashes, text, *_ = _features(texts[c], letters)
        _, once = np.unique(mix(hashes ^ mix(text.astype(np.uint64))), return_index=True)
        label = toxic[c][text[once]]
        waiting.append((hashes[once], label, 1 - label))
        if len(waiting) > MERGED or c.stop == len(texts):
            waiting = [_summed(waiting)]
    cues, bad, good = waiting[0]
    ratio = (bad / max(n_toxic, 1)) / ((good + 0.5) / max(n_clean, 1))
    chosen = (bad >= MIN_DOCS) & (ratio >= MIN_RATIO)
    cues, weights, bias = cues[chosen], np.log(ratio[chosen]), -5.0
    rows, cols, owner, done = [], [], [], 0
    for c in chunks(texts):
        hashes, _, sentence, text, _ = _features(texts[c], letters)
        found, cue = _cue_at(cues, hashes)
        rows.append(sentence[found] + done)
        cols.append(cue)
        owner.append(text + c.start)
        done += len(text)
    rows, cols, owner = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (rows, cols, owner))
    theta = np.append(weights, bias)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        chance = _sigmoid(np.bincount(rows, theta[cols], done) + theta[-1])
        none = np.bincount(owner, np.log1p(-np.minimum(chance, 1 - 1e-9)), len(texts))  # log of "no sentence is toxic"
        score = np.clip(-np.expm1(none), 1e-6, 1 - 1e-6)
        # slope of the log-loss along a sentence's logit: chance for clean documents,
        # less for toxic ones in proportion to how little the others explain
        slope = chance * (1 - toxic[owner] / score[owner])
        change = np.append(np.bincount(cols, slope[rows], len(cues)), slope.sum()) / max(len(texts), 1)
        change[:-1] += PENALTY * theta[:-1]
        mean, spread = 0.9 * mean + 0.1 * change, 0.999 * spread + 0.001 * change**2
        theta = theta - RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return Model(cues, theta[:-1], float(theta[-1]))


def fit_labelled(docs: DataFrame, labels: DataFrame) -> Model:
    """Fits on at most ``SAMPLE_DOCS`` labelled documents outside the held-out fifth.

    Rows with a null label or id are passed over.
    """
    marks = labels.where("toxic is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "toxic")
    chosen = marks.where(~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    rows = keyed_texts(docs).join(F.broadcast(chosen), "doc_id").toPandas().sort_values("doc_id")
    return fit(rows["text"].tolist(), rows["toxic"].to_numpy())


def score_texts(texts: list[str], model: Model, letters: np.ndarray) -> tuple[np.ndarray, list[list[dict]]]:
    """Noisy-or score per text, and the spans of its sentences that are toxic by themselves."""
    hashes, _, sentence, text, spans = _features(texts, letters)
    found, cue = _cue_at(model.cues, hashes)
    chance = _sigmoid(np.bincount(sentence[found], model.weights[cue], len(text)) + model.bias)
    score = -np.expm1(np.bincount(text, np.log1p(-np.minimum(chance, 1 - 1e-9)), len(texts)))
    where: list[list[dict]] = [[] for _ in texts]
    for i in np.flatnonzero(chance >= 0.5):
        where[text[i]].append({"start": int(spans[i, 0]), "end": int(spans[i, 1]), "score": float(chance[i])})
    return score, where


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``sentences`` (spans of toxic ones) per row with an id.

    Texts without words, null or empty, score 0.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = letter_table()
        for batch in batches:
            texts = batch["text"].tolist()
            for c in chunks(texts):
                scores, where = score_texts(texts[c], model, letters)
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[c].to_numpy(), "score": scores, "sentences": where})

    return keyed_texts(docs).mapInPandas(
        score, "doc_id long, score double, sentences array<struct<start:int,end:int,score:double>>"
    )


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores below 0.5."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for c in chunks(texts):
                clean = score_texts(texts[c], model, letters)[0] < 0.5
                yield batch.slice(c.start, c.stop - c.start).filter(pa.array(clean))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, by a model fit on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = fit_labelled(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences"
    )
