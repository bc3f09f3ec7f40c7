"""Document quality by co-training a text view and a metadata view.

Two classifiers look at different sides of a document: what its text is made of, and what is
known about the page. Both start from a sample of the labelled documents. In each round,
either one scores all unlabelled documents and marks those it is surest of, and the other
learns from how often each feature occurs among them. In the end each view's score is
calibrated on labelled documents that it never learned from, and the two are combined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.llm.common import read_table, stored
from civicpanel.llm.toxicity import held_out
from civicpanel.llm.words import chunks, letter_table, mix, space_table, split_words

LABELLED = 5_000  # the most labelled documents that a fit uses, picked by a hash of their id
ROUNDS, MARKED = 4, 0.05  # by how much the share of documents that each view marks per class grows in a round
BUCKETS = 1 << 16
STEPS, RATE, PENALTY = 80, 0.05, 1e-4
MIN_SEEN = 30  # labels alone say nothing about features with fewer entries
SMOOTHING = 5  # marked documents of either class that a feature is taken to have besides its own
BINS, BIN_WIDTH = 6_000, 0.01  # scores are counted in bins around zero
FEATURES = "doc_id long, bucket binary, value binary, page binary"
_MARKS = np.uint64(0xC2B2AE3D27D4EB4F)


class Sparse(NamedTuple):
    """Rows of hashed features: row, bucket and value of each entry."""

    row: np.ndarray
    bucket: np.ndarray
    value: np.ndarray
    rows: int

    def summed(self) -> Sparse:
        """With the entries of one place added up."""
        place, entry = np.unique(self.row * BUCKETS + self.bucket, return_inverse=True)
        return Sparse(place // BUCKETS, place % BUCKETS, np.bincount(entry, self.value, len(place)), self.rows)

    def dot(self, theta: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * theta[self.bucket], self.rows) + theta[-1]


def text_view(texts: list[str]) -> Sparse:
    """How much of a text each word, and each run of marks between letters, makes up."""
    letters = letter_table()
    between = space_table() & ~letters
    rows, buckets, values = [], [], []
    for c in chunks(texts):
        for inside, salt in ((letters, np.uint64(0)), (between, _MARKS)):
            words = split_words(texts[c], inside)
            count = np.bincount(words.text, minlength=c.stop - c.start)
            rows.append(words.text + c.start)
            buckets.append((mix(words.hash ^ salt) % np.uint64(BUCKETS)).astype(np.int64))
            values.append(1 / np.sqrt(count[words.text]) / np.sqrt(2))
    none = np.zeros(0, np.int64)
    return Sparse(np.concatenate([none, *rows]), np.concatenate([none, *buckets]), np.concatenate([none, *values]), len(texts))


def page_view(rows: pd.DataFrame) -> Sparse:
    """Language, source, both together, and length class; a missing value is a value of its own."""
    lang, source = rows["lang"].fillna("").astype(str), rows["source"].fillna("").astype(str)
    size = np.log2(rows["n_chars"].fillna(0).clip(lower=0).astype(float) + 1).astype(int).astype(str)
    columns = ["l" + lang, "s" + source, "b" + lang + "/" + source, "n" + size]
    bucket = np.stack([pd.util.hash_array(c.to_numpy(object)) % BUCKETS for c in columns], axis=1).astype(np.int64)
    return Sparse(np.repeat(np.arange(len(rows)), 4), bucket.ravel(), np.full(4 * len(rows), 0.5), len(rows))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(view: Sparse, label: np.ndarray, start: np.ndarray | None = None) -> np.ndarray:
    """Logistic weights for the rows of ``view``, near those of ``start``; classes weigh alike."""
    weight = np.where(label > 0, 0.5 / max(label.sum(), 1), 0.5 / max((1 - label).sum(), 1))
    start = np.zeros(BUCKETS + 1) if start is None else start
    theta = start
    seen = np.bincount(view.bucket, minlength=BUCKETS) >= MIN_SEEN
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        slope = weight * (_sigmoid(view.dot(theta)) - label)
        change = np.append(np.bincount(view.bucket, view.value * slope[view.row], BUCKETS), slope.sum())
        change[:-1] = seen * (change[:-1] + PENALTY * (theta - start)[:-1])
        mean, spread = 0.9 * mean + 0.1 * change, 0.99 * spread + 0.01 * change**2
        theta = theta - RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-7)
    return theta

PARTS = 64  # that a task's counts are cut into, each added up in a task of its own


class Model(NamedTuple):
    text: np.ndarray
    page: np.ndarray
    combined: np.ndarray  # weight of the text view, of the page view, and bias

    def score(self, rows: pd.DataFrame) -> np.ndarray:
        views = text_view(rows["text"].tolist()).dot(self.text), page_view(rows).dot(self.page)
        return _sigmoid(views[0] * self.combined[0] + views[1] * self.combined[1] + self.combined[2])


def _calibrated(views: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Weights that turn the views' scores into a probability, by Newton's method."""
    x, theta = np.column_stack([views, np.ones(len(views))]), np.zeros(views.shape[1] + 1)
    for _ in range(25):
        chance = _sigmoid(x @ theta)
        curve = x.T @ (x * (chance * (1 - chance))[:, None]) + 1e-2 * np.eye(len(theta))
        theta = theta + np.linalg.solve(curve, x.T @ (label - chance) - 1e-2 * theta)
    return theta


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Both views of documents as rows of ``FEATURES``: little-endian arrays, so that texts are split once."""
    for batch in batches:
        for c in chunks(batch["text"].tolist()):
            rows = batch.iloc[c]
            text, page = text_view(rows["text"].tolist()).summed(), page_view(rows)
            ends = np.searchsorted(text.row, np.arange(len(rows) + 1)).tolist()
            bucket, value = text.bucket.astype("<u2"), text.value.astype("<f4")
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].to_numpy(),
                "bucket": [bucket[i:j].tobytes() for i, j in zip(ends, ends[1:])],
                "value": [value[i:j].tobytes() for i, j in zip(ends, ends[1:])],
                "page": [b.tobytes() for b in page.bucket.reshape(-1, 4).astype("<u2")],
            })


def _views(rows: pd.DataFrame) -> tuple[Sparse, Sparse]:
    """The text and page view that ``_features`` wrote."""
    size = rows["bucket"].map(len).to_numpy(np.int64) // 2
    bucket, page = (np.frombuffer(b"".join(rows[c]), "<u2").astype(np.int64) for c in ("bucket", "page"))
    value = np.frombuffer(b"".join(rows["value"]), "<f4").astype(float)
    n = len(rows)
    return Sparse(np.repeat(np.arange(n), size), bucket, value, n), Sparse(np.repeat(np.arange(n), 4), page, np.full(4 * n, 0.5), n)


def _bins(score: np.ndarray) -> np.ndarray:
    return np.clip(score / BIN_WIDTH + BINS // 2, 0, BINS - 1).astype(np.int64)


def _score_counts(rows: pd.DataFrame, theta: list[np.ndarray]) -> np.ndarray:
    """How many documents each view scores in each bin."""
    return np.stack([np.bincount(_bins(v.dot(t)), minlength=BINS) for v, t in zip(_views(rows), theta)])


def _chances(counts: np.ndarray, share: float) -> np.ndarray:
    """Per class (bad, good) and bin, the part of its documents to mark so that ``share`` of all are.

    Documents with equal scores can be more than that share; then a part of them is marked.
    """
    score = (np.arange(BINS) + 0.5 - BINS // 2) * BIN_WIDTH

    def lowest(counts: np.ndarray) -> np.ndarray:
        return np.clip((share * counts.sum() - (np.cumsum(counts) - counts)) / np.maximum(counts, 1), 0, 1)

    # a view that can't tell marks nothing
    return np.stack([lowest(counts) * (score < -1), lowest(counts[::-1])[::-1] * (score > 1)])


def _feature_counts(rows: pd.DataFrame, theta: list[np.ndarray], chances: list[np.ndarray]) -> np.ndarray:
    """Per view, class and bucket, how many documents that the other view marks have the feature;
    at the end of the buckets, how many it marks."""
    views = _views(rows)
    draw = mix(rows["doc_id"].to_numpy(np.int64).view(np.uint64)) / 2.0**64
    counts = np.zeros((2, 2, BUCKETS + 1), np.int64)
    for own, other in ((0, 1), (1, 0)):
        at = _bins(views[own].dot(theta[own]))
        for side in (0, 1):
            marked = draw < chances[own][side][at]
            counts[other, side, :-1] = np.bincount(views[other].bucket[marked[views[other].row]], minlength=BUCKETS)
            counts[other, side, -1] = marked.sum()
    return counts


def _learned(counts: np.ndarray) -> np.ndarray:
    """Weights by how much more frequent a feature is among documents marked good than bad."""
    bad, good = counts
    if not bad[-1] or not good[-1]:
        return np.zeros(BUCKETS + 1)
    few = SMOOTHING / min(bad[-1], good[-1])
    return np.log((good / good[-1] + few) / (bad / bad[-1] + few)) * (np.arange(BUCKETS + 1) < BUCKETS)


Totals = Callable[[Callable[[pd.DataFrame], np.ndarray]], np.ndarray]


def _totals(features: DataFrame) -> Totals:
    """Adds up what a function counts in all rows of ``features``, in Spark."""

    def total(count: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray:
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held = sum(count(b) for b in batches if len(b))
            if np.ndim(held):
                parts = np.array_split(held.ravel().astype("<i8"), PARTS)
                yield pd.DataFrame({"part": range(PARTS), "counts": [p.tobytes() for p in parts]})

        def join(rows: pd.DataFrame) -> pd.DataFrame:
            counts = sum(np.frombuffer(c, "<i8") for c in rows["counts"])
            return pd.DataFrame({"part": rows["part"].iloc[:1], "counts": [counts.tobytes()]})

        schema = "part int, counts binary"
        sums = features.mapInPandas(add, schema).groupBy("part").applyInPandas(join, schema).collect()
        counts = count(pd.DataFrame({"doc_id": np.zeros(0, np.int64), "bucket": [], "value": [], "page": []}))
        if sums:
            flat = np.frombuffer(b"".join(r.counts for r in sorted(sums, key=lambda r: r.part)), "<i8")
            counts = flat.reshape(counts.shape).copy()
        return counts

    return total


def _co_train(rows: pd.DataFrame, quality: np.ndarray, total: Totals) -> Model:
    """Fits on labelled ``rows`` and on the unlabelled documents that ``total`` counts in."""
    aside = np.arange(len(rows)) % 4 == 0  # for calibration only
    views = []
    for part in (rows[~aside], rows[aside]):
        views.append((text_view(part["text"].tolist()).summed(), page_view(part)))
    label = quality[~aside]
    theta = [_fit(v, label) for v in views[0]]
    for k in range(1, ROUNDS + 1):
        now = theta
        scores = total(lambda rows: _score_counts(rows, now))
        chances = [_chances(c, k * MARKED) for c in scores]
        counts = total(lambda rows: _feature_counts(rows, now, chances))
        theta = []
        for view, count in zip(views[0], counts):
            start = _learned(count)
            scale = _calibrated(view.dot(start)[:, None], label)[0]  # features that occur together count too often
            theta.append(_fit(view, label, start * max(scale, 0)))
    scores = np.column_stack([v.dot(t) for v, t in zip(views[1], theta)])
    return Model(*theta, _calibrated(scores, quality[aside]))


def fit(rows: pd.DataFrame, quality: np.ndarray) -> Model:
    """Co-trains both views; ``quality`` is 1, 0 or NaN for unlabelled rows."""
    quality = np.asarray(quality, float)
    free = np.isnan(quality)
    features = pd.concat([pd.DataFrame({"doc_id": [], "bucket": [], "value": [], "page": []}), *_features(iter([rows[free]]))])
    return _co_train(rows[~free], quality[~free], lambda count: count(features))


def _columns(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), "lang", "source",
        F.col("n_chars").cast("double").alias("n_chars"),
    )


def fit_documents(docs: DataFrame, labels: DataFrame) -> Model:
    """Fits on a bounded sample of labelled documents and all others, outside the held-out fifth."""
    marks = labels.where("quality is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "quality")
    ids = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).where(~held_out())
    chosen = ids.join(marks, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    rows = _columns(docs).join(F.broadcast(chosen), "doc_id").toPandas().sort_values("doc_id", ignore_index=True)
    features = stored(_columns(docs).where(~held_out()).mapInPandas(_features, FEATURES), "features")
    # the same join at every size: features are much smaller than the texts, labels may be many
    features = stored(features.join(marks.select("doc_id").hint("merge"), "doc_id", "left_anti"), "unlabelled")
    return _co_train(rows, rows["quality"].to_numpy(float), _totals(features))


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) per row with an id.

    Takes ``text``, ``lang``, ``source`` and ``n_chars``, any of them null.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for c in chunks(batch["text"].tolist()):
                rows = batch.iloc[c]
                yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "score": model.score(rows)})

    return _columns(docs).mapInPandas(score, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, by a model fit on labelled ones and all without a label."""
    docs = read_table(spark, folder, "documents")
    model = fit_documents(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
