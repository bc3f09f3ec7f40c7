"""Drawing documents that resemble a target distribution, by hashed word features.

Runs of one or two words fall into buckets by the CRC-32 of their text. A document weighs as
much as its buckets are commoner in the target than in the corpus; a Gumbel draw on top of
the weight makes the choice a sample without replacement instead of a cut.

Few words make up most of a text. A head vocabulary of these words, with their finished CRC
states, and of frequent pairs, with their buckets, goes to every task; it is learnt from a
bounded sample and changes nothing but speed. All other features take their CRC directly,
pairs from the state of their first word.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.llm.common import keyed_texts, read_table, stored
from civicpanel.llm.words import chunks
from civicpanel.sources.paging import ordered_positions

BUCKETS = 10_000
HEAD_TEXTS = 2_000  # texts, the target's first, that the head vocabulary is learnt from
HEAD_CHARS = 10_000  # read of each of them
HEAD_SIZE = 50_000  # words, and as many pairs, that it holds at most
SEED = 2024
PERCENT, MIN_WORDS = 10, 20

# ASCII in lower case, with everything but letters and digits as a blank; other bytes stay
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def words_of(text: str) -> list[bytes]:
    """Words in UTF-8: runs of digits, letters and non-ASCII characters, A-Z as a-z."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split()


class States(dict):
    """CRC state of each frequent word; any other word's is computed on demand, not kept."""

    def __missing__(self, word: bytes) -> int:
        return zlib.crc32(word)


class Head(NamedTuple):
    states: States
    pairs: dict[tuple[bytes, bytes], int]

    @classmethod
    def of(cls, texts: list[str], longest: int, buckets: int, size: int = HEAD_SIZE) -> Head:
        words, pairs = Counter(), Counter()
        for text in texts:
            found = words_of(text)
            words.update(found)
            if longest > 1:
                pairs.update(zip(found, found[1:]))
        states = States((w, zlib.crc32(w)) for w, _ in words.most_common(size))
        return cls(states, {p: zlib.crc32(b" " + p[1], states[p[0]]) % buckets for p, _ in pairs.most_common(size)})

    def features(self, words: list[bytes], longest: int, buckets: int) -> np.ndarray:
        """The bucket of every feature of a text."""
        states = np.fromiter(map(self.states.__getitem__, words), np.uint32, len(words))
        single = (states % np.uint32(buckets)).astype(np.int32)
        if longest == 1:
            return single
        known, pairs = self.pairs.get, zip(words, words[1:], states.tolist())
        paired = [b if (b := known((v, w))) is not None else zlib.crc32(b" " + w, s) % buckets for v, w, s in pairs]
        return np.concatenate([single, np.array(paired, np.int32)])


def hashed_features(texts: DataFrame, head: Head, longest: int, buckets: int) -> DataFrame:
    """Per row: its number of words and features, and which buckets these fall into how often."""
    head = texts.sparkSession.sparkContext.broadcast(head)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for c in chunks(batch["text"].tolist()):
                rows = []
                for doc_id, text in zip(batch["doc_id"].iloc[c], batch["text"].iloc[c]):
                    words = words_of(text)
                    found = head.value.features(words, longest, buckets)
                    bucket, times = np.unique(found, return_counts=True)
                    rows.append((doc_id, len(words), len(found), bucket.astype("<i4").tobytes(), times.astype("<i8").tobytes()))
                yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_features", "bucket", "times"])

    return texts.mapInPandas(count, "doc_id long, n_words long, n_features long, bucket binary, times binary")


def bucket_totals(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of the whole table fall into each bucket."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for bucket, times in zip(batch["bucket"], batch["times"]):
                total[np.frombuffer(bucket, "<i4")] += np.frombuffer(times, "<i8")
        found = np.flatnonzero(total)
        yield pd.DataFrame({"place": found, "n": total[found]})

    summed = features.select("bucket", "times").mapInPandas(add, "place int, n long").groupBy("place").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in summed.collect():  # one row per bucket at most
        total[row.place] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed share in the target and the corpus."""
    n = float(len(corpus))
    wanted, held = (target + 1.0) * (corpus.sum() + n), (corpus + 1.0) * (target.sum() + n)
    return np.floor(1000 * np.log(wanted / held)).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS,
             percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Weighs each row of ``docs`` by its likeness to the texts of ``target`` and draws ``percent``.

    Features are all runs of one to ``longest`` (1 or 2) words. Of the rows with ``min_words`` words
    the highest scores are drawn, ties to the smaller ``doc_id``. Returns ``doc_id``, ``n_features``,
    ``weight``, ``score`` and ``rank`` (1, 2, ...; null when not drawn) per row with an id. Null and
    empty texts have no features and weigh 0; an empty ``target`` or ``docs`` is no error.
    """
    texts, wanted = keyed_texts(docs), keyed_texts(target.select(F.lit(0).alias("doc_id"), "text"))
    opening = F.substring("text", 1, HEAD_CHARS).alias("text")
    sample = wanted.select(opening).limit(HEAD_TEXTS // 2).union(texts.select(opening).limit(HEAD_TEXTS // 2))
    head = Head.of([r.text for r in sample.collect()], longest, buckets)
    features = stored(hashed_features(texts, head, longest, buckets), "features")
    gains = bucket_gains(
        bucket_totals(features, buckets), bucket_totals(hashed_features(wanted, head, longest, buckets), buckets)
    )

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = zip(batch.pop("bucket"), batch.pop("times"))
            yield batch.assign(weight=[int(gains[np.frombuffer(b, "<i4")] @ np.frombuffer(t, "<i8")) for b, t in pairs])

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("long") + 0.5) / F.lit(4294967296.0))))
    scored = stored(
        features.mapInPandas(weigh, "doc_id long, n_words long, n_features long, weight long").withColumn(
            "score", F.col("weight") + noise
        ),
        "scored",
    )
    eligible = F.col("n_words") >= min_words
    most = scored.where(eligible).count() * percent // 100
    order = scored.where(eligible).select(F.lit(0).alias("all"), (-F.col("score")).alias("falling"), "doc_id", "n_words", "n_features", "weight", "score")
    place = F.col("position")
    ranked = ordered_positions(order, ["all"], ["falling", "doc_id"]).withColumn("rank", F.when(place <= most, place))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    rest = scored.where(~eligible).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(columns).union(rest.select(columns))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of every document against the benchmark texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
