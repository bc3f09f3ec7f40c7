"""Token ids on disk as one concatenated array per block, with Elias-Fano document ends.

A block holds the ids of consecutive documents back to back. Where each document ends is a
rising sequence, stored in about ``2 + log2(ids / documents)`` bits per document instead of
64: low bits packed, high bits in unary. ``EliasFano.select`` answers a single end from
sampled positions without decoding the rest.

Blocks are rows of a Parquet table, so any storage Spark writes to will do and a retried
task replaces its own output.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpanel.llm.common import keyed_texts, new_folder, read_table, stored
from civicpanel.llm.words import chunks

BLOCK_IDS = 1 << 20  # a block closes once it holds this many ids
SAMPLE = 64  # every how many documents a position in the high bits is kept
CACHED_WORDS = 600_000  # words whose ids a task remembers; beyond it starts afresh
END_ID = 1
BLOCK_SCHEMA = (
    "part int, block int, start long, n_ids long, doc_ids binary, id_bytes int, ids binary, "
    "n int, low_bits int, low binary, high binary, sample binary"
)


class EliasFano:
    """A non-decreasing sequence of integers in near-minimal space."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes, sample: bytes):
        self.n, self.low_bits, self.low, self.high, self.sample = n, low_bits, low, high, sample

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        place = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(place[-1]) + 1 if n else 0, np.uint8)
        high[place] = 1
        return cls(n, low_bits, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), place[::SAMPLE].astype("<u4").tobytes())

    def _low(self, first: int, last: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(last - first, np.int64)
        begin, end = first * self.low_bits, last * self.low_bits
        packed = np.frombuffer(self.low, np.uint8)[begin // 8 : -(-end // 8)]
        bits = np.unpackbits(packed, bitorder="little")[begin % 8 :][: end - begin]
        return bits.reshape(-1, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))

    def select(self, i: int) -> int:
        """The ``i``-th value: reads the high bits from the nearest sampled position only."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at = int(np.frombuffer(self.sample, "<u4")[i // SAMPLE])
        left, byte, skip = i % SAMPLE, at // 8, at % 8
        word = self.high[byte] >> skip << skip
        while (ones := word.bit_count()) <= left:
            left, byte = left - ones, byte + 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        place = byte * 8 + (word & -word).bit_length() - 1
        return (place - i << self.low_bits) | int(self._low(i, i + 1)[0])

    def values(self) -> np.ndarray:
        """All values at once."""
        place = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return (place - np.arange(self.n) << self.low_bits) | self._low(0, self.n)


class WordEncoder:
    """Ids of whole texts, from a tokenizer that lower-cases and drops white space.

    Such a tokenizer treats words apart, so each distinct word is encoded once and texts are
    put together from the stored ids. New words of ASCII and Latin letters are encoded many at
    a time by their merge ranks, with a mark where the vocabulary wants the end of a word; all
    others go through the library's full encoder.
    """

    _letters = "a-zß-öø-ɏ"
    _plain = re.compile(rf"[{_letters}!-~\n]*")
    # a run of letters, a digit, or a run of signs; the vocabulary keeps short forms such as 's whole
    _run = re.compile(rf"\n*('s|'t|'re|'ve|'m|'ll|'d|[{_letters}]+|[0-9]|[!-/:-@\[-`{{-~]+)\n*")
    _end, _gap = "\x01", "\x02"  # neither occurs in a plain word
    _longest = 1000  # letters; the library takes longer words

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        # byte-level models spell bytes as printable characters: the others from U+0100 on
        spelled = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
        ranks = {}
        for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
            inner = token.removesuffix("</w>")
            ranks[bytes(spelled[c] for c in inner) + self._end.encode() * (inner != token)] = rank
        self.merges = tiktoken.Encoding(
            "words", pat_str=rf"[^{self._end}{self._gap}]+{self._end}|{self._gap}", mergeable_ranks=ranks, special_tokens={}
        )
        self.gap_id = ranks[self._gap.encode()]
        self.words: dict[str, bytes] = {}

    def _learn(self, new: set[str]) -> None:
        plain = []
        for word in new:
            if len(word) <= self._longest and self._plain.fullmatch(word.lower()):
                plain.append(word)
            else:
                self.words[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        marked = self._run.sub(rf"\1{self._end}", self._gap.join([*plain, ""]).lower())
        ids = self.merges.encode_to_numpy(marked)
        stop = np.flatnonzero(ids == self.gap_id)
        start = np.append(0, stop + 1)
        packed = ids.astype("<u4").tobytes()
        for word, i, j in zip(plain, (start * 4).tolist(), (stop * 4).tolist()):
            self.words[word] = packed[i:j]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        split = [text.split(" ") for text in texts]
        self._learn(set().union(*split).difference(self.words))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


def _block(part: int, number: int, start: int, doc_ids: list[int], parts: list[bytes], id_bytes: int) -> dict:
    ids = np.frombuffer(b"".join(parts), "<u4")
    ends = EliasFano.of(np.cumsum([len(p) // 4 for p in parts]))
    return {
        "part": part, "block": number, "start": start, "n_ids": len(ids),
        "doc_ids": np.array(doc_ids, "<i8").tobytes(), "id_bytes": id_bytes,
        "ids": ids.astype(f"<u{id_bytes}").tobytes(), "n": ends.n, "low_bits": ends.low_bits,
        "low": ends.low, "high": ends.high, "sample": ends.sample,
    }


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encodes every text, appends ``end_id``, and writes the blocks in ascending ``doc_id`` order.

    An empty or null text becomes ``end_id`` alone. Rows that share a ``doc_id`` stay apart,
    next to each other. ``tokenizer`` is a file that every executor can open.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = WordEncoder(tokenizer), TaskContext.get().partitionId()
        id_bytes = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        end = end_id.to_bytes(4, "little")
        doc_ids, parts, held, start, number = [], [], 0, 0, 0
        for batch in batches:
            texts = batch["text"].tolist()
            encoded = (ids for c in chunks(texts) for ids in encoder.encode(texts[c]))
            for doc_id, ids in zip(batch["doc_id"], encoded):
                doc_ids.append(doc_id)
                parts.append(ids + end)
                held += len(parts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield pd.DataFrame([_block(part, number, start, doc_ids, parts, id_bytes)])
                    doc_ids, parts, held, start, number = [], [], 0, start + held, number + 1
        if parts:
            yield pd.DataFrame([_block(part, number, start, doc_ids, parts, id_bytes)])

    texts = keyed_texts(docs)
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(encode, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids`` (little-endian unsigned 32-bit)."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # one row per written partition, so a single running sum over them is small
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = stored(
        blocks.groupBy("part").agg(F.sum("n_ids").alias("total")).select(
            "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")
        ),
        "bases",
    )

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                ends = EliasFano(b.n, b.low_bits, b.low, b.high, b.sample).values()
                begins = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(b.ids, f"<u{b.id_bytes}").astype("<u4")
                yield pd.DataFrame({
                    "doc_id": np.frombuffer(b.doc_ids, "<i8"), "start": b.base + b.start + begins,
                    "n_tokens": ends - begins, "ids": [ids[i:j].tobytes() for i, j in zip(begins, ends)],
                })

    return blocks.join(base, "part").mapInPandas(decode, "doc_id long, start long, n_tokens long, ids binary")


def read_chosen(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id`` and ``ids`` of the stored documents in ``doc_ids``, wherever an id occurs.

    Only the two ends around a chosen document are looked up; the others aren't decoded.
    """
    chosen = np.unique(np.array(doc_ids, np.int64))

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                ends = EliasFano(b.n, b.low_bits, b.low, b.high, b.sample)
                held = np.frombuffer(b.doc_ids, "<i8")
                at = np.flatnonzero(np.isin(held, chosen)).tolist()
                spans = [(ends.select(i - 1) if i else 0, ends.select(i)) for i in at]
                size = b.id_bytes
                ids = [np.frombuffer(b.ids[i * size : j * size], f"<u{size}").astype("<u4").tobytes() for i, j in spans]
                yield pd.DataFrame({"doc_id": held[at], "ids": ids})

    return spark.read.schema(BLOCK_SCHEMA).parquet(path).mapInPandas(pick, "doc_id long, ids binary")


def encoded_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all documents as token ids and describes each from the files."""
    path = new_folder(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"),
                 tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
