"""Encoding and decoding with a SentencePiece model, sharing work between words.

White space is marked and texts are split before each mark, as no piece spans it. The
distinct marked words of a batch are sorted, which walks them as a trie depth first: words
that begin alike keep the forward states of their common beginning, and only the rest is
worked out. A state holds the best path's last piece up to that character; a path is read
back from its end.

The models this serves merge pairs in a fixed order, and not every sequence of pieces can
come out of that. A path counts only if each two neighbours can stand side by side; exactly
one path per beginning does, so it is the best one and equals the model's own result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpanel.llm.common import keyed_texts, read_table
from civicpanel.llm.words import chunks

MARK = "\u2581"
CHUNK_CHARS = 2_000_000  # characters whose words are sorted together
CACHED = 300_000  # encoded words and pairs of pieces that a task remembers; beyond it starts afresh
LONG_WORD = 64  # longer words are encoded but not remembered
SHORT = [2, 1]
NEVER = float("inf")
_RUNS = re.compile(f"{MARK}+[^{MARK}]*")


class PieceCoder:
    """Encodes and decodes texts with the vocabulary of a pair-merging SentencePiece model."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.bytes = {int(self.pieces[i][3:-1], 16): i for i in ids if model.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.hidden = {i for i in ids if model.is_control(i) or model.is_unknown(i)}
        special = self.hidden | set(self.byte_of)
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        self.order = {p: -model.get_score(i) for p, i in self.ids.items()}  # merged first: lowest
        sizes: dict[str, set[int]] = {}  # lengths of the pieces with these last three letters
        for p in self.ids:
            sizes.setdefault(p[-3:], {1, 2}).add(len(p))
        self.sizes = {end: sorted(found, reverse=True) for end, found in sizes.items()}
        self.text = [
            b"" if i in self.hidden else bytes([self.byte_of[i]]) if i in self.byte_of else self.pieces[i].encode()
            for i in ids
        ]
        self.grown: dict[str, tuple[list, list] | None] = {}
        self.spelled: dict[str, bytes] = {}
        self.joins: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def edges(self, piece: str) -> tuple[list, list] | None:
        """How the first and the last part of ``piece`` grow while its letters are merged:
        each with the order of the merge that ends it. None if merging doesn't give ``piece``."""
        if piece in self.grown:
            return self.grown[piece]
        parts, order = list(piece), self.order
        first, last = [parts[0]], [parts[-1]]
        ends: tuple[list, list] = ([], [])
        while len(parts) > 1:
            rank, at = min([(order.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))])
            if rank == NEVER:
                self.grown[piece] = None
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            for side, grown, end in ((0, first, ends[0]), (-1, last, ends[1])):
                if parts[side] != grown[-1]:
                    grown.append(parts[side])
                    end.append(rank)
        found = list(zip(first, [*ends[0], NEVER])), list(zip(last, [*ends[1], NEVER]))
        self.grown[piece] = found
        return found

    def can_follow(self, left: str, right: str) -> bool:
        """Whether two pieces stay apart, and whole, when their joined text is merged.

        Replays the merges beside the seam in order; one across it may never come first.
        Of equal merges the leftmost goes first.
        """
        after = self.edges(right)
        if after is None or not left:
            return after is not None
        one, two, i, j = self.edges(left)[1], after[0], 0, 0
        while True:
            (a, a_ends), (b, b_ends) = one[i], two[j]
            across = self.order.get(a + b, NEVER)
            if across < a_ends and across <= b_ends and across < NEVER:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def paths(self, words: list[str]) -> Iterator[tuple[str, list[str]]]:
        """Each of the sorted ``words`` with its pieces."""
        last: list[str] = [""]  # last piece of the best path up to each character
        before, known, joins, sizes = "", self.ids, self.joins, self.sizes
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for size in sizes.get(word[end - 3 : end], SHORT) if end > 2 else SHORT[-end:]:
                    start = end - size
                    if start < 0:
                        continue
                    piece = word[start:end]
                    if piece in known or size == 1:
                        pair = last[start], piece
                        fits = joins.get(pair)
                        if fits is None:
                            fits = joins[pair] = self.can_follow(*pair)
                        if fits:
                            last.append(piece)
                            break
            path, end = [], len(word)
            while end:
                path.append(last[end])
                end -= len(last[end])
            path.reverse()
            yield word, path
            before = word

    def _spelled(self, piece: str) -> bytes:
        """The id of ``piece``, or those of its bytes where the vocabulary lacks it."""
        ids = [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]
        return np.array(ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        for memory in (self.words, self.joins):
            if len(memory) > CACHED:
                memory.clear()
        marked = []
        for text in texts:
            words = (MARK + text.replace(" ", MARK)).split(MARK)[1:] if text else []
            if "" in words:  # marks in a row stay together, with the word after them
                marked.append(_RUNS.findall(MARK + text.replace(" ", MARK)))
            else:
                marked.append([MARK + w for w in words])
        new = set().union(*marked).difference(self.words)
        spelled, words = self.spelled, self.words
        for word, path in self.paths(sorted(new)):
            try:
                words[word] = b"".join([spelled[p] for p in path])
            except KeyError:
                for p in path:
                    spelled[p] = self._spelled(p)
                words[word] = b"".join([spelled[p] for p in path])
        out = [b"".join([words[w] for w in found]) for found in marked]
        for word in new:
            if len(word) > LONG_WORD:
                del words[word]
        return out

    def decode(self, ids: bytes) -> str:
        """The text that ``ids`` stand for."""
        text = self.text
        out = b"".join([text[i] for i in np.frombuffer(ids, "<u4").tolist()])
        return out.decode("utf-8", "replace").replace(MARK, " ")[1:]


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) per row with an id.

    A null or empty text has no ids. ``model`` is a file that every executor can open.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = PieceCoder(model)
        for batch in batches:
            texts = batch["text"].tolist()
            for c in chunks(texts, CHUNK_CHARS):
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[c].to_numpy(), "ids": coder.encode(texts[c])})

    return keyed_texts(docs).mapInPandas(encode, "doc_id long, ids binary")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with its ``text``."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = PieceCoder(model)
        for batch in batches:
            yield batch.assign(text=[coder.decode(ids) for ids in batch["ids"]])

    return encoded.select("doc_id", "ids").mapInPandas(decode, "doc_id long, ids binary, text string")


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Encodes and decodes every document: number and checksum of its ids, checksum of the text back."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(read_table(spark, folder, "documents"), model), model)
    return decoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
