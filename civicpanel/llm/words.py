"""Splitting batches of texts into words and hashing them with NumPy, without a loop per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

CHUNK_CHARS = 1_000_000  # characters handled at once; a longer text is a chunk of its own
SPACE = " \t\n\r\f\v\x1c\x1d\x1e\x1f\x85\xa0                　"
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))


class Words(NamedTuple):
    """Words of several texts in order: hash, index of their text, start and end character."""

    hash: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    codes: np.ndarray
    offset: np.ndarray  # where each text starts among all characters


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit of 64-bit integers over the whole result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def letter_table() -> np.ndarray:
    """Which code points below 65,536 are letters or digits."""
    return np.fromiter((chr(c).isalnum() for c in range(1 << 16)), bool, 1 << 16)


def space_table() -> np.ndarray:
    """Which code points below 65,536 are not white space."""
    table = np.ones(1 << 16, bool)
    table[[ord(c) for c in SPACE]] = False
    return table


def lowered(text: str) -> str:
    """Lower case with every character still at its place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join([c.lower()[0] for c in text])


def split_words(texts: list[str], inside: np.ndarray, prefix: int | None = None) -> Words:
    """Words are runs of characters that ``inside`` marks (and all rarer characters).

    With ``prefix`` the hash covers only that many leading characters of a word.
    """
    length = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    offset = np.concatenate([[0], np.cumsum(length)])
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    within = np.zeros(len(codes) + 1, bool)
    within[:-1] = inside[np.minimum(codes, 0xFFFF)] | (codes > 0xFFFF)
    within[offset[1:] - 1] = False  # the separator after each text
    edge = np.flatnonzero(within[1:] != within[:-1]) + 1
    if len(within) and within[0]:
        edge = np.concatenate([[0], edge])
    start, end = edge[::2], edge[1::2]
    upto = end if prefix is None else np.minimum(end, start + prefix)
    power = np.full(len(codes) + 1, _STEP)
    power[0] = 1
    np.cumprod(power, out=power)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * power[:-1], out=total[1:])
    back = np.full(len(codes) + 1, _INVERSE)
    back[0] = 1
    np.cumprod(back, out=back)
    hashes = mix((total[upto] - total[start]) * back[start])
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, offset)))
    return Words(hashes, text, start, end, codes, offset)


def chunks(texts: list[str], limit: int = CHUNK_CHARS) -> Iterator[slice]:
    """Slices of ``texts`` holding about ``limit`` characters, and at least one text, each."""
    first = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > limit:
            yield slice(first, i)
            first, held = i, 0
        held += len(text) + 1
    if first < len(texts):
        yield slice(first, len(texts))


def shingles(texts: list[str], inside: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The multiset of ``size``-word runs per text: text index, hash, and how often it occurs.

    A text of fewer words has one run of all its words; a text without words has none.
    """
    words = split_words(texts, inside)
    n = len(words.hash)
    run, whole = np.zeros(n, np.uint64), np.zeros(n, bool)
    for k in range(size):
        same = words.text[k:] == words.text[: n - k] if k < n else np.zeros(0, bool)
        run[: len(same)] += np.where(same, words.hash[k:], np.uint64(0)) * np.uint64(2 * k + 3) ** np.uint64(5)
        if k == size - 1:
            whole[: len(same)] = same
    counts = np.bincount(words.text, minlength=len(texts))
    first = np.searchsorted(words.text, np.flatnonzero((counts > 0) & (counts < size)))
    whole[first] = True
    text, run = words.text[whole], mix(run[whole])
    order = np.argsort(mix(run + text.astype(np.uint64) * _STEP))
    text, run = text[order], run[order]
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return text[at], run[at], np.diff(np.append(at, len(run)))
