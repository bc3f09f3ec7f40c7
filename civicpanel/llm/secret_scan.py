"""Finding secrets in text, with structural confirmation of encoded keys.

Assignments, access key ids and long hex strings are reported by their form. Longer
base64 or hex strings are decoded first and reported as keys only if what they hold parses:
nested lengths that add up, or the header of a signed token. Base64 may be broken into lines,
also by line breaks that are escaped, as within JSON.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from civicpanel.llm.common import keyed_texts, read_table

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
ANY_CASE_HEX = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{24,}")
# a first line of base64 whose bytes begin like a sequence, a public key or an OpenSSH key
ENCODED = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))(?=M[A-P]|AAAA|b3Bl)[A-Za-z0-9+/]{24,}")
NEXT_LINE = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)([A-Za-z0-9+/]+)")
PADDING = re.compile("={0,2}")
REDACTED = "[secret removed]"
KINDS = ["assign", "access", "hex", "signed_token", "encoded_key"]
PUBLIC_KEY_PREFIXES = (b"\x00\x00\x00\x07ssh-", b"\x00\x00\x00\x13ecdsa-", b"openssh-key-v1\x00")


def _is_nested(data: bytes, depth: int = 0) -> bool:
    """Whether ``data`` is one sequence whose nested lengths add up exactly, holding an integer."""

    def items(start: int, end: int, depth: int) -> tuple[int, bool] | None:
        count, integer = 0, False
        while start < end:
            if start + 2 > end:
                return None
            tag, length, start = data[start], data[start + 1], start + 2
            if length & 0x80:
                size = length & 0x7F
                if not 1 <= size <= 4 or start + size > end:
                    return None
                length, start = int.from_bytes(data[start : start + size], "big"), start + size
            if start + length > end:
                return None
            integer |= tag == 0x02 and length > 0
            if tag & 0x20 and depth < 16:
                if (inner := items(start, start + length, depth + 1)) is None:
                    return None
                integer |= inner[1]
            count, start = count + 1, start + length
        return count, integer

    found = items(0, len(data), depth) if data[:1] == b"\x30" else None
    return found is not None and found == (1, True)


def _is_key(data: bytes) -> bool:
    return data.startswith(PUBLIC_KEY_PREFIXES) or _is_nested(data)


def _decode(text: str) -> bytes:
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4))
    except (binascii.Error, ValueError):
        return b""


def _sequence_size(data: bytes) -> int:
    """Bytes that the sequence starting with ``data`` takes by its own header."""
    size = data[1] & 0x7F if data[1] & 0x80 else 0
    return 2 + size + (int.from_bytes(data[2 : 2 + size], "big") if size else data[1])


def _are_fields(data: bytes) -> bool:
    """Whether ``data`` is a row of fields, each after its length."""
    at = 0
    while at + 4 <= len(data):
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    return at == len(data)


def _key_end(text: str, first: re.Match) -> int | None:
    """Where the key ends that begins with the line ``first``; None if there is none.

    A sequence says how long it is, and has to end with a line. Other keys go on for lines of
    one width and a shorter last one, unless the first line is complete.
    """
    lines, end = [first[0]], first.end()
    head = _decode(first[0][:8])
    if head[0] == 0x30:
        left = -(-_sequence_size(head) * 4 // 3) - len(first[0])
        if left > len(text) - end:  # random text that claims to be longer than there is
            return None
        while left > 0 and (line := NEXT_LINE.match(text, end)):
            lines.append(line[1])
            left, end = left - len(line[1]), line.end()
        if left or not _is_nested(_decode("".join(lines))):
            return None
    else:
        data = _decode(first[0][: len(first[0]) // 4 * 4])
        if not data.startswith(PUBLIC_KEY_PREFIXES):
            return None
        width = 0 if _are_fields(_decode(first[0])) else len(first[0])
        while width == len(lines[-1]) and (line := NEXT_LINE.match(text, end)) and len(line[1]) <= width:
            lines.append(line[1])
            end = line.end()
    return PADDING.match(text, end).end()


def _is_token_header(part: str) -> bool:
    try:
        header = json.loads(_decode(part.translate({45: 43, 95: 47})))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Spans ``(start, end, kind)`` in code points, by start, then in the order of ``KINDS``."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    for m in HEX.finditer(text):
        found.append((m.start(), m.end(), "hex"))
        if (m.end() - m.start()) % 2 == 0 and _is_key(bytes.fromhex(m[0])):
            found.append((m.start(), m.end(), "encoded_key"))
    if "eyJ" in text:
        found += [(m.start(), m.end(), "signed_token") for m in TOKEN.finditer(text) if _is_token_header(m[1])]
    for m in ANY_CASE_HEX.finditer(text):
        if not m[0].islower() and not m[0].isdigit() and (m.end() - m.start()) % 2 == 0 and _is_key(bytes.fromhex(m[0])):
            found.append((m.start(), m.end(), "encoded_key"))
    for m in ENCODED.finditer(text):
        if end := _key_end(text, m):
            found.append((m.start(), end, "encoded_key"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id`` and ``found``, an array of (``start``, ``end``, ``kind``).

    Null and empty texts have an empty array; repeated rows are scanned each.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                [{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(text)] for text in batch["text"]
            ]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "found": found})

    return keyed_texts(docs).mapInPandas(scan, "doc_id long, found array<struct<start:int,end:int,kind:string>>")


def redacted(text: str, mark: str = REDACTED) -> str:
    """``text`` with every secret, overlapping ones together, replaced by ``mark``."""
    out, done = [], 0
    for start, end, _ in find_secrets(text):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with secrets in ``text`` replaced; null texts stay null, other columns as they are."""

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, texts = batch.schema.get_field_index("text"), batch.column("text")
            clean = [None if t is None else redacted(t) for t in texts.to_pylist()]
            yield batch.set_column(place, "text", pa.array(clean, texts.type))

    return docs.mapInArrow(redact, docs.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of secrets per document, the plain kinds also as a digest."""

    def joined(where: str) -> str:
        return f"array_join(transform(filter(found, x -> {where}), x -> concat_ws(':', x.kind, x.start, x.end)), ',')"

    def count(kind: str) -> str:
        return f"cast(size(filter(found, x -> x.kind = '{kind}')) as long) as n_{kind}"

    return scan_secrets(read_table(spark, folder, "documents")).selectExpr(
        "doc_id", count("assign"), count("access"), count("hex"),
        f"sha2({joined('x.kind in (\"assign\", \"access\", \"hex\")')}, 256) as base_sha256",
        f"{joined('true')} as spans",
    )
