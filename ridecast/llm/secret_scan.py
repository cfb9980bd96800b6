"""Secrets in texts: assigned passwords, access keys, hex tokens, private keys and signed tokens.

Patterns find the first three kinds. Encoded material is reported only if it
proves itself: base64 or hex runs are decoded, and the bytes must parse as a
private key whose nested lengths fit exactly, or as a signed token whose header
names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ridecast.llm.tables import slices
from ridecast.session import ship_package

KINDS = ("assign", "access", "hex", "key", "signed")

_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_PEM = re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----((?:\s*[A-Za-z-]+: [^\r\n\\]*)*)([A-Za-z0-9+/=\s\\]+)-----END [A-Z ]{0,40}PRIVATE KEY-----")
_ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}={0,2}")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{62,}")

# Object identifiers of password-based encryption begin with these bytes (1.2.840.113549.1.5 and .1.12.1).
PASSWORD_BASED = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))

SEQUENCE, INTEGER, OCTETS, OBJECT_ID = 0x30, 0x02, 0x04, 0x06


def der_parts(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) items that fill ``data`` exactly, or None if the lengths don't fit."""
    parts, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width], "big"), at + width
        if at + size > len(data):
            return None
        parts.append((tag, data[at:at + size]))
        at += size
    return parts


def is_private_key(data: bytes) -> bool:
    """True if ``data`` is a private key: a plain RSA, DSA, EC or wrapped (PKCS#8) structure, encrypted or not, or an OpenSSH one."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, derivation, its options
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at + 4 <= len(data) and 1 <= int.from_bytes(data[at:at + 4], "big") <= 16
    if data[:1] != b"\x30":
        return False
    outer = der_parts(data)
    if not outer or len(outer) != 1:
        return False
    parts = der_parts(outer[0][1]) or []
    tags = [tag for tag, _ in parts]
    if tags == [SEQUENCE, OCTETS]:
        inner = der_parts(parts[0][1])
        return bool(inner) and inner[0][0] == OBJECT_ID and inner[0][1].startswith(PASSWORD_BASED)
    if tags[:1] != [INTEGER] or parts[0][1] not in (b"\0", b"\1"):
        return False
    if tags[1:3] == [SEQUENCE, OCTETS]:
        inner = der_parts(parts[1][1])
        return bool(inner) and inner[0][0] == OBJECT_ID
    return tags in ([INTEGER] * 9, [INTEGER] * 6) or parts[0][1] == b"\1" and tags[1:2] == [OCTETS] and len(parts[1][1]) >= 16


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not; empty if it is neither."""
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def is_armoured_key(found: re.Match) -> bool:
    """True if the body between the BEGIN and END lines is a private key, or whole cipher blocks under a header that says so."""
    data = from_base64(re.sub(r"\\[nr]|\s", "", found[2]))
    return is_private_key(data) or "ENCRYPTED" in found[1] and "DEK-Info" in found[1] and len(data) >= 32 and len(data) % 8 == 0


def is_encoded_key(data: bytes) -> bool:
    """True if decoded ``data`` is a private key or a text that holds one."""
    if b"PRIVATE KEY-----" in data:
        return any(map(is_armoured_key, _PEM.finditer(data.decode("latin-1"))))
    return is_private_key(data)


def is_signed_token(text: str) -> bool:
    """True if the first part is a JSON header with an algorithm and the second a JSON object."""
    try:
        header, claims = (json.loads(from_base64(part)) for part in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of assigned secrets, access keys and hex tokens, each kind without overlaps."""
    found = []
    low = text.encode("utf-8", "replace").lower()
    if any(name in low for name in _NAMES):
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]


def confirmed_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of encoded private keys and signed tokens that parse."""
    found = []
    if "PRIVATE KEY-----" in text:
        found += [(m.start(), m.end(), "key") for m in _PEM.finditer(text) if is_armoured_key(m)]
    armoured = list(found)
    for m in _ENCODED.finditer(text):
        inside = any(a <= m.start() < b for a, b, _ in armoured)
        if not inside and is_encoded_key(from_base64(m[0])):
            found.append((m.start(), m.end(), "key"))
    for m in _HEX_KEY.finditer(text):
        if is_private_key(bytes.fromhex(m[0][:len(m[0]) // 2 * 2])):
            found.append((m.start(), m.end(), "key"))
    if "eyJ" in text:
        found += [(m.start(), m.end(), "signed") for m in _SIGNED.finditer(text) if is_signed_token(m[0])]
    return found


SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))
SPAN_SCHEMA = "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint,base:boolean>>"


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every whole text: ``doc_id, spans`` with one row per row of ``docs``.

    A span is ``kind, start, end, base``: code points, the end exclusive, sorted by
    start and then kind as in ``KINDS``. ``base`` marks what the patterns found;
    the others are confirmed by their structure. Null and empty texts have none.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            spans = []
            for text in batch.column("text").to_pylist():
                text = text or ""
                found = [(*span, True) for span in pattern_spans(text)] + [(*span, False) for span in confirmed_spans(text)]
                found.sort(key=lambda s: (s[0], KINDS.index(s[2])))
                spans.append([{"kind": kind, "start": start, "end": end, "base": base} for start, end, kind, base in found])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, SPAN_TYPE)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, SPAN_SCHEMA)
