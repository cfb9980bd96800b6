"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Patterns find the usual written forms. A conditional random field over word
shapes, trained on a small labelled table, finds others, such as a phone number
without a country code or a masked e-mail address. What it labels is reported
only if its digits or parts are possible for that kind.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridecast.llm import crf
from ridecast.llm.personal_data_examples import LABELLED_LINES
from ridecast.llm.secret_scan import SPAN_SCHEMA, SPAN_TYPE
from ridecast.llm.tables import slices
from ridecast.session import ship_package

KINDS = ("email", "ip", "card", "phone")
LABELS = ["other"] + [f"{part}-{kind}" for kind in KINDS for part in ("first", "more")]
FEATURES = 1 << 13

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]|[(\[]at[)\]]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGE = ".,;:!?\"'<>"


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the usual forms, each kind from left to right without overlaps."""
    found, end = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                found.append((start, m.end(), "email"))
                end = m.end()
    found += [(m.start(), m.end(), "ip") for m in _IP.finditer(text) if _is_ip(m[0])]
    found += [(m.start(), m.end(), "card") for m in _CARD.finditer(text) if m.end() - m.start() >= 14 and _is_card(m[0])]
    return found + [(m.start(), m.end(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]


@lru_cache(100_000)
def _shape_features(shape: str) -> tuple[list[int], list[int]]:
    """Rows of a word's own features, and of those that it gives to its neighbours."""
    short = re.sub(r"(.)\1+", r"\1", shape)
    digits = shape.count("0")
    own = [f"shape {shape}", f"short {short}", f"start {short[:2]}", f"end {short[-2:]}", f"digits {digits if digits < 5 else digits // 3 + 10}"]
    number = lambda value: zlib.crc32(value.encode("utf-8", "replace")) % FEATURES
    return [number(f"{k} {value}") for k, value in enumerate(own)], [number(f"before {short}"), number(f"after {short}"), number(f"before that {short}")]


def word_shape(word: str) -> str:
    """Letters become ``a`` or ``A``, digits ``0``; other characters stay. Words of over 24 characters have their runs shortened."""
    shape = re.sub("[0-9]", "0", re.sub(r"[^\W\d_]", lambda m: "A" if m[0].isupper() else "a", word))
    return shape if len(shape) <= 24 else re.sub(r"(.)\1+", r"\1", shape)


def chain_features(lines: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, word cuts and line bounds for lines given as lists of words."""
    features, cuts, bounds = [], [0], [0]
    for words in lines:
        shapes = [_shape_features(word_shape(word)) for word in words]
        for k, (own, _) in enumerate(shapes):
            features += own
            if k:
                features.append(shapes[k - 1][1][0])
            if k > 1:
                features.append(shapes[k - 2][1][2])
            if k + 1 < len(shapes):
                features.append(shapes[k + 1][1][1])
            cuts.append(len(features))
        bounds.append(bounds[-1] + len(words))
    return np.array(features, np.int64), np.array(cuts), np.array(bounds)


def fit_shapes(lines: list[str] = LABELLED_LINES) -> crf.Chain:
    """Train on lines whose personal data is marked as ``{kind|text}``."""
    words, labels = [], []
    for line in lines:
        plain, spans = "", []
        for part in re.split(r"(\{[a-z]+\|[^}]*\})", line):
            kind, _, text = part[1:-1].partition("|") if part.startswith("{") else ("", "", part)
            if kind:
                spans.append((len(plain), len(plain) + len(text), kind))
            plain += text
        words.append([m[0] for m in _WORD.finditer(plain)])
        for m in _WORD.finditer(plain):
            inside = next(((a, kind) for a, b, kind in spans if a < m.end() and m.start() < b), None)
            labels.append(LABELS.index(f"{'first' if m.start() <= inside[0] else 'more'}-{inside[1]}") if inside else 0)
    return crf.fit(*chain_features(words), np.array(labels), FEATURES, len(LABELS), rounds=80)


def is_possible(kind: str, text: str) -> bool:
    """True if a labelled span can be data of its kind."""
    if kind == "email":
        plain = re.sub(r"\s*[(\[](?:dot|\.)[)\]]\s*", ".", re.sub(r"\s*(?:[(\[](?:at|@)[)\]]|@)\s*", "@", text))
        return bool(re.fullmatch(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", plain))
    if kind == "ip":
        plain = re.sub(r"[(\[](?:dot|\.)[)\]]", ".", text)
        return bool(re.fullmatch(r"[0-9]+(\.[0-9]+){3}", plain)) and _is_ip(plain)
    if not re.fullmatch(r"[+0-9() ./-]+", text):
        return False
    return _is_card(text) if kind == "card" else 10 <= len(_digits(text)) <= 15


def labelled_spans(texts: list[str], chain: crf.Chain) -> list[list[tuple[int, int, str]]]:
    """(start, end, kind) that the model finds in each text.

    Every kind has a digit or an at sign, so only lines that hold one are decoded.
    """
    lines, places = [], []
    for number, text in enumerate(texts):
        at = 0
        while (hint := _HINT.search(text, at)) is not None:
            start = text.rfind("\n", 0, hint.start()) + 1
            at = text.find("\n", hint.start())
            at = len(text) if at < 0 else at
            found = list(_WORD.finditer(text, start, at))
            lines.append([m[0] for m in found])
            places.append((number, found))
    out: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    if not lines:
        return out
    features, cuts, bounds = chain_features(lines)
    labels = chain.best_labels(chain.emissions(features, cuts), bounds)
    for (number, words), first in zip(places, bounds, strict=False):
        line, k = labels[first:first + len(words)], 0
        while (rest := np.flatnonzero(line[k:])).size:
            k += int(rest[0])
            end, more = k + 1, (line[k] + 1) // 2 * 2
            while end < len(line) and line[end] == more:
                end += 1
            kind = KINDS[(line[k] - 1) // 2]
            start, stop = words[k].start(), words[end - 1].end()
            span = texts[number][start:stop]
            start, stop = stop - len(span.lstrip(_EDGE)), start + len(span.rstrip(_EDGE))
            if start < stop and is_possible(kind, texts[number][start:stop]):
                out[number].append((start, stop, kind))
            k = end
    return out


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every whole text: ``doc_id, spans`` with one row per row of ``docs``.

    A span is ``kind, start, end, base``: code points, the end exclusive, sorted by
    start and then kind as in ``KINDS``. ``base`` marks what the patterns found. The
    model's spans are added where they touch no such span. Null and empty texts
    have none.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(fit_shapes())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            spans = []
            for text, more in zip(texts, labelled_spans(texts, model.value), strict=True):
                base = pattern_spans(text)
                found = [(*span, True) for span in base]
                found += [(*span, False) for span in more if not any(a < span[1] and span[0] < b for a, b, _ in base)]
                found.sort(key=lambda s: (s[0], KINDS.index(s[2])))
                spans.append([{"kind": kind, "start": start, "end": end, "base": own} for start, end, kind, own in found])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, SPAN_TYPE)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, SPAN_SCHEMA)
