"""Test items that leaked into documents, found by MinHash containment search.

A short item inside a long document has a tiny Jaccard similarity with it, so
signatures of whole documents say nothing. Items are therefore partitioned by
size, and each partition searches windows of the documents that are about as
large as its items. Each document is cut into blocks of a few shingles; the
minima of a window are the minima of its blocks, so all window sizes share one
hashing pass. Windows that share a minimum with an item give candidates, which
are verified by counting the item's shingles in the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.tables import slices
from ridecast.llm.words import mix, shingle_codes, word_codes
from ridecast.session import ship_package

SHINGLE = 5
HASHES = 48
BLOCK = 8
ITEMS_AT_ONCE = 20_000

_SALTS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_NONE = np.uint32(0xFFFFFFFF)
SCHEMA = "doc_id bigint, item_id bigint, containment double"


def _hashed(codes: np.ndarray, k: int) -> np.ndarray:
    return ((codes * _SALTS[k]) >> np.uint64(32)).astype(np.uint32)


class ItemIndex:
    """Signatures of a block of test items, partitioned by size."""

    def __init__(self, item_ids: list[int], texts: list[str | None]):
        codes, bounds = shingle_codes(*word_codes(pa.array(texts, pa.string())), SHINGLE)
        self.ids = item_ids
        self.sets = [np.unique(codes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self.parts = []
        sizes = np.array([len(s) for s in self.sets])
        low = 1
        while len(sizes) and low <= sizes.max():
            members = np.flatnonzero((sizes >= low) & (sizes < 2 * low))
            if len(members):
                tables = []
                for k in range(HASHES):
                    least = np.array([_hashed(self.sets[i], k).min() for i in members])
                    seen = np.zeros(1 << 16, bool)
                    seen[least & 0xFFFF] = True
                    order = np.argsort(least, kind="stable")
                    tables.append((seen, least[order], members[order]))
                self.parts.append((-(-2 * low // BLOCK) + 1, tables))
            low *= 2

    def candidates(self, codes: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """(document, item) places whose windows share a minimum; ``bounds`` cuts ``codes`` into documents."""
        pad = max((width for width, _ in self.parts), default=0)
        sizes = np.diff(bounds)
        blocks = -(-sizes // BLOCK)
        total = int(blocks.sum())
        if not total or not self.parts:
            return set()
        document = np.repeat(np.arange(len(sizes)), blocks)
        inside = np.arange(total) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = bounds[document] + inside * BLOCK
        places = np.arange(total) + (document + 1) * pad  # free blocks keep the windows of two documents apart
        owner = np.repeat(np.arange(len(sizes)), blocks + pad)
        owner = np.concatenate([owner, np.full(pad, len(sizes) - 1)])
        found = set()
        for k in range(HASHES):
            level = np.full(total + (len(sizes) + 1) * pad, _NONE)
            level[places] = np.minimum.reduceat(_hashed(codes, k), starts)
            span = 1
            for width, tables in self.parts:
                while 2 * span <= width:
                    level = np.minimum(level[:-span], level[span:])
                    span *= 2
                window = np.minimum(level[:len(level) - (width - span)], level[width - span:])
                seen, least, members = tables[k]
                hits = np.flatnonzero(seen[window & 0xFFFF])
                left, right = np.searchsorted(least, window[hits], "left"), np.searchsorted(least, window[hits], "right")
                for at, a, b in zip(hits[right > left], left[right > left], right[right > left], strict=True):
                    # a window may begin in the free blocks before its document
                    near = owner[min(at + width - 1, len(owner) - 1)], owner[at]
                    found.update((int(d), int(i)) for d in near for i in members[a:b])
        return found


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.75, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """Pairs of a document and a test item that it holds: ``doc_id, item_id, containment``.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``. The containment
    is the share of the item's distinct five-word shingles that occur in the
    document, ``least`` or more. An item of fewer than five words only matches a
    document made of exactly these words. Null and empty texts match nothing, and
    null ids stay null. The documents are read once for every ``items_at_once``
    items, whose signatures go to every task. The search has a recall over 0.999
    for whole items, and the verification is exact.
    """
    spark = docs.sparkSession
    ship_package(spark)
    out = spark.createDataFrame([], SCHEMA)
    block: list[tuple[int, str]] = []

    def search(rows: list[tuple[int, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(ItemIndex([r[0] for r in rows], [r[1] for r in rows]))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in slices(batches, "text", 4 << 20):
                codes, bounds = shingle_codes(*word_codes(batch.column("text")), SHINGLE)
                rows = []
                for document, item in sorted(index.candidates(codes, bounds)):
                    held = np.isin(index.sets[item], codes[bounds[document]:bounds[document + 1]]).mean()
                    if held >= least:
                        rows.append((batch.column("doc_id")[document].as_py(), index.ids[item], float(held)))
                columns = list(zip(*rows, strict=True)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                                                 ["doc_id", "item_id", "containment"])

        return docs.select("doc_id", "text").mapInArrow(scan, SCHEMA)

    for row in items.select("item_id", "text").where(F.col("text").isNotNull()).toLocalIterator():
        block.append((row["item_id"], row["text"]))
        if len(block) == items_at_once:
            out, block = out.union(search(block)), []
    return out.union(search(block)) if block else out
