"""Near copies among documents: a similarity join on five-word shingles.

Two documents are near copies when the Jaccard similarity of their shingle sets
is at least 0.75. Order all shingles, rare ones first. Then two similar sets
share a shingle within their prefixes, which hold about a quarter of each set, so
only prefixes are joined. Filters on lengths, positions and the spread of the
remaining shingles drop most candidates, and each pair left is verified once.

Shingles that occur in one document only come first in that order and match
nothing. So the join starts by counting three eighths of all shingles, picked by
hash: a document whose whole prefix already consists of unique ones among them
has no near copy. The others are few, and their shingles are counted exactly.

Equal sets are merged before anything is paired. Large groups of near copies are
connected through one member per shingle first; after that only pairs whose
members aren't connected yet are formed, so a group never yields all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.llm.components import connected_components
from ridecast.llm.tables import slices, stage
from ridecast.llm.words import as_long, mix, shingle_codes, word_codes
from ridecast.session import ship_package

SHINGLE = 5
PERCENT = 75
COUNTED = 3 << 61  # three eighths of the 64-bit range
SPREAD = 16
SMALL = 1_000_000

SIZE_SCHEMA = "doc_id bigint, n_shingles bigint, sign_a bigint, sign_b bigint"
SET_SCHEMA = "doc_id bigint, shingles array<bigint>, spread array<int>"


def _document_sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The distinct shingles of every text in a batch."""
    codes, bounds = shingle_codes(*word_codes(batch.column("text")), SHINGLE)
    return [np.unique(codes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.uint64), *arrays]) if kind == pa.int64() else np.concatenate([np.zeros(0, np.int32), *arrays])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(as_long(values) if kind == pa.int64() else values, kind))


def set_sizes(docs: DataFrame) -> DataFrame:
    """Per document the size and a 128-bit signature of its shingle set."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = _document_sets(batch)
            signs = [np.array([mix(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets], np.uint64) for salt in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(as_long(signs[0])), pa.array(as_long(signs[1]))],
                ["doc_id", "n_shingles", "sign_a", "sign_b"])

    return docs.select("doc_id", "text").mapInArrow(measure, SIZE_SCHEMA)


def unique_counts(docs: DataFrame) -> DataFrame:
    """``unique_id, n_unique``: how many of a document's counted shingles occur in no other row."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            picked = [s[mix(s) < np.uint64(COUNTED)] for s in _document_sets(batch)]
            rows = np.repeat(np.arange(len(picked)), [len(s) for s in picked])
            yield pa.RecordBatch.from_arrays([pa.array(as_long(np.concatenate(picked))), batch.column("doc_id").take(pa.array(rows))], ["shingle", "doc_id"])

    rows = docs.select("doc_id", "text").mapInArrow(counted, "shingle bigint, doc_id bigint")
    single = rows.groupBy("shingle").agg(F.min("doc_id").alias("unique_id"), F.count("*").alias("rows")).where("rows = 1")
    return single.groupBy("unique_id").agg(F.count("*").alias("n_unique"))


def _prefix_size(size: Column) -> Column:
    return size - F.ceil(size * PERCENT / 100) + 1


def small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcasting if a count proves that it has few rows."""
    return F.broadcast(df) if df.count() <= SMALL else df


def _can_match(size: Column, other: Column, place: Column, other_place: Column) -> Column:
    """Length and positional filters for two sets whose first common shingle stands at these places."""
    fits = (F.least(size, other) * 100 >= F.greatest(size, other) * PERCENT)
    most = F.least(size - place, other - other_place)
    return fits & (most * (100 + PERCENT) >= (size + other) * PERCENT)


def _candidate_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id, shingles, spread`` of the documents in ``wanted`` (``wanted_id``)."""
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = _document_sets(batch)
            spreads = [np.bincount((s >> np.uint64(60)).astype(np.int64), minlength=SPREAD).astype(np.int32) for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(sets, pa.int64()), _lists(spreads, pa.int32())], ["doc_id", "shingles", "spread"])

    texts = docs.select("doc_id", "text").join(small(wanted), F.col("doc_id") == F.col("wanted_id"), "left_semi")
    return stage(texts.mapInArrow(sets_of, SET_SCHEMA), "shingle-sets")


def _prefixes(sets: DataFrame) -> DataFrame:
    """``shingle, doc_id, size, place`` for the shared shingles in each set's prefix, rare ones first."""
    rows = sets.select("doc_id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = stage(rows.groupBy("shingle").agg(F.count("*").alias("documents")).where("documents > 1"), "shingle-counts")
    of_set = Window.partitionBy("doc_id", "size")
    ranked = (rows.join(small(shared), "shingle")
              .withColumn("unique", F.col("size") - F.count("*").over(of_set))
              .withColumn("place", F.col("unique") + F.row_number().over(of_set.orderBy("documents", "shingle")) - 1))
    return stage(ranked.where(F.col("place") < _prefix_size(F.col("size"))).select("shingle", "doc_id", "size", "place"), "shingle-prefixes")


def _pairs_apart(rows: DataFrame) -> DataFrame:
    """Candidates ``src, dst`` from different components that share a shingle in their prefixes.

    The filters depend only on the sets' sizes and the shingle's places in them. So
    the spots (a shingle, a size and a place) are paired first, and only spots that
    can match are expanded to their documents. Many long documents may share a
    passage that is too small a part of them: they form no pairs.
    """
    spots = stage(rows.groupBy("shingle", "size", "place").agg(F.min("component").alias("low"), F.max("component").alias("high")), "shingle-spots")
    a, b = spots.alias("a"), spots.alias("b")
    fits = _can_match(F.col("a.size"), F.col("b.size"), F.col("a.place"), F.col("b.place"))
    ordered = F.struct("a.size", "a.place") <= F.struct("b.size", "b.place")
    apart = F.least("a.low", "b.low") < F.greatest("a.high", "b.high")
    met = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & ordered & fits & apart)
    met = stage(met.select("a.shingle", "a.size", "a.place", F.col("b.size").alias("other_size"), F.col("b.place").alias("other_place")), "shingle-met")
    left = rows.select("shingle", "size", "place", F.col("doc_id").alias("one"), F.col("component").alias("group_one"))
    right = rows.select("shingle", F.col("size").alias("other_size"), F.col("place").alias("other_place"), F.col("doc_id").alias("two"), F.col("component").alias("group_two"))
    pairs = left.join(met, ["shingle", "size", "place"]).join(right, ["shingle", "other_size", "other_place"])
    twice = (F.col("size") == F.col("other_size")) & (F.col("place") == F.col("other_place")) & (F.col("one") > F.col("two"))
    return pairs.where((F.col("group_one") != F.col("group_two")) & ~twice).select(F.least("one", "two").alias("src"), F.greatest("one", "two").alias("dst")).distinct()


def _verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``src, dst`` whose whole shingle sets are similar enough.

    The suffix filter bounds the overlap by the numbers of shingles in each of 16
    equal hash ranges; only pairs that pass it are intersected.
    """
    left = sets.select(F.col("doc_id").alias("src"), F.col("shingles").alias("a"), F.col("spread").alias("spread_a"))
    right = sets.select(F.col("doc_id").alias("dst"), F.col("shingles").alias("b"), F.col("spread").alias("spread_b"))
    both = F.size("a") + F.size("b")
    bound = F.aggregate(F.zip_with("spread_a", "spread_b", lambda m, n: F.least(m, n)), F.lit(0), lambda total, n: total + n)
    overlap = F.size(F.array_intersect("a", "b"))
    similar = F.when(bound * (100 + PERCENT) < both * PERCENT, False).otherwise(overlap * 100 >= (both - overlap) * PERCENT)
    pairs = stage(pairs, "shingle-pairs")
    return stage(pairs.join(left, "src").join(right, "dst").where(similar).select("src", "dst").distinct(), "shingle-links")


def near_copies(docs: DataFrame) -> DataFrame:
    """Groups of near copies: ``doc_id, n_shingles, component_id`` with a row per row of ``docs``.

    Documents with similar shingle sets are linked, and the component is the
    smallest ``doc_id`` that links lead to. A text of one to four words has its
    whole word sequence as its only shingle; a null or empty text has none and
    stays alone. Rows that share an id count as one document in links. A null id
    can be a member of a group of equal texts but never names one.
    """
    ship_package(docs.sparkSession)
    sizes = stage(set_sizes(docs), "shingle-sizes")
    signature = ["n_shingles", "sign_a", "sign_b"]
    first = stage(sizes.where("n_shingles > 0").groupBy(*signature).agg(F.min("doc_id").alias("first_id")), "shingle-first")
    unique = stage(unique_counts(docs), "shingle-unique")
    open_ids = (first.join(unique, F.col("first_id") == F.col("unique_id"), "left")
                .where(F.coalesce("n_unique", F.lit(0)) < _prefix_size(F.col("n_shingles"))).select(F.col("first_id").alias("wanted_id")).distinct())
    sets = _candidate_sets(docs, stage(open_ids, "shingle-wanted"))
    rows = _prefixes(sets)

    hubs = rows.groupBy("shingle").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last").select("shingle", "hub")
    hubs = stage(rows.join(hubs, "shingle").where("doc_id = hub").select("shingle", "hub", F.col("size").alias("hub_size"), F.col("place").alias("hub_place")), "shingle-hubs")
    near_hub = rows.join(small(hubs), "shingle").where("hub < doc_id").where(_can_match(*map(F.col, ("size", "hub_size", "place", "hub_place"))))
    stars = _verify(near_hub.select(F.col("hub").alias("src"), F.col("doc_id").alias("dst")).distinct(), sets)

    groups = stage(connected_components(stars), "shingle-groups").withColumnRenamed("id", "member")
    rows = stage(rows.join(groups, F.col("doc_id") == F.col("member"), "left")
                 .select("shingle", "doc_id", "size", "place", F.coalesce("component", "doc_id").alias("component")), "shingle-grouped")
    apart = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    rows = stage(rows.join(small(stage(apart, "shingle-apart")), "shingle"), "shingle-apart-rows")
    links = stars.union(_verify(_pairs_apart(rows), sets))
    members = stage(connected_components(links), "shingle-components").withColumnRenamed("id", "first_id")
    final = stage(first.join(members, "first_id", "left").select(*signature, F.coalesce("component", "first_id").alias("component_id")), "shingle-final")
    return (sizes.join(final, signature, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
