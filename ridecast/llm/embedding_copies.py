"""Near copies among embedding vectors, found by sorting.

Equal vectors are merged first. Each vector gets 256 random bits, the signs of its
random projections; vectors with a high cosine agree in most of them. Sorting the
vectors by these bits puts those that agree in the leading ones side by side, and
each is compared with the next few. Every pass starts the order at another group
of bits.

Where many vectors resemble each other, a window covers only those that agree in
a long run of bits, and a near copy may lie outside it. The length of that run
says how likely this is. Vectors for which all passes together leave too high a
risk go into another round with new projections, and once few are left in each
label, they are compared completely. The pairs found are verified and joined into
components, and inside a component the vectors are compared completely, block by
block, to count every link.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.components import connected_components
from ridecast.llm.tables import stage
from ridecast.session import ship_package

COSINE = 0.98
BITS = 256
PASSES = 16
WINDOW = 32
MOST_DIFFERENT = 40  # of 256 bits; a cosine of 0.98 gives 16 on average, with a deviation of 4
RISK = 0.001  # highest accepted chance to miss a near copy
FEW = 1 << 18  # this many vectors of one label are compared completely rather than sorted again
ROUNDS = 12
BLOCK = 4096
STRIP = 512

KEYS = ["key_0", "key_1", "key_2", "key_3"]
SIGN_SCHEMA = "turn int, label bigint, width int, vec_id bigint, " + ", ".join(f"{key} bigint" for key in KEYS)


def usable_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, matrix in double precision) per vector length, without null, zero and non-finite vectors."""
    sizes = np.array([-1 if row is None else row for row in pc.list_value_length(column).to_pylist()], np.int64)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        values = column.take(pa.array(rows)).flatten().cast(pa.float64())
        matrix = values.to_numpy(zero_copy_only=False).reshape(len(rows), size)
        with np.errstate(all="ignore"):
            good = np.isfinite(matrix).all(axis=1) & (np.abs(matrix).max(axis=1) > 0)
        yield rows[good], matrix[good]


def unit(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, safe for very large and small components."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _sign_rows(vectors: DataFrame, number: int) -> DataFrame:
    """A row per vector and pass, with its 256 bits rotated so that the pass's own group leads."""
    def signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in usable_vectors(batch.column("embedding")):
                planes = np.random.default_rng([matrix.shape[1], number]).standard_normal((matrix.shape[1], BITS))
                packed = np.packbits(unit(matrix) @ planes > 0, axis=1)
                at = pa.array(rows)
                for turn in range(PASSES):
                    keys = np.ascontiguousarray(np.roll(packed, -turn * BITS // PASSES // 8, axis=1)).view(">u8").astype(np.uint64).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), turn, np.int32)), batch.column("label").take(at).cast(pa.int64()), pa.array(np.full(len(rows), matrix.shape[1], np.int32)),
                         batch.column("vec_id").take(at), *(pa.array(keys[:, k]) for k in range(4))], ["turn", "label", "width", "vec_id", *KEYS])

    return vectors.mapInArrow(signs, SIGN_SCHEMA)


def common_bits(keys: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many leading bits each row of four 64-bit words shares with its counterpart."""
    differ = np.unpackbits((keys ^ others).astype(">u8").view(np.uint8).reshape(len(keys), BITS // 8), axis=1)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), BITS)


def _window_pairs(sorted_rows: DataFrame, least: float) -> DataFrame:
    """Pairs of each row with its next neighbours that differ in few bits.

    Rows without ``dst`` tell for ``src`` the logarithm of the chance that this
    pass puts a near copy outside the window: it can't be outside if it shares
    one more bit with ``src`` than the vectors at the window's two ends do.
    """
    agree = 1 - math.acos(min(least, 1.0)) / math.pi

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = batch.to_pandas()
            table = table if held is None else pd.concat([held, table], ignore_index=True)
            fresh = 0 if held is None else len(held)
            held = table.tail(2 * WINDOW)
            group, ids, keys = table[["turn", "label", "width"]].to_numpy(), table["vec_id"].to_numpy(), table[KEYS].to_numpy().view(np.uint64)
            pairs = []
            for step in range(1, min(WINDOW, len(table) - 1) + 1):
                left = np.arange(max(0, fresh - step), len(table) - step)
                same = (group[left] == group[left + step]).all(axis=1)
                near = np.bitwise_count(keys[left] ^ keys[left + step]).sum(axis=1) <= MOST_DIFFERENT
                left = left[same & near]
                pairs.append(np.stack([ids[left], ids[left + step]], axis=1))
            found = np.concatenate(pairs) if pairs else np.zeros((0, 2), np.int64)
            found = np.unique(np.sort(found[found[:, 0] != found[:, 1]], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), pa.nulls(len(found), pa.float64())], ["src", "dst", "risk"])
            left = np.arange(max(0, fresh - WINDOW), len(table) - WINDOW)
            if len(left):
                ends = [left + WINDOW, np.where(left < WINDOW, left + WINDOW, left - WINDOW)]
                shared = np.max([np.where((group[left] == group[end]).all(axis=1), common_bits(keys[left], keys[end]) + 1, 0) for end in ends], axis=0)
                risk = np.log1p(-np.minimum(agree ** shared, 1 - 1e-9))
                yield pa.RecordBatch.from_arrays([pa.array(ids[left]), pa.nulls(len(left), pa.int64()), pa.array(risk)], ["src", "dst", "risk"])

    return sorted_rows.mapInArrow(compare, "src bigint, dst bigint, risk double")


def _verified(pairs: DataFrame, vectors: DataFrame, least: float) -> DataFrame:
    """The pairs whose cosine is high enough."""
    left = vectors.select(F.col("vec_id").alias("src"), F.col("embedding").alias("a"))
    right = vectors.select(F.col("vec_id").alias("dst"), F.col("embedding").alias("b"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for (rows, a), (_, b) in zip(usable_vectors(batch.column("a")), usable_vectors(batch.column("b")), strict=True):
                keep.append(rows[(unit(a) * unit(b)).sum(axis=1) >= least])
            at = pa.array(np.concatenate([np.zeros(0, np.int64), *keep]))
            yield pa.RecordBatch.from_arrays([batch.column("src").take(at), batch.column("dst").take(at)], ["src", "dst"])

    return pairs.join(left, "src").join(right, "dst").select("src", "dst", "a", "b").mapInArrow(verify, "src bigint, dst bigint")


def _by_blocks(rows: DataFrame, group: str, compare: Callable[[pd.DataFrame, pd.DataFrame | None], pd.DataFrame], schema: str) -> DataFrame:
    """``compare`` for each pair of blocks of each group, and with None for each block itself.

    A group is cut into blocks of about ``BLOCK`` vectors, so a task holds two of
    them at most, however large the group is.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    parts = (rows.join(stage(sizes, "vector-blocks"), group)
             .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("blocks", "other"))

    def split(part: pd.DataFrame) -> pd.DataFrame:
        first = part["block"] == part["low"]
        return compare(part, None) if first.all() and part["low"].iloc[0] == part["high"].iloc[0] else compare(part[first], part[~first])

    return parts.groupBy(group, "low", "high").applyInPandas(split, schema)


def _matrix(rows: pd.DataFrame) -> np.ndarray:
    return unit(np.stack(rows["embedding"]).astype(np.float64)) if len(rows) else np.zeros((0, 1))


def _count_links(members: DataFrame, least: float) -> DataFrame:
    """``vec_id, n_links``: similar vectors within each component, every one counted ``weight`` times."""
    def count(rows: pd.DataFrame, others: pd.DataFrame | None) -> pd.DataFrame:
        if others is not None and not (len(rows) and len(others)):
            return pd.DataFrame({"vec_id": [], "n_links": []})
        a, b = _matrix(rows), None if others is None else _matrix(others)
        weights = (rows if others is None else others)["weight"].to_numpy()
        links, back = np.zeros(len(a), np.int64), np.zeros(0 if b is None else len(b), np.int64)
        for at in range(0, len(a), STRIP):
            near = a[at:at + STRIP] @ (a if b is None else b).T >= least
            if b is None:
                near[np.arange(len(near)), at + np.arange(len(near))] = False
            else:
                back += rows["weight"].to_numpy()[at:at + STRIP] @ near
            links[at:at + STRIP] = near @ weights
        ids = rows["vec_id"] if others is None else pd.concat([rows["vec_id"], others["vec_id"]])
        return pd.DataFrame({"vec_id": ids.to_numpy(), "n_links": np.concatenate([links, back])})

    counted = _by_blocks(members, "component", count, "vec_id bigint, n_links bigint")
    return counted.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))


def _dense_links(dense: DataFrame, least: float) -> DataFrame:
    """Links ``src, dst`` that connect all similar vectors of each ``kind``, without listing every pair."""
    def connect(rows: pd.DataFrame, others: pd.DataFrame | None) -> pd.DataFrame:
        both = rows if others is None else pd.concat([rows, others])
        ids, matrix = both["vec_id"].to_numpy(), _matrix(both)
        start = 0 if others is None else len(rows)
        tops = np.arange(len(ids))
        for at in range(0, len(rows), STRIP):
            a, b = np.nonzero(matrix[at:min(at + STRIP, len(rows))] @ matrix[start:].T >= least)
            a, b = a + at, b + start
            while (apart := tops[a] != tops[b]).any():
                a, b = a[apart], b[apart]
                high, low = np.maximum(tops[a], tops[b]), np.minimum(tops[a], tops[b])
                np.minimum.at(tops, high, low)
                while (tops[tops] != tops).any():
                    tops = tops[tops]
        found = np.flatnonzero(tops != np.arange(len(ids)))
        return pd.DataFrame({"src": ids[found], "dst": ids[tops[found]]})

    return _by_blocks(dense, "kind", connect, "src bigint, dst bigint")


def _similar(vectors: DataFrame, least: float, few: int) -> DataFrame:
    """Links that connect all near copies among different vectors."""
    order = ["turn", "label", "width", *KEYS, "vec_id"]
    links, left = None, vectors.select("vec_id", "label", "embedding", F.lit(0.0).alias("risk"))
    for number in range(ROUNDS):
        signs = stage(_sign_rows(left, number), "vector-signs")
        found = stage(_window_pairs(signs.repartitionByRange(*order).sortWithinPartitions(*order), least), "vector-windows")
        near = _verified(stage(found.where("dst IS NOT NULL").select("src", "dst").distinct(), "vector-pairs"), vectors, least)
        links = near if links is None else links.union(near)
        risks = found.where("dst IS NULL").groupBy("src").agg(F.sum("risk").alias("more"))
        total = F.col("risk") + F.coalesce("more", F.lit(0.0))
        left = stage(left.join(risks, F.col("vec_id") == F.col("src"), "left").select("vec_id", "label", "embedding", total.alias("risk"))
                     .where(F.col("risk") > math.log(RISK)), "vector-dense")
        most = left.groupBy("label").count().agg(F.max("count")).first()[0] or 0
        if most <= few:
            break
    kind = F.struct("label", F.size("embedding").alias("width")).alias("kind")
    return links.union(_dense_links(left.select(kind, "vec_id", "embedding"), least)) if most else links


def near_copies(embeddings: DataFrame, least: float = COSINE, few: int = FEW) -> DataFrame:
    """Groups of near copies: ``vec_id, n_links, component_id, kept`` with a row per row of ``embeddings``.

    Vectors (``vec_id, embedding, label``) link when their labels are equal and
    their cosine is at least ``least``. ``component_id`` is the smallest id that
    links lead to, and ``kept`` marks the one vector of each group with that id.
    Vectors that are null, empty or zero, or hold null or non-finite components,
    link with nothing, and neither do rows without a label or an id. Rows that
    share an id are one vector, the same one in every run. A near copy is missed
    only if no pass sorts it near any member of its group. The estimated chance of
    that is at most one in a thousand; where sorting can't reach it, up to ``few``
    vectors of a label are compared completely.
    """
    ship_package(embeddings.sparkSession)
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    mark = F.struct("label", F.xxhash64(F.lit(1), "embedding").alias("hash_a"), F.xxhash64(F.lit(2), "embedding").alias("hash_b"))
    usable = embeddings.select("vec_id", "label", "embedding").where("vec_id IS NOT NULL AND label IS NOT NULL").where(sound)
    ids = usable.groupBy("vec_id").agg(F.min(mark).alias("mark"), F.min_by("embedding", mark).alias("embedding"))
    ids = stage(ids.select("vec_id", "mark", F.col("mark.label").alias("label"), "embedding"), "vector-ids")
    equal = stage(ids.groupBy("mark").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("weight")), "vector-equal")
    vectors = stage(ids.drop("mark").join(equal.select("first_id", "weight"), F.col("vec_id") == F.col("first_id")).drop("first_id"), "vector-different")

    links = stage(_similar(vectors, least, few), "vector-links")
    groups = stage(connected_components(links), "vector-groups")
    members = vectors.join(groups, F.col("vec_id") == F.col("id")).select("component", "vec_id", "embedding", "weight")
    counts = stage(_count_links(members, least), "vector-counts").withColumnRenamed("vec_id", "counted_id")
    of_equal = (equal.join(groups, F.col("first_id") == F.col("id"), "left").join(counts, F.col("first_id") == F.col("counted_id"), "left")
                .select("mark", (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component")))
    found = stage(ids.select(F.col("vec_id").alias("id"), "mark").join(of_equal, "mark").select("id", "n_links", "component"), "vector-found")
    component = F.coalesce("component", "vec_id")
    return embeddings.select("vec_id").join(found, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
