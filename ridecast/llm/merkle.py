"""A dataset manifest as a Merkle tree, with a membership proof for every row.

Rows are leaves in the order of their ids, one tree for each group. Eight
neighbouring nodes make a run, and the digest of a run is the parent. On every
level a self-join on the computed places of its siblings brings each node its
run; the node in the first place of a run then emits the parent. The roots of
the groups form one more tree of the same kind.

Places come from a range sort: rows are numbered inside their partitions, and
running totals over the few (partition, group) pairs give each row its place.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.llm.tables import stage

ARITY = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row in lower-case hex; each value enters with its length in bytes, null as ``-``."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and everything else unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _number(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``tree`` (a number per group, ascending), ``place`` (from 0 in the group) and ``size`` (rows of the group).

    Rows equal in all of ``order`` are spread by a random number, so a row that is repeated
    very often doesn't fill one partition.
    """
    keys = [*group, *order]
    spread = stage(rows.withColumn("spread", F.xxhash64(F.monotonically_increasing_id())), "merkle-rows")
    placed = stage(spread.repartitionByRange(*keys, "spread").sortWithinPartitions(*keys, "spread").drop("spread")
                   .withColumn("row", F.monotonically_increasing_id()), "merkle-order")
    part = F.shiftright("row", 33)
    starts = placed.groupBy(*group, part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(*group)
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = stage(starts.select(*(F.col(name).alias(f"of_{name}") for name in group), "part", F.min("first").over(whole).alias("tree"),
                                 (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size")), "merkle-starts")
    same = part == F.col("part")
    for name in group:
        same &= F.col(name).eqNullSafe(F.col(f"of_{name}"))
    return (placed.join(starts, same).withColumn("place", F.col("row") + F.col("shift"))
            .drop("row", "part", "shift", *(f"of_{name}" for name in group)))


def _join_runs(nodes: DataFrame) -> DataFrame:
    """Each node's place in its run: digests ``before`` and ``after`` it, and the ``parent`` digest at the first place.

    ``nodes`` has ``tree, place, size, digest``. Every node asks for the places of its run, its
    own included, and an equijoin answers.
    """
    start = F.col("place") - F.col("place") % ARITY
    asks = nodes.select("tree", "place", "size", F.explode(F.sequence(start, F.least(start + ARITY, F.col("size")) - 1)).alias("sibling"))
    answers = nodes.select("tree", F.col("place").alias("sibling"), "digest")
    runs = asks.join(answers, ["tree", "sibling"]).groupBy("tree", "place", "size").agg(
        F.array_sort(F.collect_list(F.struct("sibling", "digest"))).alias("run"))

    def digests(keep) -> Column:
        return F.array_join(F.transform(F.filter("run", keep), lambda node: _hex(node["digest"])), "")

    return runs.select(
        "tree", "place", "size",
        F.struct(F.unhex(digests(lambda node: node["sibling"] < F.col("place"))).alias("before"),
                 F.unhex(digests(lambda node: node["sibling"] > F.col("place"))).alias("after")).alias("step"),
        F.when(F.col("place") % ARITY == 0, F.unhex(F.sha2(digests(lambda node: F.lit(True)), 256))).alias("parent"))


def _grow(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trees over ``leaves`` (``tree, place, size, digest``).

    Returns the steps from each leaf that isn't a root itself (``tree, place, proof``) and the
    roots (``tree, digest``).
    """
    levels, roots, nodes = [], leaves.where("size = 1"), leaves.where("size > 1")
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        level = stage(_join_runs(nodes), "merkle-level")
        levels.append(level)
        parents = level.where("parent IS NOT NULL").select(
            "tree", (F.col("place") / ARITY).cast("long").alias("place"), F.ceil(F.col("size") / ARITY).alias("size"), F.col("parent").alias("digest"))
        roots, nodes = roots.unionByName(parents.where("size = 1")), parents.where("size > 1")
        largest = -(-largest // ARITY)
    paths = leaves.where("false").select("tree", "place", F.array().cast("array<struct<before: binary, after: binary>>").alias("proof"))
    for level in reversed(levels):
        upper = paths.select("tree", F.col("place").alias("above"), F.col("proof").alias("rest"))
        steps = level.select("tree", "place", F.array("step").alias("own"), (F.col("place") / ARITY).cast("long").alias("above"))
        paths = steps.join(upper, ["tree", "above"], "left").select(
            "tree", "place", F.concat("own", F.coalesce("rest", F.array().cast("array<struct<before: binary, after: binary>>"))).alias("proof"))
        if level is not levels[0]:
            paths = stage(paths, "merkle-paths")
    return paths, stage(roots.select("tree", "digest"), "merkle-roots")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a ``leaf`` digest (hex) and its ``proof`` lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(_hex(step["before"]), node, _hex(step["after"])), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all sibling digests (hex) of a ``proof``, from the leaf's to the root's children."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(_hex(step["before"]), _hex(step["after"]))), ""), 256)


def build_manifest(leaves: DataFrame, group: str = "lang", order: str = "doc_id") -> DataFrame:
    """Trees over ``leaves``, which has a ``leaf`` digest (hex) per row: adds ``subroot``, ``root`` and ``proof``.

    The leaves of each ``group`` (null is one, and comes first) ascend by ``order``, null first;
    rows equal in both ascend by digest. ``subroot`` is the root of the row's group, a single
    leaf being its own, and ``root`` that of all groups in their order. ``proof`` lists per level
    the digests of the siblings ``before`` and ``after`` (binary, joined), so that ``fold`` can
    recompute the root. Repeated rows are leaves of their own. Without rows the result is empty.
    """
    names = leaves.columns
    rows = leaves.select(F.col(group).alias("g"), F.col(order).alias("o"), F.unhex("leaf").alias("digest"), F.struct(*names).alias("data"))
    placed = stage(_number(rows, ["g"], ["o", "digest"]), "merkle-leaves")
    paths, subroots = _grow(placed.select("tree", "place", "size", "digest"))

    upper = stage(_number(subroots.select(F.lit(0).alias("all"), F.col("tree").alias("part_of"), "digest"), ["all"], ["part_of"]), "merkle-groups")
    upper_paths, root = _grow(upper.select("tree", "place", "size", "digest"))
    groups = (upper.join(upper_paths, ["tree", "place"], "left").join(root.select("tree", F.col("digest").alias("top")), "tree")
              .select(F.col("part_of").alias("tree"), _hex(F.col("digest")).alias("subroot"), _hex(F.col("top")).alias("root"), F.col("proof").alias("upper")))

    none = F.array().cast("array<struct<before: binary, after: binary>>")
    return (placed.select("tree", "place", "data").join(paths, ["tree", "place"], "left").join(stage(groups, "merkle-tops"), "tree")
            .select("data.*", "subroot", "root", F.concat(F.coalesce("proof", none), F.coalesce("upper", none)).alias("proof")))


def verify_documents(docs: DataFrame) -> DataFrame:
    """Manifest of ``docs``, and a test that it notices changed texts.

    Returns a row per document: ``doc_id, leaf, subroot, root, proof_sha256, folded_root,
    verified``. In a third of the documents, picked by the checksum of their id, the letters A
    to Z of the text are put into lower case; the root is then recomputed from that leaf and the
    untouched siblings. ``verified`` tells whether it equals the manifest's. A text without
    capitals, or null, stays as it is and passes. A null id is never picked.
    """
    fields = [F.col(name) for name in FIELDS]
    picked = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    changed = F.when(picked, row_digest(*fields[:-1], lower_ascii(F.col("text"))))
    found = build_manifest(docs.select("doc_id", "lang", row_digest(*fields).alias("leaf"), F.unhex(changed).alias("changed")))
    folded = fold(F.coalesce(_hex(F.col("changed")), "leaf"), F.col("proof"))
    return (found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
