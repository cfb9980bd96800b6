"""The manifest against a plain tree built in memory."""

import hashlib
import random
import zlib

from ridecast.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc, text=None):
    values = (*doc[:4], doc[4] if text is None else text)
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(level):
    """Root of a list of digests, and per leaf its (before, after) siblings."""
    proofs, places = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for proof, at in zip(proofs, places):
            run = at - at % 8
            proof.append(("".join(level[run:at]), "".join(level[at + 1:run + 8])))
        places = [at // 8 for at in places]
        level = [sha("".join(level[k:k + 8])) for k in range(0, len(level), 8)]
    return level[0], proofs


def plain_manifest(docs):
    trees = {}
    for doc in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, leaf(d))):
        trees.setdefault(doc[2], []).append(doc)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    grown = {lang: climb([leaf(doc) for doc in trees[lang]]) for lang in order}
    root, upper = climb([grown[lang][0] for lang in order])
    rows = []
    for lang, above in zip(order, upper):
        for doc, proof in zip(trees[lang], grown[lang][1]):
            picked = doc[0] is not None and zlib.crc32(str(doc[0]).encode()) % 3 == 0
            lowered = "".join(c.lower() if c.isascii() else c for c in doc[4]) if picked and doc[4] is not None else None
            node = leaf(doc, lowered)
            for before, after in proof + above:
                node = sha(before + node + after)
            rows.append((doc[0], leaf(doc), grown[lang][0], root, sha("".join(b + a for b, a in proof + above)), node, node == root))
    return rows


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


def test_manifest_matches_plain_tree(spark):
    random.seed(4)
    docs = [(k * 7 % 1000, "web", random.choice(["en", "de", "É", None]), k, random.choice(["Ein Haus", "nur klein", "ÄB", "", None])) for k in range(150)]
    docs += [docs[0]] * 20 + [(None, None, None, None, None), (2000, "x", "alone", 1, "A" * 100_000), (docs[1][0], "other", docs[1][2], 0, "Same id")]
    found = merkle.verify_documents(spark.createDataFrame([(*d, "clash") for d in docs], SCHEMA).repartition(5)).collect()
    want = plain_manifest(docs)
    assert in_order(found) == in_order(want)
    assert {row[-1] for row in want} == {True, False}


def test_single_and_missing_documents(spark):
    doc = (3, "web", "en", 5, "lower")
    found = merkle.verify_documents(spark.createDataFrame([(*doc, "")], SCHEMA)).collect()
    assert [tuple(row) for row in found] == [(3, leaf(doc), leaf(doc), leaf(doc), sha(""), leaf(doc), True)]
    assert merkle.verify_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_eight_and_nine_groups(spark):
    for groups in (8, 9):
        docs = [(k, "s", f"g{k}", 1, "T") for k in range(groups)]
        found = merkle.verify_documents(spark.createDataFrame([(*d, "") for d in docs], SCHEMA)).collect()
        assert in_order(found) == in_order(plain_manifest(docs))
