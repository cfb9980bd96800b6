"""Operators on documents, against plain-Python versions, with odd rows.

All texts, credentials and numbers here are made up for the tests.
"""

import base64
import json
import math
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridecast.llm import (
    benchmark_leaks,
    language_id,
    language_model,
    licences,
    mixing,
    personal_data,
    secret_scan,
    shingle_join,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, component string, place int, id int"
WORDS = {"en": "the of and that with from which were there because".split(), "de": "der die und nicht werden über schließlich zwischen".split()}


def prose(seed, n, lang="en"):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + pick.choice("abcdefgh") * pick.randint(0, 2) for _ in range(n))


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, a very long text, nulls, empty texts, a repeated row and a repeated id."""
    long = prose(1, 60_000)
    base = prose(2, 80)
    near = base.replace(base.split()[40], "changed", 1)
    rows = [(1, base, "en", "a"), (2, near, "en", "a"), (3, base.upper(), "en", None), (4, long, "en", "a"), (5, None, "en", "b"),
            (6, "", None, "b"), (7, " \t\n ", "de", "b"), (8, "12 34 !", "de", "b"), (9, "only three words", "en", "a"),
            (10, "Only  three words", "en", "a"), (11, None, None, None), (12, prose(3, 50, "de"), "de", "c"), (12, prose(3, 50, "de"), "de", "c"),
            (12, prose(4, 30, "de"), "de", "c"), (None, base, "en", "a"), (13, "x" * 300_000, "en", "c"), (14, " é 日本語", None, "c")]
    return rows + [(k, prose(k, 60, lang), lang, "abc"[k % 3]) for k, lang in zip(range(20, 60), ["en", "de"] * 20, strict=True)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, "clash", 1, 2) for row in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_copies_match_pairwise_comparison(docs, rows):
    links = {row[0]: row[0] for row in rows}
    sets = [(row[0], shingles(row[1])) for row in rows if row[0] is not None]
    similar = [(a, b) for a, x in sets for b, y in sets if x and y and 100 * len(x & y) >= 75 * len(x | y)]
    for a, b in similar * 4:
        links[a] = links[b] = min(links[a], links[b])
    found = shingle_join.near_copies(docs).collect()
    assert len(found) == len(rows)
    assert all(row.component_id == links[row.doc_id] for row in found if row.doc_id is not None)
    assert Counter(row.n_shingles for row in found) == Counter(len(shingles(row[1])) for row in rows)


def test_many_near_copies_form_one_group(spark):
    words = prose(5, 200).split()
    texts = [(k, " ".join([*words[:k], f"new{k}", *words[k + 1:]])) for k in range(60)]
    found = shingle_join.near_copies(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {row.component_id for row in found.collect()} == {0}


def test_leaked_items_are_found_exactly(spark, docs, rows):
    items = [(1, prose(2, 80)), (2, " ".join(rows[3][1].split()[31_000:31_020])), (3, None), (4, ""), (5, "only three words"),
             (6, prose(99, 20)), (7, " ".join(rows[3][1].split()[-40:]))]
    found = benchmark_leaks.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"), items_at_once=3)
    truth = {(row[0], i) for row in rows for i, text in items
             if shingles(text) and len(shingles(text) & shingles(row[1])) >= 0.75 * len(shingles(text))}
    assert {(row.doc_id, row.item_id) for row in found.collect()} == truth


def test_language_model_counts_and_normalization(docs, rows):
    found = language_model.score_texts(docs, language_id.in_fold(F.col("doc_id"), 7, 2)).collect()
    held = {row.doc_id for row in found if row.held_out}
    counts = Counter()
    for doc_id, text, *_ in rows:
        if doc_id not in held:
            counts.update([*(text or "").encode().lower().split(), None])
    size = math.log10(sum(counts.values()) + len(counts) + 1)
    expected = sorted(sum(math.log10(counts[w] + 1) - size for w in [*(row[1] or "").encode().lower().split(), None]) for row in rows)
    assert sorted(row.base_score for row in found) == pytest.approx(expected)
    assert all(row.train_tokens == sum(counts.values()) and row.score < 0 for row in found)


def test_model_probabilities_sum_to_one():
    import numpy as np

    shares = np.random.default_rng(0).random(23)
    model = language_model.LogBilinear(shares / shares.sum())
    model.vectors *= 10
    far, near, places = (part.ravel() for part in np.meshgrid(np.arange(23), np.arange(23), np.arange(23), indexing="ij"))
    assert (10.0 ** model.log_shares(far, near, places)).reshape(-1, 23).sum(axis=1) == pytest.approx(np.ones(23 * 23), abs=1e-5)


def test_model_learns_the_order_of_less_frequent_words(spark):
    pick = random.Random(6)
    walk = lambda start, n: [f"word{(start + k) % 400}" for k in range(n)]  # every word has one successor
    texts = [walk(pick.randrange(400), 60) for _ in range(1500)]
    swapped = walk(7, 60)
    swapped[20], swapped[40] = swapped[40], swapped[20]
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate([walk(7, 60), swapped, *texts])], "doc_id long, text string")
    found = {row.doc_id: row for row in language_model.score_texts(docs, F.col("doc_id") < 2, passes=8).where("held_out").collect()}
    assert found[0].base_score == pytest.approx(found[1].base_score)
    assert found[0].score > found[1].score + 0.5 and found[0].score > found[0].base_score + 5


def test_languages_of_held_out_texts(docs):
    learned = docs.where("doc_id < 40 AND doc_id <> 14")
    found = {row.doc_id: row for row in language_id.identify_languages(docs, learned).collect()}
    assert all(found[k].lang_pred == ("en" if k % 2 == 0 else "de") for k in range(40, 60))
    assert {k for k, row in found.items() if row.lang_pred == "und"} == {5, 6, 7, 8, 11}
    assert all(0 <= row.score <= 1 for row in found.values())


def test_mix_takes_targets(docs, rows):
    found = mixing.mix_to_weights(docs).collect()
    assert len(found) == len(rows)
    assert sorted(row["size"] for row in found) == sorted(len((row[1] or "").encode().split()) for row in rows)
    assert all(row.taken in (0, row["size"], 2 * row["size"]) for row in found)
    assert {row.target for row in found} == {row.target for row in mixing.mix_to_weights(docs.repartition(7)).collect()}


def test_targets_stop_at_twice_the_size(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 500), (None, 400), ("d", 0)], "source string, source_size long")
    found = {row.source: row.target for row in mixing.source_targets(sizes).collect()}
    assert sum(found.values()) == pytest.approx(3000)
    assert found["a"] == 200 and found["d"] == 0 and found[None] == 800
    assert found["b"] <= 2000 and found["c"] == 1000


def der(tag, data):
    size = bytes([len(data)]) if len(data) < 128 else b"\x82" + len(data).to_bytes(2, "big")
    return bytes([tag]) + size + data


def test_secrets_must_parse(spark):
    number = der(2, b"\x01" * 64)
    key = der(0x30, der(2, b"\0") + number * 8)  # shaped like an RSA key, but no key
    text = base64.b64encode(key).decode()
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    signed = f"{part({'alg': 'HS256', 'typ': 'JWT'})}.{part({'sub': 'nobody'})}.c2lnbmF0dXJl"
    lines = "\n".join(text[i:i + 64] for i in range(0, len(text), 64))
    texts = [f"é {text} end", f"-----BEGIN RSA PRIVATE KEY-----\n{lines}\n-----END RSA PRIVATE KEY-----", f"see {signed}", text[:-8] + "AAAAAAAA" + text[-8:],
             signed.replace("eyJ", "eyK"), key.hex().upper(), "Password = 'hunter22' token=abc", None, ""]
    found = secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [[span.kind for span in row.spans] for row in sorted(found)] == [["key"], ["key"], ["signed"], [], [], ["hex", "key"], ["assign"], [], []]
    assert sorted(found)[0].spans[0].start == 2


def test_further_forms_of_keys(spark):
    """All keys are made up: their numbers are repeated bytes."""
    number, octets = der(2, b"\x01" * 64), der(4, b"\x07" * 64)
    algorithm = lambda name: der(0x30, der(6, bytes.fromhex(name)) + der(0x30, b""))
    armour = lambda body, head="": f"-----BEGIN RSA PRIVATE KEY-----\n{head}{base64.b64encode(body).decode()}\n-----END RSA PRIVATE KEY-----\n"
    rsa, dsa = der(0x30, der(2, b"\0") + number * 8), der(0x30, der(2, b"\0") + number * 5)
    locked = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF\n\n"
    texts = [armour(dsa), armour(der(0x30, algorithm("2a864886f70d01050d") + octets)), armour(b"\x99" * 640, locked),
             f"data: {base64.b64encode(armour(rsa).encode()).decode()}", armour(b"\x99" * 640), armour(der(0x30, algorithm("608648016503040201") + octets)),
             base64.b64encode(b"only a long text that holds no key at all, whatever it looks like").decode()]
    found = secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [[span.kind for span in row.spans if span.kind == "key"] for row in sorted(found)] == [["key"]] * 4 + [[]] * 3


def test_masked_addresses_and_spaced_numbers():
    chain = personal_data.fit_shapes()
    data = ["kimberly.leeson[at]example.com", "kim.lee[at]example.com", "kim [at] example.com", "555 010 0134"]
    for text in data:
        for line in (f"Please write to {text} soon.", f"You can reach me: {text}"):
            assert [line[a:b] for a, b, _ in personal_data.labelled_spans([line], chain)[0]] == [text]


def test_a_shared_passage_pairs_no_documents(spark):
    passage = prose(8, 84)
    texts = [(k, f"{passage} " + " ".join(f"w{k}x{n}" for n in range(20))) for k in range(400)]
    sets = shingle_join._candidate_sets(spark.createDataFrame(texts, "doc_id long, text string"), spark.range(400).withColumnRenamed("id", "wanted_id"))
    rows = shingle_join._prefixes(sets).withColumn("component", F.col("doc_id"))
    assert rows.groupBy("shingle").count().agg(F.max("count")).first()[0] == 400
    assert shingle_join._pairs_apart(rows).count() == 0


def test_a_column_named_share(spark):
    docs = spark.createDataFrame([(k, prose(k, 30, lang), lang, 0.5) for k, lang in enumerate(["en", "de"] * 10)], "doc_id long, text string, lang string, share double")
    assert all(row.lang_pred == ("en", "de")[row.doc_id % 2] for row in language_id.identify_languages(docs, docs).collect())


def test_personal_data_patterns_and_model(spark):
    texts = ["é mail a.b@example.com, a@b@example.org.", "from 192.0.2.300 or 192.0.2.30", "pay 4111 1111 1111 1111 or 4111 1111 1111 1112",
             "ring +1 (555) 010-0100 now", "Call me at (555) 010-0134 after six.", "Version 3.14.2 of 2024-05-17", "1" * 50_000, None, ""]
    found = sorted(personal_data.scan_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    spans = [[(s.kind, texts[row.doc_id][s.start:s.end], s.base) for s in row.spans] for row in found]
    assert spans == [[("email", "a.b@example.com", True), ("email", "b@example.org", True)], [("ip", "192.0.2.30", True)],
                     [("card", "4111 1111 1111 1111", True)], [("phone", "+1 (555) 010-0100", True)], [("phone", "(555) 010-0134", False)], [], [], [], []]


def test_mix_follows_the_given_weights(docs):
    found = mixing.mix_to_weights(docs, weights=(1, 1, 1), share=0.5).select("source_size", "target").distinct().collect()
    total = sum(row.source_size for row in found)
    assert sum(row.target for row in found) == pytest.approx(0.5 * total)


def test_notices_that_name_no_licence_word(spark):
    lines = ["released under GPLv3", "Distributed under CC0 1.0", "Licensed under GPLv3", "wrapped under nothing"]
    found = {row.doc_id: row.licence for row in licences.scan_licences(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()}
    assert found == {0: "GPL-3.0 notice", 1: "CC0-1.0 notice", 2: "GPL-3.0 notice", 3: None}


def test_licences_in_other_spelling(spark):
    mit = licences.KNOWN_TEXTS["MIT"]
    texts = ["Copyright (c) 2020 Nobody\n" + mit.upper().replace("LICENSE", "LICENCE"), mit + " More.", "Text.\n* Released under the MIT Licence!\nMore.", None, ""]
    found = sorted(licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    assert [(row.licence, row.notices) for row in found] == [("MIT", []), (None, []), (None, ["MIT notice"]), (None, []), (None, [])]


def test_usual_licences_and_notices(spark):
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Unlicense"} <= set(licences.KNOWN_TEXTS)
    texts = ["x\n# SPDX-License-Identifier: BSD-3-Clause\ny", "x\n// This project is licensed under the Apache License 2.0.\ny", "The MIT License (MIT)\n\n" + licences.KNOWN_TEXTS["MIT"].partition("\n\n")[2]]
    found = sorted(licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    assert [(row.licence, row.notices) for row in found] == [(None, ["BSD-3-Clause notice"]), (None, ["Apache-2.0 notice"]), ("MIT", [])]


def test_licences_wrapped_at_any_width(spark):
    wrap = lambda text, width: "\n\n".join(part if re.search(r"copyright (\(c\)|\[)", part, re.I) else textwrap.fill(part, width) for part in text.split("\n\n"))
    known = [(name, wrap(text, width)) for name, text in licences.KNOWN_TEXTS.items() if not name.endswith("notice") for width in (38, 60, 66, 72, 79)]
    isc = "Copyright 2020 Nobody\n(c) 2021 Nobody\n" + licences.KNOWN_TEXTS["ISC"].replace("above copyright", "above\ncopyright")
    known.append(("ISC", isc))
    found = licences.scan_licences(spark.createDataFrame([(k, text) for k, (_, text) in enumerate(known)], "doc_id long, text string"))
    assert [row.licence for row in sorted(found.collect())] == [name for name, _ in known]


OPERATORS = {
    "near copies": shingle_join.near_copies,
    "leaks": lambda docs: benchmark_leaks.find_leaks(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
    "language model": lambda docs: language_model.score_texts(docs, language_id.in_fold(F.col("doc_id"), 7, 2)),
    "languages": lambda docs: language_id.identify_languages(docs, docs),
    "mix": mixing.mix_to_weights,
    "secrets": secret_scan.scan_secrets,
    "personal data": personal_data.scan_personal_data,
    "licences": licences.scan_licences,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(no_docs, name):
    assert OPERATORS[name](no_docs).count() == 0


@pytest.mark.parametrize("name", ["secrets", "personal data", "licences"])
def test_odd_rows(docs, rows, name):
    expected = len({row[0] for row in rows}) if name == "licences" else len(rows)
    assert OPERATORS[name](docs).count() == expected
