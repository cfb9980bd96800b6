"""Web archives by exact round trip, vector copies and components by brute force."""

import hashlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from ridecast.llm import embedding_copies, web_archive
from ridecast.llm.components import connected_components


def test_archive_round_trip(spark, scratch):
    long = "<p>é\r\n\r\n</p>" * 200
    pages = [(1, "http://a/%0A\n", long), (2, None, long), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "x"), (6, "http://f", "x"), (7, "http://g", long + "y")]
    df = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, bundle string").repartition(2)
    index = web_archive.write_bundles(df, f"file://{scratch}/bundles", frame_bytes=3000)
    found = {row.page_id: row for row in web_archive.read_records(index).collect()}
    for page_id, url, html in pages:
        row, payload = found[page_id], (html or "").encode()
        assert (row.url, row.payload_bytes, row.payload_digest) == (url, len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 2) if page_id == 1 else ("response", None))
        assert row.payload == (None if page_id == 1 else payload)
    assert [row.page_id for row in web_archive.read_records(index.where("page_id = 7")).collect()] == [7]
    bundle = index.first().bundle.removeprefix("file://")
    with open(bundle, "rb") as packed:
        assert zstandard.ZstdDecompressor().stream_reader(packed, read_across_frames=True).read().startswith(b"WARC/1.1")


def test_a_repeated_page_id_keeps_both_texts(spark):
    a, b = "<p>one</p>" * 200, "<p>two</p>" * 200
    rows = web_archive.archive_pages(spark.createDataFrame([(5, "u", a), (9, "u", a), (5, "u", b)], "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to, r.payload and r.payload.decode()) for r in rows if r.payload) == [(5, "response", None, b), (9, "response", None, a)]
    assert [(r.page_id, r.refers_to) for r in rows if r.record_type == "revisit"] == [(5, 9)]


def test_no_pages(spark):
    assert web_archive.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_vector_copies_match_brute_force(spark):
    random = np.random.default_rng(3)
    centres = random.standard_normal((30, 24))
    vectors = [(k, (centres[k % 30] + random.standard_normal(24) * 0.08).tolist(), k % 2) for k in range(240)]
    odd = [(300, None, 1), (301, [0.0] * 24, 1), (302, [float("nan")] * 24, 1), (303, [None] * 24, 1), (304, vectors[0][1], None), (305, [], 0), (306, vectors[0][1][:5], 0)]
    found = {row.vec_id: row for row in embedding_copies.near_copies(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>, label int")).collect()}
    matrix = np.array([v for _, v, _ in vectors], np.float32).astype(float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    label = np.array([v[2] for v in vectors])
    links = (matrix @ matrix.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(vectors), dtype=bool)
    assert links.any()
    assert [found[k].n_links for k in range(240)] == links.sum(axis=1).tolist()
    assert all(found[k].n_links == 0 and found[k].component_id == k and found[k].kept for k, *_ in odd)
    assert embedding_copies.near_copies(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


@pytest.mark.parametrize("few", [500, 1 << 18])
def test_alike_vectors_keep_their_near_copies(spark, monkeypatch, few):
    monkeypatch.setattr(embedding_copies, "BLOCK", 1000)
    random = np.random.default_rng(5)
    matrix = random.standard_normal((6000, 32)) + 2.4  # a typical cosine of 0.85
    matrix[3000:3300] = matrix[:300] + random.standard_normal((300, 32)) * 0.3
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    near = matrix @ matrix.T >= 0.98
    np.fill_diagonal(near, False)
    rows = [(k, v.tolist(), 1) for k, v in enumerate(matrix)]
    found = embedding_copies.near_copies(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), few=few)
    counts = np.array([row.n_links for row in sorted(found.collect())])
    assert near.sum() > 400
    assert np.minimum(counts, near.sum(axis=1)).sum() >= (0.99 if few == 500 else 1) * near.sum()
    assert (counts <= near.sum(axis=1)).all()


def test_equal_vectors_and_repeated_ids(spark):
    rows = [(k, [1.0, 2.0, 3.0], 1) for k in range(50)] + [(7, [1.0, 2.0, 3.0], 1), (60, [1.0, 2.0, 3.01], 1), (61, [3.0, -1.0, 0.0], 1), (62, [1.0, 2.0, 3.0], 2)]
    found = embedding_copies.near_copies(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert len(found) == len(rows)
    assert {(r.n_links, r.component_id) for r in found if r.vec_id <= 60} == {(50, 0)}
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found if r.vec_id > 60) == [(61, 0, 61), (62, 0, 62)]


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).select(F.col("id").alias("src"), (F.col("id") - 1).alias("dst")).union(spark.sql("SELECT 500L, 400L UNION ALL SELECT 7L, NULL"))
    found = {row.id: row.component for row in connected_components(chain).collect()}
    assert found == {k: 0 for k in range(200)} | {500: 400, 400: 400}
