"""Tagged text lines: export, parsing, quarantine reasons and round trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridecast.sources import tagged as TG


def test_named_fields_are_found_in_any_order_and_by_their_whole_name(spark):
    lines = spark.createDataFrame([("|rawlabels 5 |labels 1 -0.5",), ("|labels 2 |other 9 |rawlabels x ",), ("",)], "line string")
    got = [tuple(r) for r in TG.named_vectors(lines, ["labels", "rawlabels"]).collect()]
    assert got == [([1.0, -0.5], [5.0]), ([2.0], [None]), (None, None)]


def test_whole_label_and_plain_numbers_are_written(spark):
    df = spark.createDataFrame([([12.0], [1.0, 0.0, 0.25, 1e-5, 12345678.5, -2.0])],
                               "label array<double>, features array<double>")
    line = df.select(TG.tagged_line(F.col("label"), F.col("features")).alias("l")).first()["l"]
    assert line == "|label 12 |features 1 0 0.25 0.00001 12345678.5 -2 "


def test_a_null_value_makes_the_row_unexportable(spark):
    df = spark.createDataFrame([([1.0], [1.0, None])], "label array<double>, features array<double>")
    assert df.select(TG.tagged_line(F.col("label"), F.col("features")).alias("l")).first()["l"] is None


def test_round_trip(spark):
    rows = [([3.0], [0.0, 1.0, 0.5]), ([0.0], [0.125, 0.0, 1.0]), ([10.0], [1.0, 1.0, 0.0])]
    df = spark.createDataFrame(rows, "label array<float>, features array<float>")
    lines = df.select(TG.tagged_line(F.col("label"), F.col("features")).alias("line"))
    parsed = TG.parse_tagged(lines, feature_width=3)
    got = sorted((list(r["label"]), list(r["features"])) for r in parsed.where("reason is null").collect())
    assert got == sorted((list(a), list(b)) for a, b in rows)


def test_bad_lines_are_set_aside_with_a_reason(spark):
    lines = [
        ("part-00000", "|label 1 |features 1 0 0.5 "),
        ("part-00000", "|label 1 |features 1 0 0.5"),
        ("part-00000", "|labels 1 |features 1 0 0.5 "),
        ("part-00000", "|label 1 |features 1 0 "),
        ("part-00000", "|label 1 |features 1 ERROR 0.5 "),
        ("part-00000", "|label 1  |features 1 0 0.5"),
        ("part-00000", "|label 1 2 |features 1 0 0.5"),
        ("part-00000", "|label 1 |labels 2 |features 1 0 0.5 "),
        ("part-00001", ""),
        ("part-00001", "   "),
        ("_SUCCESS", "|label 1 |features 1 0 0.5 "),
    ]
    df = spark.createDataFrame(lines, "file_name string, line string")
    parsed = TG.parse_tagged(TG.readable_lines(df), feature_width=3)
    got = [r["reason"] for r in parsed.collect()]
    assert got == [None, None, TG.BAD_NAME, TG.FEATURE_WIDTH, TG.BAD_TOKEN, TG.MALFORMED, TG.LABEL_WIDTH,
                   TG.BAD_NAME, TG.BAD_NAME]


def test_one_hot_lines_equal_lines_of_the_full_vector(spark):
    from ridecast.operators.encoding import Layout, dense_vector

    layout = Layout(periods=3, days=2, stations=70)
    rows = [(12, 0, 1, 5, 0.25, 0.6, 0.75), (1, 2, 0, None, 1e-5, 0.0, 1.0), (3, None, None, 69, -0.5, 1.0, 0.333),
            (0, 1, 1, 70, 0.5, 0.5, 0.5), (4, 0, 0, 0, None, 0.5, 0.5), (7, 2, 1, 68, 123456.125, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "demand bigint, p int, d int, s int, t double, h double, w double")
    vec = dense_vector(layout, F.col("p"), F.col("d"), F.col("s"), F.col("t"), F.col("h"), F.col("w"))
    generic = TG.tagged_line(F.array(F.col("demand").cast("float")), vec)
    fast = TG.one_hot_line(F.col("demand"), 3, 2, 70, F.col("p"), F.col("d"), F.col("s"),
                           F.col("t"), F.col("h"), F.col("w"))
    got = df.select(vec.alias("v"), generic.alias("a"), fast.alias("b")).collect()
    for r, (demand, p, d, s, t, h, w) in zip(got, rows):
        assert r["a"] == r["b"]
        assert len(r["v"]) == layout.width
        hot = [i for i, x in enumerate(r["v"]) if x == 1.0 and i not in (5, 6, 7)]
        want = [p] + [3 + d for _ in [0] if d is not None] + [8 + s for _ in [0] if s is not None and s < 70]
        assert hot == [x for x in want if x is not None]
    assert got[4]["a"] is None and got[4]["b"] is None


def test_exported_files_read_back_unchanged(spark, scratch):
    import os

    from ridecast.plans.examples import export_tagged

    rows = [([3.0], [0.0, 1.0, 0.5, 0.25]), ([12.0], [1.0, 0.0, 0.125, 1.0]), ([1.0], [0.0, 0.0, None, 1.0])]
    df = spark.createDataFrame(rows, "label array<float>, features array<float>")
    path = os.path.join(scratch, "tagged")
    assert export_tagged(df, path) == 2
    back = TG.read_tagged(spark, path, feature_width=4)
    got = sorted((list(r["label"]), list(r["features"])) for r in back.where("reason is null").collect())
    assert got == sorted((list(a), list(b)) for a, b in rows[:2])
    assert all(r["file_name"].startswith("part-") for r in back.collect())


def test_wide_vectors_are_written_whole_and_read_back(spark):
    vector = F.concat(F.array_repeat(F.lit(-0.1350273), 5000), F.array(F.lit(2e-5), F.lit(-0.0), F.lit(3e7), F.col("id").cast("double")))
    rows = spark.range(3).select(F.when(F.col("id") < 2, vector.cast("array<float>")).alias("v"))
    lines = rows.select(TG.named_line({"v": F.col("v")}).alias("line"))
    assert lines.where("line is null").count() == 1
    assert TG.named_vectors(lines, ["v"]).exceptAll(rows).count() == 0
