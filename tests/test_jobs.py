"""Jobs without a SQL statement of their result, checked against brute-force versions and their laws."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridecast.operators import mlp
from ridecast.operators.training import SgdSettings
from ridecast.plans import examples, features, fleet, profiles, reports, scoring, training, trips
from ridecast.session import read_table


def table(spark, data_dir, name):
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def parse_line(line: str, width: int):
    """A plain-Python reading of one tagged line: (label, features) or None when it is not valid."""
    m = re.fullmatch(r"\|label((?: [^ |]+)+) \|features((?: [^ |]+)+) ?", line)
    if not m:
        return None
    lab, feat = m.group(1).split(" ")[1:], m.group(2).split(" ")[1:]
    number = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
    if not all(number.fullmatch(t) for t in lab + feat) or len(lab) != 1 or len(feat) != width:
        return None
    return float(np.float32(lab[0])), [float(np.float32(t)) for t in feat]


@pytest.fixture(scope="module")
def brute_examples(spark, odd_dir):
    width = table(spark, odd_dir, "category_lists").count() + 3
    out = []
    for r in table(spark, odd_dir, "example_lines").collect():
        if r["file_name"].startswith("_") or r["line"].strip() == "":
            continue
        parsed = parse_line(r["line"], width)
        if parsed is not None:
            out.append((r["file_name"], parsed[0], parsed[1]))
    return out


def test_read_tagged_examples_equals_a_plain_parse(spark, odd_dir, brute_examples):
    got = Counter((r["file_name"], r["label"][0], tuple(r["features"]))
                  for r in examples.read_tagged_examples(spark, odd_dir).collect())
    want = Counter((f, lab, tuple(v)) for f, lab, v in brute_examples)
    assert got == want and sum(want.values()) > 0


def test_predictions_equal_a_local_forward_pass(spark, odd_dir, brute_examples):
    net = mlp.load_network(table(spark, odd_dir, "model_weights")).astype(np.float32)
    got = sorted((r["file_name"], r["label"], r["raw_prediction"])
                 for r in examples.predict_example_vectors(spark, odd_dir).collect())
    X = np.array([v for _, _, v in brute_examples], dtype=np.float32)
    y = mlp.forward(net, X)[:, 0]
    want = sorted((f, lab, float(p)) for (f, lab, _), p in zip(brute_examples, y))
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert np.allclose([g[2] for g in got], [w[2] for w in want], rtol=1e-5, atol=1e-5)


def test_standardized_vectors_use_one_population_deviation(spark, odd_dir, brute_examples):
    values = np.array([x for _, _, v in brute_examples for x in v], dtype=np.float64)
    mean, std = values.mean(), values.std()
    got = examples.standardize_vectors(spark, odd_dir).collect()
    assert len(got) == len(brute_examples)
    z = np.array([x for r in got for x in r["z_features"]])
    assert abs(z.mean()) < 1e-9 and abs(z.std() - 1.0) < 1e-9
    first = sorted(got, key=lambda r: (r["file_name"], r["label"], tuple(r["z_features"])))[0]
    raw = sorted(brute_examples, key=lambda e: (e[0], e[1], tuple((x - mean) / std for x in e[2])))[0]
    assert np.allclose(first["z_features"], [(x - mean) / std for x in raw[2]])


def test_batches_cover_every_valid_row(spark, odd_dir, brute_examples):
    out = examples.assign_batches(spark, odd_dir).collect()
    n = len(brute_examples)
    assert sum(r["rows"] for r in out) == n
    assert {r["batch_id"] for r in out} <= set(range(max(1, math.ceil(n / 10000))))


def test_compaction_keeps_every_data_line(spark, odd_dir):
    want = Counter(r["line"] for r in table(spark, odd_dir, "example_lines").collect()
                   if not r["file_name"].startswith("_"))
    got = Counter(r["line"] for r in examples.compact_example_parts(spark, odd_dir).collect())
    assert got == want


def test_feature_parts_reconcile(spark, small_dir):
    r = examples.export_feature_parts(spark, small_dir).first()
    assert r["counts_match"] and r["rows_written"] == features.feature_table(spark, small_dir).count()


def test_feature_histograms_count_every_value(spark, small_dir):
    f = features.feature_table(spark, small_dir)
    h = profiles.feature_histograms(spark, small_dir).collect()
    for c in ("n_temp", "n_humidity", "n_wind", "demand"):
        bins = sorted((r for r in h if r["column_name"] == c), key=lambda r: r["bin"])
        assert [r["bin"] for r in bins] == [1, 2, 3, 4, 5, 6]
        assert sum(r["rows"] for r in bins) == f.where(F.col(c).isNotNull()).count()


def test_bucket_keys_read_back(spark, small_dir):
    periods = {r["bucket_key"]: r["period"] for r in trips.period_from_bucket_key(spark, small_dir).collect()}
    days = {r["bucket_key"]: r["weekday"] for r in trips.weekday_from_bucket_key(spark, small_dir).collect()}
    assert periods.keys() == days.keys()
    for key, period in periods.items():
        assert key.endswith(" " + period)
        assert days[key] in ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def test_train_and_test_splits(spark, data_root):
    # The smallest scale spans two weeks of one month, which leaves no training month.
    data_dir = f"{data_root}/sf0.01"
    out = features.train_test_features(spark, data_dir)
    splits = Counter(r["split"] for r in out.select("split").collect())
    whole = features.feature_table(spark, data_dir).count()
    assert set(splits) <= {"train", "test"} and splits["train"] > 0
    assert sum(splits.values()) <= whole + splits["test"]
    train = out.where("split = 'train'").agg(*[F.min(c) for c in ("n_temp", "n_humidity", "n_wind")],
                                              *[F.max(c) for c in ("n_temp", "n_humidity", "n_wind")]).first()
    assert all(v is None or -1e-9 <= v <= 1 + 1e-9 for v in train)


def test_model_evaluation_equals_its_report(spark, small_dir):
    rep = scoring.prediction_report(spark, small_dir).collect()
    ev = scoring.evaluate_demand_model(spark, small_dir).first()
    e = np.array([r["raw_prediction"] - r["demand"] for r in rep])
    assert ev["n"] == len(rep)
    assert ev["mse"] == pytest.approx(float(np.mean(e * e)))
    assert ev["mae"] == pytest.approx(float(np.mean(np.abs(e))))
    assert ev["rmse"] == pytest.approx(math.sqrt(ev["mse"]))
    assert all(r["prediction"] == math.ceil(r["raw_prediction"]) for r in rep)


def test_request_outcomes_cover_every_request(spark, odd_dir):
    summary = {r["outcome"]: r["requests"] for r in scoring.request_error_summary(spark, odd_dir).collect()}
    batch = scoring.score_request_batch(spark, odd_dir)
    assert sum(summary.values()) == table(spark, odd_dir, "score_requests").count() == batch.count()
    assert summary.get("ok", 0) == batch.where("error is null").count()


def test_regressor_beats_the_mean(spark, small_dir):
    weights = training.fit_demand_regressor(spark, small_dir)
    layers = Counter(r["layer"] for r in weights.select("layer").collect())
    lists = examples.fit_vocabularies(spark, small_dir).count()
    width = lists + 3
    assert layers == {1: 100 * width + 100, 2: 10100, 3: 10100, 4: 101}
    net = mlp.load_network(weights)
    assert all(np.isfinite(a).all() for a in net.A + net.b)
    vecs = examples.training_examples(spark, small_dir).collect()
    X = np.array([r["features"] for r in vecs if all(v is not None for v in r["features"])], dtype=np.float32)
    y = np.array([r["label"][0] for r in vecs if all(v is not None for v in r["features"])])
    pred = mlp.forward(net.astype(np.float32), X)[:, 0]
    assert np.mean((pred - y) ** 2) < np.var(y)


def test_validation_history_without_a_training_month_is_empty(spark, small_dir):
    assert training.validation_history(spark, small_dir).count() == 0


def test_validation_history_rows(spark, data_root):
    rows = training.validation_history(spark, f"{data_root}/sf0.01").orderBy("epoch").collect()
    assert [r["epoch"] for r in rows] == list(range(1, 11))
    assert [r["samples_seen"] for r in rows] == [50000 * e for e in range(1, 11)]
    for r in rows:
        assert all(math.isfinite(v) and v >= 0 for v in (r["train_loss"], r["val_mse"], r["val_mae"], r["val_rmse"]))
        assert r["val_mae"] <= r["val_rmse"] + 1e-12


def test_count_classifier_laws(spark, small_dir):
    out = training.fit_count_classifier(spark, small_dir).collect()
    n = features.feature_table(spark, small_dir).where(
        "n_temp is not null and n_humidity is not null and n_wind is not null").count()
    assert sum(r["support"] for r in out) == n and sum(r["predicted"] for r in out) == n
    assert sorted(r["class_idx"] for r in out) == list(range(len(out)))
    assert [r["demand"] for r in sorted(out, key=lambda r: r["class_idx"])] == sorted(r["demand"] for r in out)
    # The wrong rows are at least those by which the counts differ, and no more than the most common class leaves.
    assert sum(abs(r["support"] - r["predicted"]) for r in out) / 2 <= n - max(r["support"] for r in out)


def test_running_demand_ends_at_each_stations_total(spark, small_dir):
    run = reports.running_station_demand(spark, small_dir)
    last = run.groupBy("start_station_id").agg(F.max("cumulative_trips").alias("c"), F.sum("trips").alias("t"))
    assert last.where("c <> t").count() == 0


def test_request_stream_equals_batch_scoring(spark, odd_dir):
    from ridecast.plans import streams
    from ridecast.streaming.scoring import STREAM_COLUMNS

    streamed = streams.score_request_stream(spark, odd_dir).select(*STREAM_COLUMNS)
    lists = table(spark, odd_dir, "category_lists")
    net = mlp.load_network(table(spark, odd_dir, "model_weights"))
    batch = scoring.score_requests(spark, table(spark, odd_dir, "score_requests"), lists, net).select(*STREAM_COLUMNS)
    key = lambda r: repr(tuple(r))
    assert sorted(map(tuple, streamed.collect()), key=key) == sorted(map(tuple, batch.collect()), key=key)


def test_approximate_duration_quantiles_are_within_one_percent_of_rank(spark, small_dir):
    values = np.sort(np.array([r[0] for r in table(spark, small_dir, "trip_log").select("tripduration").collect()
                               if r[0] is not None]))
    n = len(values)
    for r in profiles.duration_quantiles_approx(spark, small_dir).collect():
        lo = np.searchsorted(values, r["value"], side="left")
        hi = np.searchsorted(values, r["value"], side="right")
        assert hi > lo
        target = r["p"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_encoded_requests_set_the_first_matching_slots(spark, odd_dir):
    lists = table(spark, odd_dir, "category_lists").distinct().collect()
    by_feature = {}
    for r in sorted(lists, key=lambda r: (r["feature"], r["position"])):
        by_feature.setdefault(r["feature"], []).append(r["value"])
    periods, days, stations = by_feature["time_bucket"], by_feature["day"], by_feature["station_id"]
    width = len(periods) + len(days) + 3 + len(stations)
    parsed = {r["request_id"]: r for r in scoring.parse_score_requests(spark, odd_dir).collect()}
    out = scoring.encode_score_requests(spark, odd_dir).collect()
    assert out
    for r in out[:200]:
        f = r["features"]
        assert len(f) == width
        hot = [i for i, v in enumerate(f) if v == 1.0 and not (len(periods) + len(days) <= i < len(periods) + len(days) + 3)]
        assert hot[0] < len(periods) and periods[hot[0]] in {p["time_bucket"] for p in parsed.values()}
        assert len(periods) <= hot[1] < len(periods) + len(days)
        assert len(hot) == 3


def test_train_and_test_exports_share_one_width(spark, data_root):
    out = examples.export_train_test_examples(spark, f"{data_root}/sf0.01")
    widths = {(r["split"], r["w"]) for r in out.select("split", F.size("features").alias("w")).distinct().collect()}
    assert {s for s, _ in widths} == {"train", "test"}
    assert len({w for _, w in widths}) == 1
    assert all(r["label"][0] >= 1 for r in out.limit(100).collect())


def test_model_round_trip_keeps_every_weight(spark, small_dir):
    got = scoring.model_round_trip(spark, small_dir)
    raw = table(spark, small_dir, "model_weights")
    key = lambda r: (r[0], r[1], -1 if r[2] is None else r[2], r[3])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(
        map(tuple, raw.select("layer", "out_unit", "in_unit", "weight").collect()), key=key)


def test_loss_moving_average_follows_full_windows_of_the_loss(spark, small_dir):
    short = SgdSettings(hidden=(4,), batch_size=500, epoch_size=1000, epochs=3)
    out = training.training_loss_moving_average(spark, small_dir, short, window=4).orderBy("step").collect()
    assert [r["step"] for r in out] == [4, 5, 6]
    assert all(0 <= r["moving_loss"] < float("inf") for r in out)


def test_a_stopped_training_run_goes_on_from_its_last_checkpoint(spark, small_dir):
    short = SgdSettings(hidden=(4,), batch_size=500, epoch_size=1000, epochs=6)
    stopped = training.resume_regressor_training(spark, small_dir, short, samples=2000, stop_epoch=4).orderBy("epoch").collect()
    assert [(r["epoch"], r["samples_seen"], r["run"]) for r in stopped] == [(e, 1000 * e, 1 if e <= 2 else 2) for e in range(1, 7)]
    # Stopped in its first epoch, before any checkpoint, the second run does all the work.
    whole = training.resume_regressor_training(spark, small_dir, short, samples=2000, stop_epoch=1).orderBy("epoch").collect()
    assert {r["run"] for r in whole} == {2}
    assert all(abs(a["train_loss"] - b["train_loss"]) < 1e-6 for a, b in zip(stopped, whole))


def test_raw_and_standardized_vectors_return_from_one_line(spark, small_dir):
    rows = examples.raw_and_standardized_examples(spark, small_dir).collect()
    want = examples.training_examples(spark, small_dir).where("forall(features, v -> v is not null)")
    assert Counter((tuple(r["rawlabels"]), tuple(r["rawfeatures"])) for r in rows) == Counter(
        (tuple(r["label"]), tuple(r["features"])) for r in want.collect())
    for raw, scaled in (("rawlabels", "labels"), ("rawfeatures", "features")):
        values = np.array([r[raw] for r in rows], dtype="float64")
        assert np.allclose([r[scaled] for r in rows], (values - values.mean()) / values.std(), atol=1e-4)


def test_small_network_learns_trips_from_weather(spark, small_dir):
    out = training.fit_until_converged(spark, small_dir).orderBy("round").collect()
    assert out[-1]["loss"] < 0.95 * out[0]["loss"]
    assert out[-1]["loss"] < 0.0015 or out[-1]["steps"] == 10_000


def test_encoded_rows_are_dealt_by_the_size_of_their_vectors(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(examples, "VALUES_PER_FILE", 10_000)
    features = examples.staged_feature_table(spark, small_dir, scratch)
    encoded, layout = examples.stage_encoded(spark, features, examples.E.fit_vocabulary(features), f"{scratch}/encoded")
    assert len(encoded.inputFiles()) >= features.count() * layout.width // 10_000 > 1
    assert encoded.count() == features.count()


def test_trips_are_dealt_to_more_tasks_as_they_grow(spark, small_dir, monkeypatch):
    want = fleet.bike_relocations(spark, small_dir)
    monkeypatch.setattr(fleet, "TRIPS_PER_TASK", 100)
    found = fleet.bike_relocations(spark, small_dir)
    assert found.rdd.getNumPartitions() > read_table(spark, small_dir, "trip_log").count() // 100 - 1 > want.rdd.getNumPartitions()
    assert Counter(found.collect()) == Counter(want.collect())
