"""The streaming scorer equals batch scoring, also across a restart from its checkpoint."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from ridecast.operators import mlp
from ridecast.plans.scoring import score_requests
from ridecast.streaming.scoring import STREAM_COLUMNS, run_until_caught_up

# Lists and request bodies are invented for the test.
LISTS = [("time_bucket", 0, "12AM-2AM"), ("time_bucket", 1, "2AM-4AM"), ("day", 0, "Sun"),
         ("station_id", 0, "67.0"), ("station_id", 1, "36.0")]


def body(bucket, station, t):
    return ('{"time_bucket": "%s", "day": "Sun", "station_id": "%s", "dry_bulb_temp": %s, '
            '"relative_humidity": 0.5, "hourly_wind_speed": 0.25}' % (bucket, station, t))


def write_requests(path, rows):
    base = dt.datetime(2024, 1, 1)
    table = pa.table({
        "request_id": pa.array([r[0] for r in rows], pa.int64()),
        "sent_at": pa.array([base + dt.timedelta(minutes=r[0]) for r in rows], pa.timestamp("us")),
        "received_at": pa.array([base + dt.timedelta(minutes=r[0] + r[1]) for r in rows], pa.timestamp("us")),
        "body": pa.array([r[2] for r in rows], pa.string()),
    })
    pq.write_table(table, path)


def bag(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_stream_equals_batch_across_a_restart(spark, scratch):
    src = os.path.join(scratch, "incoming")
    os.makedirs(src)
    first = [(1, 0, body("12AM-2AM", "67.0", 0.1)), (2, 0, body("2AM-4AM", "36.0", 0.9)),
             (2, 300, body("2AM-4AM", "36.0", 0.9)), (3, 5, '{"broken": ')]
    second = [(4, 2000, body("2AM-4AM", "99.0", 0.3)), (5, 1, body("12AM-2AM", "36.0", -0.5)),
              (1, 0, body("12AM-2AM", "67.0", 0.1))]
    lists = spark.createDataFrame(LISTS, "feature string, position int, value string")
    net = mlp.glorot_network([2 + 1 + 3 + 2, 4, 1], seed=6).astype(np.float32)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "checkpoint")

    write_requests(os.path.join(src, "a.parquet"), first)
    out = run_until_caught_up(spark, src, lists, net, sink, ckpt)
    assert out.count() == len(first)

    write_requests(os.path.join(src, "b.parquet"), second)
    run_until_caught_up(spark, src, lists, net, sink, ckpt)
    out = run_until_caught_up(spark, src, lists, net, sink, ckpt)

    batch = score_requests(spark, spark.read.parquet(src), lists, net).select(*STREAM_COLUMNS)
    assert out.count() == len(first) + len(second)
    assert bag(out.collect()) == bag(batch.collect())
