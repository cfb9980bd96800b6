"""Streaming job: score the request table as a stream into a checkpointed sink."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ridecast.operators import mlp
from ridecast.session import new_work_dir, read_table
from ridecast.streaming.scoring import run_until_caught_up

# Request files per micro-batch: a large backlog is scored in several bounded batches.
MAX_FILES_PER_TRIGGER = 1000
REQUESTS = "score_requests"


def score_request_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Score the request files as a stream; each request is kept beside its response.

    The request table's files are the stream source; lists and weights are
    fixed. The sink and its checkpoint live in ``work_dir``; a call with the same
    folder goes on where the last one stopped. Without it each call starts anew
    in the shared work area.
    """
    lists = read_table(spark, data_dir, "category_lists")
    net = mlp.load_network(read_table(spark, data_dir, "model_weights"))
    root = work_dir or new_work_dir(spark, "request_stream")
    source, pattern = os.path.join(data_dir, f"{REQUESTS}.parquet"), None
    if any(name.endswith(f"/{REQUESTS}.parquet") for name in read_table(spark, data_dir, REQUESTS).inputFiles()):
        source, pattern = data_dir, f"{REQUESTS}.parquet"  # a stream reads folders, so the table's name picks the file
    return run_until_caught_up(spark, source, lists, net, f"{root}/sink", f"{root}/checkpoint",
                               max_files_per_trigger=MAX_FILES_PER_TRIGGER, file_pattern=pattern)
