"""Streaming scorer: requests arriving as files are scored and kept beside their responses.

The stream is stateless (each request is scored on its own against fixed
lists and weights), so no watermark or state store is needed. The Parquet
file sink with a checkpoint gives exactly-once output: a restarted query
resumes from the checkpoint and never writes a request twice or skips one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridecast.operators import mlp

REQUEST_SCHEMA = "request_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, body string"
STREAM_COLUMNS = ["request_id", "received_at", "body", "raw_prediction", "prediction", "response", "error"]


def scored_stream(spark: SparkSession, source: str, lists: DataFrame, net: mlp.Network,
                  max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """A streaming DataFrame of scored requests read from Parquet files in folder ``source``.

    ``file_pattern`` restricts the files taken from the folder (a glob on the file name).
    """
    from ridecast.plans.scoring import score_requests

    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    requests = reader.parquet(source)
    return score_requests(spark, requests, lists, net).select(*STREAM_COLUMNS)


def start_scoring(spark: SparkSession, source: str, lists: DataFrame, net: mlp.Network, sink: str,
                  checkpoint: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> StreamingQuery:
    """Start the scoring query appending to a Parquet sink with a checkpoint."""
    out = scored_stream(spark, source, lists, net, max_files_per_trigger, file_pattern)
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_until_caught_up(spark: SparkSession, source: str, lists: DataFrame, net: mlp.Network, sink: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        file_pattern: str | None = None) -> DataFrame:
    """Process everything that has arrived, stop, and return the sink contents."""
    q = start_scoring(spark, source, lists, net, sink, checkpoint, True, max_files_per_trigger, file_pattern)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return spark.read.schema(
        "request_id bigint, received_at timestamp_ntz, body string, raw_prediction double, prediction bigint, "
        "response string, error string").parquet(sink)
