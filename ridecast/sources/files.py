"""Writers and readers for Parquet tables and delimited part files."""

from __future__ import annotations

import logging

from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridecast.session import is_inside

log = logging.getLogger("ridecast")


def refuse_inside(output: str, inputs: list[str]) -> None:
    """Raise when ``output`` lies inside (or equals) one of the input folders."""
    for src in inputs:
        if src and is_inside(output, src):
            raise ValueError(f"output {output!r} lies inside input {src!r}")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite", label: str = "rows_written") -> int:
    """Write ``df`` as Parquet and return the number of rows written.

    The count is observed while the write runs, so no second pass is needed.
    """
    obs = Observation(label)
    w = df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    n = int(obs.get["n"])
    log.info("wrote %d rows to %s", n, path)
    return n


def fill_up_parts(folder: str, n_files: int) -> None:
    """Add empty text files until ``folder`` holds ``n_files`` part files; Spark writes none for an empty partition."""
    store, inner = fs.FileSystem.from_uri(folder)
    parts = [f for f in store.get_file_info(fs.FileSelector(inner)) if f.base_name.startswith("part-")]
    for number in range(len(parts), n_files):
        store.open_output_stream(f"{inner}/part-empty-{number:05d}.txt").close()


def write_csv_parts(df: DataFrame, path: str, inputs: list[str] = (), sep: str = ",",
                    null_value: str = "") -> int:
    """Overwrite ``path`` with headerless delimited part files; returns rows written."""
    refuse_inside(path, list(inputs))
    obs = Observation("csv_rows_written")
    (df.observe(obs, F.count(F.lit(1)).alias("n"))
       .write.mode("overwrite")
       .option("header", False).option("sep", sep).option("nullValue", null_value)
       .option("emptyValue", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))
    return int(obs.get["n"])


def write_marked_csv(df: DataFrame, path: str, measures: list[str], na: str = "NA", error: str = "ERROR",
                     line_sep: str = "\n", inputs: list[str] = ()) -> int:
    """Write a headed CSV where each measure cell reads ``na`` when missing and ``error`` when unparseable.

    The two tokens keep a missing reading apart from a broken one, which a
    plain null would merge. Other columns are written as they are; returns rows written.
    """
    from ridecast.functions.numbers import marked_number

    refuse_inside(path, list(inputs))
    marked = df.withColumns({c: marked_number(c, na, error) for c in measures})
    obs = Observation("marked_rows_written")
    (marked.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite")
     .option("header", True).option("lineSep", line_sep)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return int(obs.get["n"])


def read_positional(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headerless delimited files as positional string columns ``_c0 .. _cN``."""
    return (spark.read.option("header", False).option("sep", sep)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE").csv(path))


def read_delimited(spark: SparkSession, path, schema=None, sep: str = ",",
                   encoding: str = "UTF-8", header: bool = True) -> DataFrame:
    """Headed delimited files, as text columns unless a schema is declared.

    With a schema the header names are checked against it (``enforceSchema``
    off), so a file with reordered or renamed columns fails instead of being
    read by position.
    """
    r = (spark.read.option("header", header).option("sep", sep).option("encoding", encoding)
         .option("multiLine", False))
    if schema is not None:
        r = r.schema(schema).option("enforceSchema", False).option("mode", "FAILFAST")
    return r.csv(path)


def with_source_path(df: DataFrame, keep: bool = True, name: str = "source_path") -> DataFrame:
    """Keep each row's file of origin as a column (or leave the table as it is)."""
    return df.withColumn(name, F.col("_metadata.file_path")) if keep else df
