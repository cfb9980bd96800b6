"""Example jobs: fitted lists, labelled one-hot vectors, tagged text export and import, part files."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridecast.operators import encoding as E
from ridecast.operators import mlp
from ridecast.operators import weather as W
from ridecast.operators.demand import FEATURE_COLUMNS
from ridecast.operators.scaling import apply_array_standardizer, fit_array_standardizer
from ridecast.operators.windows import numbered_copies, row_identity
from ridecast.plans.features import (DEMAND_FEATURES_SQL, feature_table, load_inputs, split_features,
                                    staged_feature_table)
from ridecast.session import new_work_dir, read_table
from ridecast.sources import models
from ridecast.sources import tagged as TG
from ridecast.sources.files import (fill_up_parts, read_positional, refuse_inside, with_source_path, write_csv_parts, write_marked_csv,
                                   write_parquet)

log = logging.getLogger("ridecast")

BATCH_SIZE = 10_000
BATCH_SEED = 7

# Vector entries that the rows of one file of encoded rows stand for: 16 MB as numbers.
VALUES_PER_FILE = 4_000_000

# Ordered lists fitted from the feature table.
FIT_VOCABULARIES_SQL = f"""
WITH f AS ({DEMAND_FEATURES_SQL}),
p AS (SELECT DISTINCT period AS value FROM f WHERE period IS NOT NULL),
d AS (SELECT DISTINCT weekday AS value FROM f WHERE weekday IS NOT NULL),
s AS (SELECT DISTINCT station_id FROM f WHERE station_id IS NOT NULL)
SELECT 'period' AS feature, value,
       CAST(row_number() OVER (ORDER BY CAST(regexp_extract(value, '^([0-9]+)', 1) AS INTEGER) % 12
            + CASE WHEN regexp_extract(value, '^[0-9]+(AM|PM)', 1) = 'PM' THEN 12 ELSE 0 END) - 1 AS INTEGER) AS idx
FROM p
UNION ALL
SELECT 'weekday', value,
       CAST(row_number() OVER (ORDER BY list_position(['Sun','Mon','Tue','Wed','Thu','Fri','Sat'], value)) - 1 AS INTEGER)
FROM d
UNION ALL
SELECT 'station_id', CAST(station_id AS VARCHAR), CAST(row_number() OVER (ORDER BY station_id) - 1 AS INTEGER) FROM s
"""

# Each distinct demand value as a class with a one-hot array.
ONE_HOT_DEMAND_LABEL_SQL = f"""
WITH f AS ({DEMAND_FEATURES_SQL}),
c AS (SELECT DISTINCT demand FROM f WHERE demand IS NOT NULL),
r AS (SELECT demand, CAST(row_number() OVER (ORDER BY demand) - 1 AS INTEGER) AS class_idx, count(*) OVER () AS n FROM c)
SELECT demand, class_idx,
       list_transform(range(0, n), lambda i: CAST(CASE WHEN i = class_idx THEN 1 ELSE 0 END AS INTEGER)) AS one_hot
FROM r
"""

# Hourly weather with NA and ERROR tokens for missing and erroneous measures.
_MARK = """CASE WHEN {c} IS NULL OR trim({c}) = '' THEN 'NA'
            WHEN NOT regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?') THEN 'ERROR'
            ELSE CAST(CAST(trim({c}) AS DOUBLE) AS VARCHAR) END"""
WRITE_MARKED_WEATHER_SQL = f"""
SELECT date, {_MARK.format(c='hourlydrybulbtempf')} AS temp, {_MARK.format(c='hourlyrelativehumidity')} AS humidity,
       {_MARK.format(c='hourlywindspeed')} AS wind
FROM weather_readings WHERE reporttpye = 'FM-15'
"""


# ---------------------------------------------------------------- fitted lists and vectors


def fit_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered period, weekday and station lists fitted from the feature table, stored for scoring."""
    vocab = E.fit_vocabulary(feature_table(spark, data_dir))
    path = new_work_dir(spark, "vocabulary")
    models.save_vocabulary(vocab, path)
    log.info("fitted lists stored in %s", path)
    return models.load_vocabulary(spark, path)


ENCODED_COLUMNS = ["demand", "p_slot", "d_slot", "s_slot", "n_temp", "n_humidity", "n_wind"]


def encode_with_vocabulary(features: DataFrame, vocab: DataFrame) -> tuple[DataFrame, E.Layout]:
    """Feature rows with their within-feature slots ``p_slot``, ``d_slot``, ``s_slot`` in the fitted lists."""
    slots = E.fitted_slots(vocab)
    layout = E.layout_of(slots)
    enc = E.attach_slots(features, slots, F.col("period"), F.col("weekday"), F.col("station_id"),
                         entries=layout.entries)
    return enc, layout


def vectors_of(encoded: DataFrame, layout: E.Layout) -> DataFrame:
    """Add ``label`` = [demand] and the one-hot ``features`` vector to encoded rows.

    A null station sets no station slot; a null measure stays null in the vector.
    """
    vec = E.dense_vector(layout, F.col("p_slot"), F.col("d_slot"), F.col("s_slot"),
                         F.col("n_temp"), F.col("n_humidity"), F.col("n_wind"))
    return encoded.withColumn("label", F.array(F.col("demand").cast("float"))).withColumn("features", vec)


def labelled_vectors(features: DataFrame, vocab: DataFrame) -> tuple[DataFrame, E.Layout]:
    """Feature rows with ``label`` = [demand] and a one-hot ``features`` vector in the fitted layout."""
    enc, layout = encode_with_vocabulary(features, vocab)
    return vectors_of(enc, layout), layout


def export_tagged(vectors: DataFrame, path: str) -> int:
    """Write rows whose vectors hold no null as tagged text lines; returns lines written."""
    lines = vectors.select(TG.tagged_line(F.col("label"), F.col("features")).alias("value"))
    return _write_lines(lines, path)


def export_encoded(encoded: DataFrame, layout: E.Layout, path: str) -> int:
    """Write encoded rows as tagged text straight from their slots; rows with a null measure are left out."""
    line = TG.one_hot_line(F.col("demand"), layout.periods, layout.days, layout.stations,
                           F.col("p_slot"), F.col("d_slot"), F.col("s_slot"),
                           F.col("n_temp"), F.col("n_humidity"), F.col("n_wind"))
    return _write_lines(encoded.select(line.alias("value")), path)


def _write_lines(lines: DataFrame, path: str, compression: str = "none") -> int:
    obs = Observation("tagged_lines")
    # Lines are counted before the filter, which would otherwise move below the select and write each line twice.
    (lines.observe(obs, F.count("value").alias("n")).where(F.col("value").isNotNull())
     .write.mode("overwrite").text(path, compression=compression))
    return int(obs.get["n"])


def stage_encoded(spark: SparkSession, features: DataFrame, vocab: DataFrame, path: str,
                  extra: list[str] = ()) -> tuple[DataFrame, E.Layout]:
    """Encode feature rows with the lists and write the compact encoded rows once, cutting lineage.

    Encoded rows are small, but the vectors made from them aren't. So they are
    dealt to files by the size of the vectors, and many tasks can make these.
    """
    enc, layout = encode_with_vocabulary(features, vocab)
    n_files = max(1, math.ceil(features.count() * layout.width / VALUES_PER_FILE))
    write_parquet(enc.select(*extra, *ENCODED_COLUMNS).repartition(n_files), path)
    return spark.read.parquet(path), layout


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled one-hot vectors of every feature row; rows without a null measure are exported as text."""
    root = new_work_dir(spark, "training_examples")
    features = staged_feature_table(spark, data_dir, root)
    vocab = E.fit_vocabulary(features)
    models.save_vocabulary(vocab, root)
    vocab = models.load_vocabulary(spark, root)
    encoded, layout = stage_encoded(spark, features, vocab, f"{root}/encoded")
    n = export_encoded(encoded, layout, f"{root}/tagged")
    log.info("exported %d tagged lines to %s/tagged", n, root)
    return vectors_of(encoded, layout).select("label", "features")


def raw_and_standardized_examples(spark: SparkSession, data_dir: str,
                                  names: tuple[str, str, str, str] = ("labels", "features", "rawlabels", "rawfeatures")) -> DataFrame:
    """Each example's standardized and raw label and vector, written on one tagged line and read back.

    ``names`` are the fields of the line: standardized label and vector, then the
    raw ones. The means and deviations are stored, to undo the scaling later.
    """
    root = new_work_dir(spark, "named_examples")
    features = staged_feature_table(spark, data_dir, root)
    encoded, layout = stage_encoded(spark, features.dropna(subset=["n_temp", "n_humidity", "n_wind"]),
                                    E.fit_vocabulary(features), f"{root}/encoded")
    vectors = vectors_of(encoded, layout)
    scaled, statistics = {}, []
    for column in ("label", "features"):
        mean, std = fit_array_standardizer(vectors, column)
        statistics.append((column, mean, std))
        vectors = apply_array_standardizer(vectors, column, mean, std, f"z_{column}")
        scaled[column] = (F.col(f"z_{column}") if std else F.transform(f"z_{column}", lambda v: F.lit(0.0))).cast("array<float>")
    write_parquet(spark.createDataFrame(statistics, "name string, mean double, std double"), f"{root}/statistics")
    columns = [scaled["label"], scaled["features"], F.col("label"), F.col("features")]
    n = _write_lines(vectors.select(TG.named_line(dict(zip(names, columns))).alias("value")), f"{root}/tagged", "gzip")
    log.info("exported %d lines with raw and standardized vectors to %s/tagged", n, root)
    return TG.named_vectors(spark.read.text(f"{root}/tagged"), list(names), "value")


def one_hot_demand_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct demand value as a class in ascending order, with its one-hot array."""
    classes, n = E.one_hot_classes(feature_table(spark, data_dir), "demand")
    one_hot = F.transform(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)),
                          lambda i: F.when(i == F.col("class_idx"), 1).otherwise(0).cast("int"))
    return classes.select("demand", "class_idx", one_hot.alias("one_hot"))


def export_train_test_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode both splits with lists fitted on the training rows and export each as tagged text."""
    readings, trips = load_inputs(spark, data_dir)
    stacked, stats, _ = split_features(readings, trips)
    root = new_work_dir(spark, "train_test_examples")
    write_parquet(stacked, f"{root}/features", partition_by=["split"])
    stacked = spark.read.parquet(f"{root}/features")
    vocab = E.fit_vocabulary(stacked.where(F.col("split") == "train"))
    models.save_vocabulary(vocab, root)
    vocab = models.load_vocabulary(spark, root)
    encoded, layout = stage_encoded(spark, stacked, vocab, f"{root}/encoded", extra=["split"])
    for split in ("train", "test"):
        export_encoded(encoded.where(F.col("split") == split), layout, f"{root}/{split}_tagged")
    log.info("train and test tagged text written under %s", root)
    return vectors_of(encoded, layout).select("split", "label", "features")


# ---------------------------------------------------------------- reading tagged text


def declared_width(spark: SparkSession, data_dir: str) -> int:
    """Feature width declared by the supplied lists: one slot per list row plus the three measures."""
    return read_table(spark, data_dir, "category_lists").count() + 3


def parsed_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable example line parsed, with ``reason`` null for valid lines and a stable row key."""
    lines = read_table(spark, data_dir, "example_lines").select(
        "file_name", "line", F.xxhash64(*row_identity()).alias("row_key"))
    return TG.parse_tagged(TG.readable_lines(lines), declared_width(spark, data_dir))


def read_tagged_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid tagged lines as label and feature vectors; invalid lines are quarantined with a reason."""
    parsed = parsed_examples(spark, data_dir).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine")))
    root = new_work_dir(spark, "tagged_examples")
    write_parquet(parsed.select("file_name", "line", "row_key", "label", "features", "reason", "status"),
                  root, partition_by=["status"])
    log.info("parsed examples written to %s (status=valid / status=quarantine)", root)
    return spark.read.parquet(f"{root}/status=valid").select("file_name", "label", "features")


def valid_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid parsed example rows (lazy, no side output)."""
    return parsed_examples(spark, data_dir).where(F.col("reason").isNull())


def predict_example_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model's prediction for every valid example line."""
    net = mlp.load_network(read_table(spark, data_dir, "model_weights"))
    predict = mlp.vector_predictor(spark, net)
    ex = valid_examples(spark, data_dir)
    return ex.select("file_name", F.col("label")[0].cast("double").alias("label"),
                     predict(F.col("features")).alias("raw_prediction"))


def standardize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of example vectors with one mean and population deviation; the pair is stored."""
    root = new_work_dir(spark, "standardizer")
    write_parquet(valid_examples(spark, data_dir).select("file_name", "label", "features"), f"{root}/examples")
    ex = spark.read.parquet(f"{root}/examples")
    mean, std = fit_array_standardizer(ex, "features")
    write_parquet(spark.createDataFrame([(mean, std)], "mean double, std double"), f"{root}/statistics")
    log.info("standardizer mean=%s std=%s stored in %s", mean, std, root)
    z = apply_array_standardizer(ex, "features", mean, std, "z_features")
    return z.select("file_name", F.col("label")[0].cast("double").alias("label"), "z_features")


def batch_ids(df: DataFrame, n_rows: int, batch_size: int, seed: int, key: str = "row_key") -> DataFrame:
    """Add ``batch_id`` in 0..B-1, B = max(1, ceil(N / batch_size)), from a seeded hash of a stable key."""
    b = max(1, math.ceil(n_rows / batch_size))
    return df.withColumn("batch_id", F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(b)).cast("bigint"))


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per seeded minibatch of about 10,000 valid examples."""
    ex = valid_examples(spark, data_dir)
    n = ex.count()
    rows, key = numbered_copies(ex.select("file_name", "line"))
    return (batch_ids(rows.withColumn("row_key", F.xxhash64(*key)), n, BATCH_SIZE, BATCH_SEED).groupBy("batch_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


# ---------------------------------------------------------------- part files


def compact_lines(lines: DataFrame, output: str, n_files: int = 1, inputs: list[str] = (),
                  input_pattern: str | None = None) -> DataFrame:
    """Write every line of the data files (not markers) into exactly ``n_files`` text files.

    Refuses an output inside an input folder or matching the input pattern.
    """
    import fnmatch

    refuse_inside(output, list(inputs))
    if input_pattern and fnmatch.fnmatch(output.rstrip("/").split("/")[-1], input_pattern):
        raise ValueError(f"output {output!r} matches the input pattern {input_pattern!r}")
    data = lines.where(~F.col("file_name").startswith("_")).select(F.col("line").alias("value"))
    data.repartition(n_files).write.mode("overwrite").text(output)
    fill_up_parts(output, n_files)
    return data.sparkSession.read.text(output).select(F.col("value").alias("line"))


def compact_example_parts(spark: SparkSession, data_dir: str, n_files: int = 8) -> DataFrame:
    """Merge the example part files into ``n_files`` text files, one per writing task, skipping the marker file."""
    lines = read_table(spark, data_dir, "example_lines")
    out = new_work_dir(spark, "compacted_examples")
    return compact_lines(lines, out, n_files, inputs=[data_dir], input_pattern="part-*")


def export_feature_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table as headerless CSV parts, read them back by position, reconcile counts."""
    f = feature_table(spark, data_dir).select(*FEATURE_COLUMNS)
    out = new_work_dir(spark, "feature_parts")
    written = write_csv_parts(f, out, inputs=[data_dir])
    back = read_positional(spark, out)
    n_read = back.count()
    log.info("feature parts: %d written, %d read back from %s", written, n_read, out)
    return spark.createDataFrame([(written, n_read, written == n_read)],
                                 "rows_written bigint, rows_read bigint, counts_match boolean")


POSITIONAL_SCHEMA = "_c0 string, _c1 string, _c2 string, _c3 string, _c4 string, _c5 string, _c6 string, " \
                    "_corrupt_record string"


def restore_features(positional: DataFrame) -> DataFrame:
    """Positional text columns to the typed feature table, with a ``reason`` for lines that do not convert."""
    def integer(c):
        d = F.col(c).try_cast("decimal(38,6)")
        return F.when(d == F.floor(d), d.cast("bigint"))

    typed = positional.select(
        F.col("_c0").alias("period"), F.col("_c1").alias("weekday"),
        *[F.col(c).try_cast("double").alias(n) for c, n in (("_c2", "n_temp"), ("_c3", "n_humidity"), ("_c4", "n_wind"))],
        integer("_c5").alias("station_id"), integer("_c6").alias("demand"),
        "_c2", "_c3", "_c4", "_c5", "_c6", "_corrupt_record", *[c for c in positional.columns if c == "source_path"])
    bad = F.col("_corrupt_record").isNotNull()
    for raw, name in (("_c2", "n_temp"), ("_c3", "n_humidity"), ("_c4", "n_wind"), ("_c5", "station_id"),
                      ("_c6", "demand")):
        bad = bad | (F.col(raw).isNotNull() & F.col(name).isNull())
    return typed.withColumn("reason", F.when(bad, F.lit("unconvertible")))


def read_feature_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature table as part files, then restore names and types from the positional text.

    Lines with other than seven fields or unconvertible text go to a set-aside folder, with their file of origin.
    """
    f = feature_table(spark, data_dir).select(*FEATURE_COLUMNS)
    root = new_work_dir(spark, "feature_parts")
    write_csv_parts(f, f"{root}/parts", inputs=[data_dir])
    positional = (spark.read.schema(POSITIONAL_SCHEMA).option("header", False)
                  .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                  .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
                  .csv(f"{root}/parts"))
    restored = restore_features(with_source_path(positional))
    write_parquet(restored, f"{root}/restored", partition_by=None)
    back = spark.read.parquet(f"{root}/restored")
    set_aside = back.where(F.col("reason").isNotNull())
    write_parquet(set_aside, f"{root}/set_aside")
    return back.where(F.col("reason").isNull()).select(*FEATURE_COLUMNS)


def write_marked_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather with NA for missing and ERROR for erroneous measure cells, also written as CSV."""
    raw = W.hourly_reports(read_table(spark, data_dir, "weather_readings"))
    table = raw.select("date", F.col("hourlydrybulbtempf").alias("temp"),
                       F.col("hourlyrelativehumidity").alias("humidity"), F.col("hourlywindspeed").alias("wind"))
    out = new_work_dir(spark, "marked_weather")
    n = write_marked_csv(table, out, ["temp", "humidity", "wind"], inputs=[data_dir])
    log.info("marked weather: %d rows written to %s", n, out)
    return (spark.read.schema("date string, temp string, humidity string, wind string")
            .option("header", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(out))
