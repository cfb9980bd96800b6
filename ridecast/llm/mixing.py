"""Mixing text sources to target weights without sorting the documents.

Every document gets a 36-bit number from the hash of its id. A source's share of
the mix is the set of documents below one threshold, so a larger budget always
contains a smaller one and reruns agree. The threshold comes from histograms:
sum the words by source and the number's first 12 bits, find the bucket where
the running total crosses the budget, and split only that bucket by the next 12
bits, twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.llm.tables import stage

WORD = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++"
WEIGHTS = (3, 1, 2)
LEVELS = (24, 12, 0)


def word_count(text: Column) -> Column:
    """Number of words in a text (runs without space or the controls 0x09 to 0x0D); 0 for null."""
    marks = F.rtrim(F.regexp_replace(text, WORD, "x"), F.lit(" \t\n\x0b\f\r"))
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Target size of each source: ``source, source_size, target``.

    ``sizes`` has a row per source with its ``source_size``. Sources in the order
    of their names, null last, take the ``weights`` in turn. Together they get
    ``share`` times the size of everything. A source that would pass ``repeats``
    times its own size stops there, and the others share the excess by weight.
    The common level at which nobody is above the stop is the largest of the
    levels reached by letting the sources with the smallest stop per weight
    fill up one after the other. The table has one row per source, so its
    ordering fits one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_stop = Window.orderBy("stop_per_weight", "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    levels = (sizes.withColumn("place", F.row_number().over(by_name) - 1)
              .withColumn("weight", weight)
              .withColumn("stop", F.col("source_size") * repeats)
              .withColumn("stop_per_weight", F.col("stop") / F.col("weight"))
              .withColumn("full", F.sum("stop").over(by_stop.rowsBetween(Window.unboundedPreceding, 0)) - F.col("stop"))
              .withColumn("open", F.sum("weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("all_sizes", F.sum("source_size").over(by_stop.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    level = F.max((F.col("all_sizes") * F.lit(share) - F.col("full")) / F.col("open")).over(
        by_stop.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "source_size", F.least(F.col("stop").cast("double"), level * F.col("weight")).alias("target"))


def _refine(documents: DataFrame, budgets: DataFrame, shift: int) -> DataFrame:
    """Narrow each source's threshold by 12 bits.

    ``budgets`` holds per source the bits fixed so far (``bits``) and the words
    still to take inside that bucket (``need``). The result fixes 12 more.
    """
    inside = documents.join(budgets.where("need > 0"), documents["source"].eqNullSafe(budgets["source"])
                            & (F.shiftright("number", shift + 12) == F.col("bits"))).drop(budgets["source"])
    histogram = inside.groupBy("source", F.shiftright("number", shift).alias("bucket")).agg(F.sum("size").alias("words"), F.first("need").alias("need"))
    running = Window.partitionBy("source").orderBy("bucket")
    crossed = (histogram.withColumn("total", F.sum("words").over(running))
               .where("total >= need AND total - words < need")
               .select("source", F.col("bucket").alias("bits"), (F.col("need") - F.col("total") + F.col("words")).alias("need"), "words"))
    return stage(crossed, "mix-thresholds")


def mix_to_weights(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5) -> DataFrame:
    """How often each document enters a mix whose sources follow ``weights``.

    Returns ``doc_id, size, source_size, target, copies, taken`` with a row per
    row of ``docs`` (``doc_id, text, source``): the words of the text and of its
    source, the source's target (see ``source_targets``), and how often the mix
    takes the document (0, 1 or 2 times) and so how many words. A source whose
    target passes its size is taken whole once, and the documents below its
    threshold once more. The last bucket is taken if that brings the source
    nearer to its target. Rows that share an id share their fate, null ids
    too. A null text or source is valid: size 0, and a source of its own.
    """
    number = F.shiftrightunsigned(F.xxhash64("doc_id"), 28)
    sized = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), number.alias("number")), "mix-sizes")
    targets = stage(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share), "mix-targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    targets = targets.withColumn("whole", whole)
    found = targets.select("source", F.lit(0).cast("long").alias("bits"), (F.col("target") - F.col("whole") * F.col("source_size")).alias("need"))
    for shift in LEVELS:
        found = _refine(sized, found, shift)
    limits = found.select(F.col("source").alias("of"), (F.col("bits") + (F.col("need") * 2 >= F.col("words")).cast("long")).alias("limit"))
    plan = stage(targets.join(limits, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "mix-plan").withColumnRenamed("source", "of")
    copies = F.col("whole") + F.coalesce(F.col("number") < F.col("limit"), F.lit(False)).cast("int")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))
