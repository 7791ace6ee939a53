"""Mix sources to target weights by a hash threshold per source, without sorting.

Every row has a fixed hash.  A source keeps the rows whose hash lies below its
threshold, so a larger budget keeps all that a smaller one kept.  Thresholds
come from histograms: sizes are summed by source and leading hash digit, the
digit where the budget runs out is found, and only that bucket's rows are
summed again by their next digit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.session import workspace

WORD = r"[^\x20\x09-\x0D]+"
DIGIT_BITS = 10
DIGITS = 3


def source_targets(sizes: DataFrame, weights: list[int], most_repeats: int) -> DataFrame:
    """Share the total of ``sizes`` (source, size) among sources by weight.

    Sources in code-point order, null last, take ``weights`` in turn.  No target
    exceeds ``most_repeats`` times the source's own size; what that leaves over
    is shared again by weight.  Works on one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(by_cap) + F.col("weight")
    left = F.sum("source_size").over(everything) - F.sum("cap").over(by_cap) + F.col("cap")
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
        .withColumn("cap", F.col("source_size") * most_repeats)
        # Once sources are filled in order of cap per weight, the level is highest where filling stops.
        .withColumn("level", left / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def _digit(level: int):
    return F.shiftright("hash", DIGIT_BITS * (DIGITS - 1 - level)).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))


def mixing_thresholds(rows: DataFrame, weights: list[int], most_repeats: int = 3) -> DataFrame:
    """One row per source of ``rows`` (source, size, hash): its target, whole repeats and hash threshold.

    A row is taken ``repeats`` times, and once more if its hash is below
    ``threshold``.  ``rows`` is read a few times; pass a checkpointed table.
    """
    share = F.col("target") / F.col("source_size")
    plan = (
        source_targets(rows, weights, most_repeats)
        .withColumn("repeats", F.coalesce(F.floor(share), F.lit(0)).cast("int"))
        .withColumn("rest", F.col("target") - F.col("repeats") * F.col("source_size"))
        .withColumn("threshold", F.lit(0).cast("long"))
        .checkpoint()
    )
    for level in range(DIGITS):
        edge = plan.select(F.col("source").alias("_source"), F.col("threshold").alias("_edge"), F.col("rest").alias("_rest"))
        inside = F.shiftright("hash", DIGIT_BITS * (DIGITS - level)) == F.col("_edge")
        buckets = (
            rows.join(edge, F.col("source").eqNullSafe(F.col("_source")) & inside)
            .groupBy("_source", "_rest", _digit(level).alias("_digit"))
            .agg(F.sum("size").alias("_size"))
        )
        upto = F.sum("_size").over(Window.partitionBy("_source").orderBy("_digit"))
        found = (
            buckets.withColumn("_upto", upto)
            .groupBy("_source")
            .agg(
                F.min(F.when(F.col("_upto") > F.col("_rest"), F.struct("_digit", "_upto", "_size"))).alias("_bucket"),
            )
        )
        bucket = F.col("_bucket")
        before = bucket["_upto"] - bucket["_size"]
        # Where nothing is left to fill, no further row may come once more, not even one without words.
        digit = F.coalesce(F.when(F.col("rest") > 0, bucket["_digit"]), F.lit(0))
        threshold = F.col("threshold") * (1 << DIGIT_BITS) + digit
        rest = F.when(F.col("rest") > 0, F.col("rest") - F.coalesce(before, F.lit(0))).otherwise(0.0)
        if level == DIGITS - 1:
            # The last bucket is a few rows; take it if that comes nearer to the target.
            threshold = threshold + F.coalesce((rest * 2 > bucket["_size"]).cast("int"), F.lit(0))
        plan = (
            plan.join(found, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("source", "source_size", "target", "repeats", rest.alias("rest"), threshold.cast("long").alias("threshold"))
            .checkpoint()
        )
    return plan.drop("rest")


def _sized(documents: DataFrame) -> DataFrame:
    """Size in words, and a hash of id and text that repeats only with both."""
    mask = F.lit((1 << DIGIT_BITS * DIGITS) - 1)
    return documents.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").bitwiseAND(mask).alias("hash"),
    )


def _times(rows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``rows`` (source, hash) with the thresholds' columns and how many times each row is taken."""
    once_more = (F.col("hash") < F.col("threshold")).cast("int")
    thresholds = thresholds.withColumnRenamed("source", "_source")
    return rows.join(thresholds, F.col("source").eqNullSafe(F.col("_source"))).withColumn("times", F.col("repeats") + once_more)


def mix_documents(documents: DataFrame, weights: list[int], most_repeats: int = 3) -> DataFrame:
    """The documents of the mix, each as often as its source's target asks; columns as given.

    Sizes are words.  Null or empty texts have size 0 and follow their hash like
    any other row.  Sources of no words give no rows.
    """
    workspace(documents.sparkSession)
    thresholds = mixing_thresholds(_sized(documents).checkpoint(), weights, most_repeats)
    mask = F.lit((1 << DIGIT_BITS * DIGITS) - 1)
    kept = documents.select(F.struct("*").alias("_row"), "source", F.xxhash64("doc_id", "text").bitwiseAND(mask).alias("hash"))
    return (
        _times(kept, thresholds)
        .where("times > 0")
        .select("_row", F.explode(F.sequence(F.lit(1), "times")))
        .select("_row.*")
    )


def document_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target.

    Sources weigh 1, 2 and 3 in turn, and no document is taken more than 3 times.
    """
    workspace(spark)
    rows = _sized(spark.read.parquet(f"{root}/documents.parquet")).checkpoint()
    return _times(rows, mixing_thresholds(rows, [1, 2, 3])).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source"
    )
