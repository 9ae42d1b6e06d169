"""Mixing sources to target weights by weighted fair queueing.

Every source offers its documents in a shuffled order, and may offer all of
them again up to a number of rounds. A copy's virtual finish time is the
source's words up to and including it, divided by the source's weight. Sorted
by that time, any stretch of the mix holds the sources in proportion to their
weights; a source that has run dry leaves its share to the others. The mix
ends at the word budget.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.llm.common import WORD, written
from geopulse.operators.joins import broadcast_if_bounded

# Slices of a source's shuffled order, and of virtual time; a slice is what one task sorts.
SLICES = 4096


def word_count(text: str | Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, rounds: int) -> DataFrame:
    """Weight, size and target of each source: columns ``_mix_source, _mix_weight, _mix_total, _mix_target``.

    Sources in code-point order, null last, take ``weights`` in turn. Together
    the targets are ``share`` of all words; none exceeds ``rounds`` times its
    source, and what is cut off goes to the others by weight. A source is one
    row here, so the unpartitioned windows see as many rows as there are sources.
    """
    totals = sizes.groupBy("_mix_source").agg(F.sum("_mix_size").alias("_mix_total"))
    place = F.row_number().over(Window.orderBy(F.col("_mix_source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    cap = F.col("_mix_total") * rounds
    # The common level at which min(cap, level * weight) sums to the budget: the
    # largest of the levels found by taking the sources that fill first as full.
    fills_first = Window.orderBy(cap / F.col("_mix_weight"), "_mix_source")
    full = fills_first.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("_mix_total").over(every) * share - F.coalesce(F.sum(cap).over(full), F.lit(0))
    open_weight = F.sum("_mix_weight").over(every) - F.coalesce(F.sum("_mix_weight").over(full), F.lit(0.0))
    return (totals.withColumn("_mix_weight", weight).withColumn("_mix_level", left / open_weight)
            .withColumn("_mix_level", F.max("_mix_level").over(every))
            .withColumn("_mix_target", F.least(cap.cast("double"), F.col("_mix_level") * F.col("_mix_weight")))
            .drop("_mix_level"))


def fair_mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
             weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, rounds: int = 2,
             seed: int = 11, size: Column | None = None) -> DataFrame:
    """All rows of ``docs`` with what the mix takes of them.

    Added columns: ``_mix_size`` (words, or ``size``), ``_mix_total`` and
    ``_mix_target`` (of the row's source), and ``_mix_times``, the virtual
    finish times of the copies that the mix holds (an empty array: none).
    ``sum(_mix_size * size(_mix_times))`` is at most ``share`` of all words and
    falls short of it by less than one document. A null source is a source of
    its own, a null or empty text has size 0, and rows that repeat are offered
    one by one. The order depends on ids and ``seed`` only, so reruns agree.
    """
    size = word_count(text_col) if size is None else size
    sized = docs.withColumns({"_mix_size": size, "_mix_source": F.col(source_col),
                              "_mix_order": F.xxhash64(F.lit(seed), F.col(id_col))})
    targets = written(source_targets(sized, weights, share, rounds)
                      .withColumn("_mix_number", F.xxhash64("_mix_source", F.col("_mix_source").isNull())),
                      "mix-targets")
    offered = (sized.join(broadcast_if_bounded(targets.withColumnRenamed("_mix_source", "_mix_same")),
                          F.col("_mix_source").eqNullSafe(F.col("_mix_same")))
               .drop("_mix_same", "_mix_source")
               .withColumn("_mix_slice", F.shiftrightunsigned("_mix_order", 52)))
    # Running words of a source: within a slice of its order, plus the slices before.
    slices = (offered.groupBy("_mix_number", "_mix_slice").agg(F.sum("_mix_size").alias("_mix_start"))
              .withColumn("_mix_start", F.coalesce(F.sum("_mix_start").over(
                  Window.partitionBy("_mix_number").orderBy("_mix_slice")
                  .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    within = (Window.partitionBy("_mix_number", "_mix_slice").orderBy("_mix_order", id_col, "_mix_size")
              .rowsBetween(Window.unboundedPreceding, 0))
    upto = F.col("_mix_start") + F.col("_mix_upto")
    timed = written(
        offered.withColumn("_mix_upto", F.sum("_mix_size").over(within))
        .join(slices, ["_mix_number", "_mix_slice"])
        .withColumn("_mix_times", F.transform(
            F.sequence(F.lit(0), F.lit(rounds - 1)),
            lambda r: (upto + r * F.col("_mix_total")) / F.col("_mix_weight")))
        .drop("_mix_number", "_mix_slice", "_mix_start", "_mix_upto", "_mix_weight"), "mix-times")
    last = last_taken(timed, share)
    taken = F.filter("_mix_times", lambda t: F.struct(t, F.col("_mix_order")) <= last)
    return timed.withColumn("_mix_times", taken).drop("_mix_order")


def last_taken(timed: DataFrame, share: float) -> Column:
    """(virtual time, order) of the last copy within the budget of the global order.

    Virtual time is cut into slices; their word counts tell the slice in which
    the budget ends, and only that slice is sorted.
    """
    copies = (timed.filter("_mix_size > 0")
              .select("_mix_size", "_mix_order", F.explode("_mix_times").alias("time")))
    total, end = timed.agg(F.sum("_mix_size"), F.max(F.element_at("_mix_times", -1))).first()
    if not total:
        return F.struct(F.lit(0.0), F.lit(-2**63))
    budget = total * share
    copies = copies.withColumn("slice", F.floor(F.col("time") / F.lit(end) * SLICES))
    running = 0
    for cut in copies.groupBy("slice").agg(F.sum("_mix_size").alias("words")).orderBy("slice").collect():
        if running + cut["words"] > budget:
            break
        running += cut["words"]
    order = Window.orderBy("time", "_mix_order").rangeBetween(Window.unboundedPreceding, 0)
    row = (copies.filter(F.col("slice") == cut["slice"])
           .withColumn("words", F.sum("_mix_size").over(order))
           .filter(F.col("words") <= budget - running)
           .agg(F.max(F.struct("time", "_mix_order")).alias("last")).first())["last"]
    if row is None:  # the budget ends before the slice's first copy, or with the last slice
        edge = cut["slice"] / SLICES * end
        return F.struct(F.lit(edge), F.lit(-2**63))
    return F.struct(F.lit(row["time"]), F.lit(row["_mix_order"]))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row per copy taken, sorted by virtual time.

    Takes the options of :func:`fair_mix`. Documents without words are left out.
    """
    return (fair_mix(docs, **options).filter("_mix_size > 0")
            .withColumn("_mix_time", F.explode("_mix_times")).orderBy("_mix_time").select(*docs.columns))


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, and its source's target."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    narrow = written(docs.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes")
    return fair_mix(narrow, size=F.col("size")).select(
        "doc_id", "size", F.col("_mix_total").alias("source_size"), F.col("_mix_target").alias("target"),
        (F.col("size") * F.size("_mix_times")).alias("taken"))
