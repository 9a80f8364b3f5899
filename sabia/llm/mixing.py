"""Mix sources to target weights along a training run.

Every source has a weight schedule over training time 0 to 1. Its integral is
the source's demand for words up to a time; inverting it turns a document's
place in its source's word stream into a training position. Sorting documents
by position (Spark's range partitioning) gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sabia.llm.common import WORD, saved

# Weights of the sources in order of their names, repeated for further sources.
WEIGHTS = (5.0, 2.0, 1.0)
# How far each of these weights rises over the run: from (1 - r) to (1 + r) times it.
RAMPS = (-0.5, 0.0, 0.5)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   ramps: tuple[float, ...] = RAMPS, max_repeats: int = 3) -> DataFrame:
    """Each source's target in words: its weighted share of all words, capped.

    ``sizes`` has ``source, source_size``. A target stops at ``max_repeats``
    times its source's size; the excess is shared again by weight until none
    is above. With sources sorted by cap per weight, the capped ones come
    first, so running sums find the common level in one pass. The table has
    one row a source.
    """
    pick = lambda values: F.element_at(
        F.array(*map(F.lit, values)), ((F.col("place") - 1) % len(values) + 1).cast("int"))
    ranked = sizes.withColumn("place", F.row_number().over(
        Window.orderBy(F.asc_nulls_last("source")))) \
        .withColumn("weight", pick(weights)).withColumn("ramp", pick(ramps)) \
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(Window.partitionBy())
             - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levels = ranked.withColumn("level", level) \
        .withColumn("free", F.col("level") * F.col("weight") < F.col("cap"))
    common = F.min(F.when(F.col("free"), F.struct(F.col("cap") / F.col("weight"), "place",
                                                  "level"))).over(Window.partitionBy())["level"]
    return levels.withColumn("common", common).select(
        "source", "source_size", "ramp",
        F.least("cap", F.coalesce(F.col("common") * F.col("weight"), "cap")).alias("target"))


def training_time(share: Column, ramp: Column) -> Column:
    """When a source has delivered ``share`` of its words: its demand curve inverted.

    A weight that runs straight from ``1 - ramp`` to ``1 + ramp`` has delivered
    ``(1 - ramp) t + ramp t^2`` by time ``t``. Words past the whole demand
    (``share`` above 1) come after the run, at a time above 1.
    """
    start = 1 - ramp
    return 2 * share / (start + F.sqrt(F.greatest(F.lit(0.0), start * start + 4 * ramp * share)))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                ramps: tuple[float, ...] = RAMPS, max_repeats: int = 3,
                buckets: int = 4096) -> DataFrame:
    """How often, and when, each document is read in a run with the weighted mix.

    Returns ``doc_id, size, source, source_size, target, passes, taken,
    first_position, positions`` for every row, sorted by ``first_position``.
    Size is the number of words (null text: 0). Each source is read in a fixed
    random order, over and over, as fast as its weight asks at the time.
    ``positions`` are the times (0 to 1) at which the document's turn comes
    within the run; ``passes`` counts them and ``taken`` is ``passes * size``.
    Whole documents are taken, so a source ends near its target. Documents
    without words take part with no pass, and have a null ``first_position``,
    as have documents that aren't taken; these rows come last. A null source is
    a source of its own. Rows that repeat a ``doc_id`` count each. Extra columns
    aren't read.

    A source's running total is built from sums of ``buckets`` hashed slices,
    so that no task sorts a whole source. Slices don't change the totals.
    """
    return _turns(docs, weights, ramps, max_repeats, buckets).select(
        "doc_id", "size", "source", "source_size", "target",
        F.size("positions").cast("long").alias("passes"),
        (F.size("positions") * F.col("size")).alias("taken"),
        F.get("positions", F.lit(0)).alias("first_position"), "positions") \
        .orderBy(F.asc_nulls_last("first_position"), "doc_id")


def _turns(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
           ramps: tuple[float, ...] = RAMPS, max_repeats: int = 3,
           buckets: int = 4096) -> DataFrame:
    """``doc_id, size, source, source_size, target, positions`` of ``mix_sources``, unsorted."""
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select("doc_id", "source",
                             F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
                             F.xxhash64("doc_id").alias("draw"))
                 .withColumn("slice", F.pmod("draw", F.lit(buckets))))
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    offsets = slices.withColumn("offset", F.sum("slice_size").over(
        Window.partitionBy("source").orderBy("slice")) - F.col("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size")
                                                          .alias("source_size")),
                             weights, ramps, max_repeats)
    # One row for each source and slice at most, with the source's target.
    plan = offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(
        F.col("t.source"))).select("o.source", "slice", "offset", "source_size", "ramp", "target")
    inside = Window.partitionBy("source", "slice").orderBy("draw", "doc_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("before", F.sum("size").over(inside) - F.col("size")).alias("r") \
        .join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source"))
              & (F.col("r.slice") == F.col("p.slice"))) \
        .select("doc_id", "size", "r.source", "source_size", "target", "ramp",
                (F.col("offset") + F.col("before") + F.col("size") / 2).alias("middle"))
    # Each pass goes on where the one before has ended in the source's word stream.
    turns = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda k: training_time(
        F.try_divide(F.col("middle") + k * F.col("source_size"), F.col("target")), F.col("ramp")))
    whole = F.floor(F.try_divide("target", "source_size"))
    placed = saved(placed.withColumn("positions", F.when(
        F.col("size") > 0, F.filter(turns, lambda at: at <= 1)).otherwise(F.array().cast("array<double>")))
        .select("doc_id", "size", "source", "source_size", "target", "positions",
                (F.col("target") - whole * F.col("source_size")).alias("left"),
                ((F.col("size") > 0) & (F.size("positions") > whole)).alias("again")))
    swaps = _closest_swaps(placed)
    # A document that joins the last pass is read at the end of the run.
    swapped = F.when(F.col("again"), F.slice("positions", F.lit(1), F.size("positions") - 1)) \
        .otherwise(F.array_append("positions", F.lit(1.0)))
    return placed.alias("p").join(swaps.alias("s"), F.col("p.source").eqNullSafe(
        F.col("s.source")) & F.col("p.doc_id").eqNullSafe(F.col("s.swap_id")), "left") \
        .select("doc_id", "size", "p.source", "source_size", "target", F.when(
            F.col("swap") & (F.col("size") > 0), swapped).otherwise(F.col("positions"))
            .alias("positions"))


def _closest_swaps(placed: DataFrame) -> DataFrame:
    """For each source the one document to add to, or leave out of, its last pass.

    The last pass ends up to half a document off its target. The document
    whose size is nearest to that gap closes most of it. One row a source at
    most: ``source, swap_id, swap``.
    """
    gaps = placed.groupBy("source").agg(
        (F.first("left") - F.sum(F.when(F.col("again"), F.col("size")).otherwise(0)))
        .alias("gap"))
    off = F.abs(F.col("size") - F.abs("gap"))
    return placed.alias("p").join(gaps.alias("g"), F.col("p.source").eqNullSafe(
        F.col("g.source"))) \
        .where((F.col("size") > 0) & (F.col("left") > 0)
               & (F.col("again") == (F.col("gap") < 0)) & (off < F.abs("gap"))) \
        .groupBy("p.source").agg(F.min(F.struct(off.alias("off"), "doc_id"))["doc_id"]
                                 .alias("swap_id")) \
        .withColumn("swap", F.lit(True))


def training_order(docs: DataFrame, **mix) -> DataFrame:
    """The documents as a run reads them: one row a pass, sorted by ``position``.

    Keeps every column of ``docs`` and adds ``position`` (0 to 1); a column of
    that name is replaced. Takes the parameters of ``mix_sources``. Rows that
    repeat a ``doc_id`` are read once each, with that document's passes.
    """
    reads = _turns(docs, **mix).where(F.size("positions") > 0) \
        .dropDuplicates(["doc_id"]) \
        .select(F.col("doc_id").alias("id"), F.explode("positions").alias("at"))
    # Packed into one column, the documents' own columns can't clash with these.
    rows = docs.select(F.struct("*").alias("row"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != "position"]
    return rows.join(reads, F.col("row")["doc_id"].eqNullSafe(F.col("id"))) \
        .select(*kept, F.col("at").alias("position")).orderBy("position", "doc_id")
