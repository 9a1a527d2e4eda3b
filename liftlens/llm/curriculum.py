"""Mixing sources to target weights that change over the training run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlens.llm.frames import running_totals, word_count

#: A schedule lists (time, weight) knots; time runs from 0 to 1 over the training, weights in between are linear.
Schedule = Sequence[tuple[float, float]]
#: Default schedules, dealt to the sources in code-point order, again and again. Their mean weights are 5, 2 and 1:
#: the first kind leads early on, the others gain towards the end.
SCHEDULES: tuple[Schedule, ...] = (
    ((0.0, 6.0), (1.0, 4.0)),
    ((0.0, 1.5), (0.5, 2.0), (1.0, 2.5)),
    ((0.0, 0.5), (1.0, 1.5)),
)
#: No source, and so no document, is taken more often than this.
MOST_REPEATS = 3


def _segments(schedule: Schedule) -> list[tuple[float, float, float, float, float]]:
    """(start, weight there, slope, demand before, demand within) of each linear piece."""
    pieces, before = [], 0.0
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:], strict=False):
        within = (w0 + w1) / 2 * (t1 - t0)
        pieces.append((t0, w0, (w1 - w0) / (t1 - t0), before, within))
        before += within
    return pieces


def _as_literal(schedule: Schedule) -> Column:
    names = ("start", "weight", "slope", "before", "within")
    return F.array(*(F.struct(*(F.lit(float(v)).alias(n) for n, v in zip(names, s, strict=True))) for s in _segments(schedule)))


def source_targets(sizes: DataFrame, schedules: Sequence[Schedule], most_repeats: int) -> DataFrame:
    """Words each source should give: shares by mean weight, none above ``most_repeats`` times its size.

    What capped sources leave is shared among the others by weight until none is above its cap. Sorted by cap per unit
    of weight, the capped sources come first, so running sums find them without iterating. One row per source: the
    windows here hold the list of sources, not documents.
    """
    means = [sum(s[4] for s in _segments(x)) for x in schedules]
    kind = F.pmod(F.row_number().over(Window.orderBy("_source")) - 1, F.lit(len(schedules))) + 1
    ranked = sizes.withColumn("_kind", kind.cast("int"))
    ranked = ranked.withColumn("_weight", F.element_at(F.array(*map(F.lit, means)), F.col("_kind")))
    ranked = ranked.withColumn("_schedule", F.element_at(F.array(*map(_as_literal, schedules)), F.col("_kind")))
    ranked = ranked.withColumn("_cap", F.lit(float(most_repeats)) * F.col("source_size"))
    everything = Window.partitionBy(F.lit(1))
    up_to = Window.partitionBy(F.lit(1)).orderBy(F.col("_cap") / F.col("_weight"), "_source").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranked.withColumns({
        "_total": F.sum("source_size").over(everything).cast("double"),
        "_rest": F.sum("_weight").over(everything) - F.sum("_weight").over(up_to),
        "_used": F.sum("_cap").over(up_to),
    })
    capped = F.col("_used") + F.col("_cap") / F.col("_weight") * F.col("_rest") <= F.col("_total")
    ranked = ranked.withColumn("_capped", capped)
    left = F.col("_total") - F.sum(F.when(F.col("_capped"), F.col("_cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("_capped"), 0.0).otherwise(F.col("_weight"))).over(everything)
    target = F.when(F.col("_capped"), F.col("_cap")).otherwise(F.col("_weight") * left / F.nullif(open_weight, F.lit(0.0)))
    return ranked.select("_source", "source_size", F.least(target, F.col("_cap")).alias("target"), "_weight", "_schedule")


def _time_of(demand: Column, schedule: Column) -> Column:
    """The time by which a source's integrated weight reaches ``demand``: the inverse of a piecewise quadratic."""
    piece = F.try_element_at(F.filter(schedule, lambda s: s["before"] + s["within"] >= demand), F.lit(1))
    piece = F.coalesce(piece, F.element_at(schedule, F.lit(-1)))
    rest = F.greatest(demand - piece["before"], F.lit(0.0))
    root = F.sqrt(F.greatest(piece["weight"] * piece["weight"] + 2 * piece["slope"] * rest, F.lit(0.0)))
    return piece["start"] + F.coalesce(2 * rest / F.nullif(piece["weight"] + root, F.lit(0.0)), F.lit(0.0))


def mix_sources(documents: DataFrame, schedules: Sequence[Schedule] = SCHEDULES, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Lay documents out in training order so that sources follow their weight schedules.

    Needs ``doc_id``, ``source`` and ``text``; other columns are carried along. Documents of a source queue up in hash
    order and are read again from the start while its target lasts. The word at which a document's middle lies is
    turned into a training position between 0 and 1 by inverting the source's cumulative demand. Returns one row per
    time a document is read, sorted by ``position``, with ``size`` (words), ``source_size``, ``target`` (words wanted
    from its source), ``pass`` (from 0) and ``taken`` (words read of this document, repeats counted). A document that
    is not read has one row at the end, with null ``pass`` and ``position``.

    Null text has size 0 and null sources form a source of their own, last in order. Documents of size 0 take nothing.
    Equal rows are interchangeable. Result columns replace columns of the same name.
    """
    source = F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))
    docs = documents.withColumns({"size": word_count("text"), "_source": source, "_hash": F.xxhash64("doc_id", "text")})
    docs = docs.drop("source_size", "target", "pass", "position", "taken", "row_index", "size_before")
    targets = source_targets(docs.groupBy("_source").agg(F.sum("size").alias("source_size")), schedules, most_repeats)
    queued = running_totals(docs, "_source", F.col("_hash"), ["size"]).join(F.broadcast(targets), "_source")
    middle = F.col("size_before") + F.col("size") / 2
    passes = F.ceil((F.col("target") - middle) / F.nullif(F.col("source_size"), F.lit(0)))
    queued = queued.withColumn("_passes", F.least(F.greatest(F.coalesce(passes, F.lit(0)), F.lit(0)), F.lit(most_repeats)).cast("int"))
    queued = queued.withColumn("taken", F.col("size") * F.col("_passes"))
    read = queued.withColumn("pass", F.explode_outer(F.when(F.col("_passes") > 0, F.sequence(F.lit(0), F.col("_passes") - 1))))
    demand = (F.col("pass") * F.col("source_size") + middle) / F.nullif(F.col("target"), F.lit(0.0)) * F.col("_weight")
    placed = read.withColumn("position", F.when(F.col("pass").isNotNull(), _time_of(demand, F.col("_schedule"))))
    placed = placed.orderBy(F.col("position").asc_nulls_last(), "_hash")
    return placed.drop("_source", "_hash", "_passes", "_weight", "_schedule", "row_index", "size_before")
