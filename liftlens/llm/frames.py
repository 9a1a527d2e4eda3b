"""DataFrame helpers that several training-data operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlens.session import new_run_dir

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: Each group is cut into this many cells of its hash order, so that no task has to hold or sort a whole group.
CELLS = 4096


def word_count(text: str) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the cluster's shared folder and read it back.

    Later steps start from the files: a lost executor costs no recomputation, and columns are pruned on reading.
    """
    folder = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def _drawn(key: str, share: Column) -> Column:
    """Whether a hash of the key falls into ``share`` of its range: the same rows on every run."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < F.floor(share * (1 << 30))


def bounded_sample(frame: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows (all, if there are fewer), chosen by a hash of the key."""
    return frame.where(_drawn(key, F.lit(min(1.0, rows / max(1, frame.count())))))


def sample_of_each(frame: DataFrame, group: str, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each group (all, if it has fewer), chosen by a hash of the key.

    The rows are read twice, however many groups there are. The groups must be few enough to copy to every task.
    """
    shares = frame.groupBy(group).agg(F.least(F.lit(1.0), F.lit(float(rows)) / F.count(F.lit(1))).alias("_share"))
    return frame.join(F.broadcast(shares), group).where(_drawn(key, F.col("_share"))).drop("_share")


def running_totals(frame: DataFrame, group: str, order: Column, sums: Sequence[str]) -> DataFrame:
    """Number the rows of each group and total some columns over the rows before each row.

    ``order`` must be a hash (long): rows are taken in its unsigned order. A group is cut into `CELLS` equal ranges of
    it; the totals of the cells are added up first, and only the rows of one cell are sorted together. ``group`` must
    not be null. Adds ``row_index`` (from 0) and ``<column>_before`` for each summed column.
    """
    cell = F.shiftrightunsigned(order, 64 - (CELLS.bit_length() - 1))
    rows = frame.withColumn("_order", order).withColumn("_cell", cell)
    whole = {"row_index": F.count(F.lit(1)), **{f"{c}_before": F.sum(c) for c in sums}}
    cells = rows.groupBy(group, "_cell").agg(*(v.alias(f"_{k}") for k, v in whole.items()))
    earlier = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select(group, "_cell", *(F.coalesce(F.sum(f"_{k}").over(earlier), F.lit(0)).alias(f"_{k}") for k in whole))
    within = Window.partitionBy(group, "_cell").orderBy(F.col("_order"), *sums).rowsBetween(Window.unboundedPreceding, -1)
    local = {k: F.coalesce(v.over(within), F.lit(0)) for k, v in whole.items()}
    numbered = rows.withColumns(local).join(offsets, [group, "_cell"])
    return numbered.withColumns({k: F.col(k) + F.col(f"_{k}") for k in whole}).drop("_cell", "_order", *(f"_{k}" for k in whole))


