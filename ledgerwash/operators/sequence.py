"""Ordinal positions within large groups without sending a group to one task.

A plain window ``partitionBy(file).orderBy(line)`` sorts a whole file in a
single task, so one huge file stalls the stage.  ``exclusive_offsets`` computes
the same running sums in two levels: a block-level prefix over small per-block
totals, plus a prefix inside blocks of at most ``block_size`` order values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZE = 4096


def exclusive_offsets(
    df: DataFrame,
    group: list[str],
    order: str | list[str],
    weight: Column | str,
    out: str = "offset",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over rows of the same group that come
    before this row in ``order`` (ties broken arbitrarily).  Blocks are cut
    on the first order column, which must be an integer position."""
    order = [order] if isinstance(order, str) else list(order)
    w = F.col(weight) if isinstance(weight, str) else weight
    b = df.withColumn("_blk", F.floor(F.col(order[0]) / block_size)).withColumn("_w", w.cast("bigint"))
    totals = b.groupBy(*group, "_blk").agg(F.sum("_w").alias("_bw"))
    before = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*group, "_blk", F.coalesce(F.sum("_bw").over(before), F.lit(0)).alias("_boff"))
    inner = Window.partitionBy(*group, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_ioff", F.coalesce(F.sum("_w").over(inner), F.lit(0)))
    # Sort-merge on (group, block): b is already partitioned that way by the
    # inner window, so only the small block totals move, at any data size.
    return (
        b.join(totals.hint("merge"), [*group, "_blk"], "inner")
        .withColumn(out, (F.col("_boff") + F.col("_ioff")).cast("bigint"))
        .drop("_blk", "_w", "_bw", "_boff", "_ioff")
    )


def row_positions(rows: DataFrame, number: str) -> DataFrame:
    """Add ``position``, 0 for the first row, from a stored column of ``monotonically_increasing_id``.

    Only one count per task that wrote the rows goes through a single task.
    """
    task = F.shiftright(F.col(number), 33)
    counts = rows.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("_task", before.alias("_before"))
    placed = rows.withColumn("_task", task).join(starts, "_task")
    return placed.withColumn("position", F.col("_before") + F.col(number).bitwiseAND(F.lit((1 << 33) - 1))).drop("_task", "_before")
