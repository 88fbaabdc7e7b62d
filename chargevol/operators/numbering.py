"""Contiguous line numbers in a global order, without a single-task window.

A window over the whole table would pull every row into one task.  Instead
the rows are range-partitioned and sorted, each row gets Spark's
monotonically increasing id (partition index in the upper bits, position in
the lower bits), and the per-partition row counts, one small row per
partition, give every partition its starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargevol.session import stage

_POSITION_BITS = 33


def with_line_numbers(
    df: DataFrame, order: Sequence[Column | str], name: str = "line_no", start: int = 1
) -> DataFrame:
    """Add ``name``: 1-based (or ``start``-based) position of each row in ``order``."""
    return numbered_rows(stage(with_row_ids(df, order), "numbered"), name, start)


def with_row_ids(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Rows sorted in ``order`` with increasing ids, to be stored before they are numbered."""
    return df.orderBy(*order).withColumn("__row_id", F.monotonically_increasing_id())


def numbered_rows(ordered: DataFrame, name: str = "line_no", start: int = 1) -> DataFrame:
    """Line numbers from the stored rows of :func:`with_row_ids`, which are read twice."""
    part = F.shiftright(F.col("__row_id"), _POSITION_BITS)
    counts = ordered.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
    offsets = counts.select(
        "__part",
        (F.sum("__rows").over(Window.orderBy("__part")) - F.col("__rows")).alias("__offset"),
    )
    # One row per partition of ``ordered``: bounded by the partition count.
    numbered = ordered.join(F.broadcast(offsets), part == F.col("__part"))
    position = F.col("__row_id") - F.shiftleft(F.col("__part"), _POSITION_BITS)
    return numbered.select(
        *[F.col(c) for c in ordered.columns if c != "__row_id"],
        (F.col("__offset") + position + F.lit(start)).cast("long").alias(name),
    )
