"""Departments whose daily volume moves to another level within a month and stays there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargevol.functions.dates import month_start_of_label

LEAST_DAYS = 7


def median(values: Column) -> Column:
    """The middle of an array of numbers, the mean of the middle two if their number is even."""
    ordered, size = F.array_sort(values), F.size(values)
    low, high = (F.element_at(ordered, ((size + extra) / 2).cast("int")) for extra in (1, 2))
    return (low + high) / 2


def spread(values: Column, middle: Column) -> Column:
    """The distances of all values from ``middle`` together."""
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + F.abs(x - middle))


def level_shifts(rows: DataFrame, batch_label: str, least_days: int = LEAST_DAYS) -> DataFrame:
    """``dep_id, shift_day, level_before, level_after`` of departments with a lasting shift.

    ``rows`` has ``dep_id``, ``day`` (a date) and ``volume``.  Days of the label's month without rows have volume 0;
    rows of other months are left out.  The month is cut where both parts keep closest to their own medians, with
    ``least_days`` or more on both sides.  A cut is a shift if it at least halves the distances from the median.
    Each department is a single row of daily volumes, so all cuts are tried without another shuffle.
    """
    start = month_start_of_label(F.lit(batch_label))
    days = F.day(F.last_day(start))
    own = rows.where(F.trunc("day", "month") == start)
    series = own.groupBy("dep_id", F.day("day").alias("at")).agg(F.sum("volume").cast("double").alias("volume"))
    series = series.groupBy("dep_id").agg(F.map_from_entries(F.collect_list(F.struct("at", "volume"))).alias("by_day"))
    series = series.select("dep_id", F.transform(
        F.sequence(F.lit(1), days), lambda d: F.coalesce(F.element_at("by_day", d), F.lit(0.0))
    ).alias("volumes"))

    cuts = series.select("dep_id", "volumes", F.explode(F.sequence(F.lit(least_days + 1), days - least_days + 1)).alias("cut"))
    cuts = cuts.withColumns({
        "before": F.slice("volumes", F.lit(1), F.col("cut") - 1),
        "after": F.slice("volumes", F.col("cut"), F.size("volumes") - F.col("cut") + 1),
    })
    cuts = cuts.withColumns({"level_before": median(F.col("before")), "level_after": median(F.col("after")),
                             "level": median(F.col("volumes"))})
    parts = spread(F.col("before"), F.col("level_before")) + spread(F.col("after"), F.col("level_after"))
    cuts = cuts.select("dep_id", "cut", "level_before", "level_after", parts.alias("parts"),
                       spread(F.col("volumes"), F.col("level")).alias("whole"))
    best = cuts.groupBy("dep_id").agg(F.min(F.struct("parts", "cut", "level_before", "level_after", "whole")).alias("best"))
    return best.where("2 * best.parts < best.whole").select(
        "dep_id", F.date_add(start, F.col("best.cut") - 1).alias("shift_day"), "best.level_before", "best.level_after"
    )
