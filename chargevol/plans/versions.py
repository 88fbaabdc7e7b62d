"""Charges by the charge-master version in force on their service day.

A charge master changes: codes get other billing codes or departments from some day on.
Rebuilding an old month with today's master would publish figures that never were right, so
each charge takes the latest version that isn't younger than its service day.

Each code's versions are turned into periods that follow one another.  A charge then finds its period
by a plain join on the code with a range condition, and the master is small enough to ship.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargevol.functions.dates import strict_upload_date, upload_date
from chargevol.operators.lookups import bounded_broadcast

VERSION_COLUMNS = ("charge_desc", "department_code", "general_cpt4_code")


def version_periods(versions: DataFrame) -> DataFrame:
    """Per code: what holds from ``starts`` until before ``ends``, and its ``outcome``.

    ``versions`` has ``charge_code``, ``effective_date`` and the :data:`VERSION_COLUMNS`.  Versions that share a
    day all hold.  Every code also has a period before its first version, and a row for charges without a day;
    neither has a version.
    """
    known = versions.select("charge_code", "effective_date", *VERSION_COLUMNS).dropna(subset=["charge_code", "effective_date"])
    days = known.select("charge_code", F.col("effective_date").alias("starts")).distinct().withColumn(
        "ends", F.lead("starts").over(Window.partitionBy("charge_code").orderBy("starts"))
    )
    held = known.distinct().withColumn("starts", F.col("effective_date")).join(days, ["charge_code", "starts"])
    held = held.withColumn("outcome", F.lit("matched"))
    nothing = [F.lit(None).cast(known.schema[c].dataType).alias(c) for c in ("effective_date", *VERSION_COLUMNS)]
    first = known.groupBy("charge_code").agg(F.min("effective_date").alias("ends"))
    no_day = F.lit(None).cast("date").alias("starts")
    early = first.select("charge_code", no_day, "ends", *nothing, F.lit("before_first_version").alias("outcome"))
    undated = first.select("charge_code", no_day, no_day.alias("ends"), *nothing, F.lit("invalid_date").alias("outcome"))
    return held.unionByName(early).unionByName(undated)


def charges_in_force(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Each charge line with the master version in force on its service day.

    Several versions of one day give a row each.  A charge without a version stays, with the reason as its
    ``outcome``: ``unknown_code``, ``invalid_date`` or ``before_first_version``.
    """
    periods = bounded_broadcast(version_periods(versions).withColumnRenamed("charge_code", "code"))
    day, starts, ends = F.col("service_date"), F.col("starts"), F.col("ends")
    holds = (
        F.when(day.isNull(), F.col("outcome") == "invalid_date")
        .otherwise((F.col("outcome") != "invalid_date") & (starts.isNull() | (day >= starts)) & (ends.isNull() | (day < ends)))
    )
    dated = lines.select("acc", "slot", "charge_code", strict_upload_date(upload_date("date")).alias("service_date"))
    return dated.join(periods, (F.col("charge_code") == F.col("code")) & holds, "left").select(
        "acc", "slot", "charge_code", "service_date", "effective_date", *VERSION_COLUMNS,
        F.coalesce("outcome", F.lit("unknown_code")).alias("outcome"),
    )
