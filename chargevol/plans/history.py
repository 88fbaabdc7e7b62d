"""The volume history: every published upload row, partitioned by feed and batch.

The history is a Parquet dataset partitioned by ``feed`` and
``batch_label``.  Publishing a batch touches only its own partition, so a
run's cost does not grow with the history.  Two publishing modes exist:

* ``append`` adds the batch as new rows, the way the original workflow did;
  publishing the same batch twice keeps it twice.
* ``replace`` overwrites the ``(feed, batch_label)`` partition; running it
  again, or after a stop at any point, leaves the batch exactly once, and an
  empty batch leaves the partition empty.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargevol.functions.dates import month_start_of_label, strict_upload_date
from chargevol.layouts import HISTORY_COLUMNS, HISTORY_PARTITIONS, HISTORY_SCHEMA, UPLOAD_COLUMNS
from chargevol.plans import sql_fragments as sql

_PARTITION_VALUE = re.compile(r"^[A-Za-z0-9_-]+$")


def read_history(
    spark: SparkSession, path: str, feed: str | None = None, batch_label: str | None = None
) -> DataFrame:
    """The history with its declared schema, optionally one feed or batch only.

    Feed and batch filters prune partitions, so other feeds are never read.
    A missing history reads as empty.
    """
    try:
        df = (
            spark.read.schema(HISTORY_SCHEMA)
            .option("basePath", path)
            .parquet(path)
        )
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        df = spark.createDataFrame([], HISTORY_SCHEMA)
    if feed is not None:
        df = df.where(F.col("feed") == feed)
    if batch_label is not None:
        df = df.where(F.col("batch_label") == batch_label)
    return df.select(*HISTORY_COLUMNS)


def partition_path(path: str, feed: str, batch_label: str) -> str:
    for value in (feed, batch_label):
        if not _PARTITION_VALUE.match(value):
            raise ValueError(f"feed and batch label must be plain names: {value!r}")
    return f"{path.rstrip('/')}/feed={feed}/batch_label={batch_label}"


def publish_batch(
    rows: DataFrame, path: str, feed: str, batch_label: str, mode: str = "replace"
) -> None:
    """Write one feed's batch of upload rows into the history."""
    batch = rows.select(*UPLOAD_COLUMNS)
    if mode == "replace":
        batch.write.mode("overwrite").parquet(partition_path(path, feed, batch_label))
    elif mode == "append":
        partition_path(path, feed, batch_label)
        (
            batch.withColumns({"feed": F.lit(feed), "batch_label": F.lit(batch_label)})
            .write.mode("append")
            .partitionBy("feed", "batch_label")
            .parquet(path)
        )
    else:
        raise ValueError(f"unknown publishing mode: {mode!r}")


def seed_history(stored: DataFrame, path: str) -> None:
    """Lay out an unpartitioned history table as the partitioned dataset."""
    (
        stored.select(*HISTORY_COLUMNS)
        .write.mode("errorifexists")
        .partitionBy("feed", "batch_label")
        .parquet(path)
    )


def batch_summary(history: DataFrame) -> DataFrame:
    """Per feed and batch: rows, volume, distinct rows, rows without a department
    and the range of valid start dates."""
    day = strict_upload_date("start_date")
    per_row = history.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.groupBy("feed", "batch_label").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.sum(F.col("volume") * F.col("copies")).cast("long").alias("total_volume"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.sum(F.when(F.col("dept_id").isNull(), F.col("copies")).otherwise(0))
        .cast("long")
        .alias("null_departments"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
    )


def missing_days(history: DataFrame) -> DataFrame:
    """Days of each batch month on which a feed uploaded nothing."""
    batches = history.select("feed", "batch_label").distinct().withColumn(
        "month_start", month_start_of_label("batch_label")
    ).where(F.col("month_start").isNotNull())
    calendar = batches.select(
        "feed",
        "batch_label",
        F.explode(
            F.sequence(F.col("month_start"), F.last_day("month_start"))
        ).alias("day"),
    )
    covered = (
        history.select("feed", "batch_label", strict_upload_date("start_date").alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    return calendar.join(covered, ["feed", "batch_label", "day"], "left_anti")


def double_publishes(history: DataFrame) -> DataFrame:
    """Per feed and batch: how often its distinct rows are stored.

    A batch appended twice stores every one of its rows at least twice, so
    ``min_copies >= 2`` flags it as republished.  Equal rows within one
    publish are legitimate (a bag of daily counts), which is why the whole
    batch, not single rows, is judged.
    """
    per_row = history.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.groupBy("feed", "batch_label").agg(
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.sum("copies").cast("long").alias("rows"),
        F.min("copies").cast("long").alias("min_copies"),
        F.max("copies").cast("long").alias("max_copies"),
        (F.min("copies") >= 2).alias("republished"),
    )


def without_repeats(history: DataFrame) -> DataFrame:
    """The history with every batch that was published several times held once.

    A batch was published as often as divides the copies of each of its distinct rows.  Equal
    rows within one publish are legitimate and stay repeated.
    """
    rows = history.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    counts = rows.select(*HISTORY_PARTITIONS, "copies").distinct()
    # The number of publishes divides the least number of copies, so only its divisors are tried.
    least = rows.groupBy(*HISTORY_PARTITIONS).agg(F.min("copies").alias("least")).withColumn(
        "publishes", F.explode(F.sequence(F.lit(1).cast("long"), "least"))
    ).where(F.col("least") % F.col("publishes") == 0)
    fitting = counts.join(least, list(HISTORY_PARTITIONS)).groupBy(*HISTORY_PARTITIONS, "publishes").agg(
        F.bool_and(F.col("copies") % F.col("publishes") == 0).alias("fits")
    )
    times = fitting.where("fits").groupBy(*HISTORY_PARTITIONS).agg(F.max("publishes").alias("publishes"))
    kept = rows.join(times, list(HISTORY_PARTITIONS)).withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("long"), (F.col("copies") / F.col("publishes")).cast("long")))
    )
    return kept.select(*HISTORY_COLUMNS)


def repair_history(spark: SparkSession, path: str, repaired_path: str) -> DataFrame:
    """Write the history without repeated publishes to a new folder, and return it as stored.

    The old history is not touched, so a stop at any point leaves every batch as it was.
    """
    seed_history(without_repeats(read_history(spark, path)), repaired_path)
    return read_history(spark, repaired_path)


def history_double_publishes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches of the stored history that look published more than once."""
    return double_publishes(spark.read.parquet(f"{tables_dir.rstrip('/')}/volume_history.parquet"))


def history_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and batch of the stored history: rows, volume, dates."""
    return batch_summary(spark.read.parquet(f"{tables_dir.rstrip('/')}/volume_history.parquet"))


def history_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of each published batch month without any volume from a feed."""
    return missing_days(spark.read.parquet(f"{tables_dir.rstrip('/')}/volume_history.parquet"))


# --- reference SQL: each result stated independently over the stored history ---

HISTORY_BATCH_SUMMARY_SQL = sql.with_ctes(
    "r AS (SELECT *, count(*) AS copies FROM volume_history GROUP BY ALL)"
) + f"""SELECT feed, batch_label, CAST(sum(copies) AS BIGINT) AS rows,
       CAST(sum(volume * copies) AS BIGINT) AS total_volume, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(CASE WHEN dept_id IS NULL THEN copies ELSE 0 END) AS BIGINT) AS null_departments,
       min({sql.strict_mdy('start_date')}) AS first_date, max({sql.strict_mdy('start_date')}) AS last_date
FROM r GROUP BY feed, batch_label"""

_MONTHS = "['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC']"
HISTORY_MISSING_DAYS_SQL = sql.with_ctes(
    "b AS (SELECT DISTINCT feed, batch_label FROM volume_history "
    "WHERE regexp_full_match(batch_label, '[A-Z]{3}[0-9]{4}'))",
    f"m AS (SELECT feed, batch_label, list_position({_MONTHS}, substring(batch_label, 1, 3)) AS mon, "
    "CAST(substring(batch_label, 4, 4) AS INTEGER) AS yr FROM b)",
    "days AS (SELECT feed, batch_label, CAST(unnest(generate_series(make_date(yr, mon, 1), "
    "last_day(make_date(yr, mon, 1)), INTERVAL 1 DAY)) AS DATE) AS day FROM m WHERE mon > 0)",
    f"cov AS (SELECT DISTINCT feed, batch_label, {sql.strict_mdy('start_date')} AS day FROM volume_history)",
) + """SELECT d.feed, d.batch_label, d.day FROM days d
WHERE NOT EXISTS (SELECT 1 FROM cov c WHERE c.feed = d.feed AND c.batch_label = d.batch_label AND c.day = d.day)"""

HISTORY_DOUBLE_PUBLISHES_SQL = sql.with_ctes(
    "r AS (SELECT *, count(*) AS copies FROM volume_history GROUP BY ALL)"
) + """SELECT feed, batch_label, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(copies) AS BIGINT) AS rows, CAST(min(copies) AS BIGINT) AS min_copies,
       CAST(max(copies) AS BIGINT) AS max_copies, min(copies) >= 2 AS republished
FROM r GROUP BY feed, batch_label"""
