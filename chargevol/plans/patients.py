"""Patients: visits made of their exams, and distinct patients over any range of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargevol.functions.dates import strict_upload_date, upload_date
from chargevol.operators.charges import charge_lines
from chargevol.operators.lookups import bounded_broadcast
from chargevol.plans import sql_fragments as sql
from chargevol.plans.feed_reports import cdm_enriched_of
from chargevol.session import new_work_dir
from chargevol.sources.tables import Tables

# Days from one service day to the next of the same visit, at most.
VISIT_GAP = 1

# Summaries have 2^15 cells, for a standard error of 0.6 %.
SUMMARY_BITS = 15


def visits(lines: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """One row per visit: a patient's service days of which none is more than ``gap`` after the one before.

    Charges without a patient number or a real service day belong to no visit.  Visits are formed from
    each patient's distinct days, which are few however many charges the patient has.
    """
    dated = lines.select("mrn", "acc", strict_upload_date(upload_date("date")).alias("day")).where("mrn <> '' AND day IS NOT NULL")
    exams = dated.groupBy("mrn", "day", "acc").agg(F.count(F.lit(1)).alias("charges"))
    by_day = Window.partitionBy("mrn").orderBy("day")
    opens = F.coalesce(F.date_diff("day", F.lag("day").over(by_day)) > gap, F.lit(True))
    days = exams.select("mrn", "day").distinct().withColumn("first_day", F.when(opens, F.col("day")))
    days = days.withColumn("first_day", F.last("first_day", ignorenulls=True).over(by_day))
    # An exam may go on for several days of a visit, but counts once.
    of_visit = exams.join(days, ["mrn", "day"]).groupBy("mrn", "first_day", "acc").agg(
        F.max("day").alias("last_day"), F.sum("charges").alias("charges")
    )
    return of_visit.groupBy("mrn", "first_day").agg(
        F.max("last_day").alias("last_day"), F.count(F.lit(1)).alias("exams"), F.sum("charges").alias("charges")
    )


def patient_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of all patients, with their exams and charges."""
    return visits(charge_lines(Tables(spark, tables_dir).charge_detail))


def monthly_summaries(enriched: DataFrame) -> DataFrame:
    """``dep_id, month, patients``: a mergeable summary of the distinct patients per department and month.

    ``enriched`` are second-site charges with ``mrn``, ``dep_id`` and ``start_date``; those without a real date are
    left out.  A summary takes some 32 kB at most, however many patients it counts.
    """
    day = strict_upload_date("start_date")
    dated = enriched.select("mrn", "dep_id", F.date_format(day, "yyyy-MM").alias("month")).where("month IS NOT NULL")
    return dated.groupBy("dep_id", "month").agg(F.hll_sketch_agg("mrn", F.lit(SUMMARY_BITS)).alias("patients"))


def store_summaries(enriched: DataFrame, path: str) -> None:
    """Write the summaries of the given charges' months, replacing those of the same months."""
    (
        monthly_summaries(enriched).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("month").parquet(path)
    )


def patients_between(summaries: DataFrame) -> DataFrame:
    """Estimated distinct patients per department for every range of stored months.

    A department has a row for each range in which it has a month.
    """
    stored = summaries.select("dep_id", F.col("month").cast("string").alias("month"), "patients")
    months = stored.select("month").distinct()
    ranges = months.select(F.col("month").alias("from_month")).join(
        bounded_broadcast(months.select(F.col("month").alias("to_month"))), F.col("from_month") <= F.col("to_month")
    )
    inside = F.col("month").between(F.col("from_month"), F.col("to_month"))
    return stored.join(bounded_broadcast(ranges), inside).groupBy("dep_id", "from_month", "to_month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients")
    )


def patients_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patients per second-site department over all ranges of months, from stored summaries alone."""
    path = new_work_dir(spark, "patient-summaries")
    store_summaries(cdm_enriched_of(Tables(spark, tables_dir)), path)
    return patients_between(spark.read.option("basePath", path).parquet(path))


# Reference SQL for the visits, stated independently of the plan.
PATIENT_VISITS_SQL = sql.with_ctes(
    sql.TRIMMED_CHARGES, sql.CHARGE_LINES,
    f"d AS (SELECT mrn, acc, {sql.strict_mdy(sql.upload_date('date'))} AS day FROM lines WHERE mrn <> '')",
    "o AS (SELECT *, CASE WHEN day - lag(day) OVER (PARTITION BY mrn ORDER BY day) <= 1 THEN 0 ELSE 1 END AS opens "
    "FROM d WHERE day IS NOT NULL)",
    "v AS (SELECT *, sum(opens) OVER (PARTITION BY mrn ORDER BY day) AS visit FROM o)",
) + """SELECT mrn, min(day) AS first_day, max(day) AS last_day, count(DISTINCT acc) AS exams, count(*) AS charges
FROM v GROUP BY mrn, visit"""
