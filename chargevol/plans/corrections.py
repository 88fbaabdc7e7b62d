"""Exams delivered again: later deliveries merged into the charge extract.

A delivery brings all rows of an exam anew and replaces what was there before.  An
exam's latest delivery is the one with the greatest arrival time and, among those, the
greatest file name.  Exams are told apart by their trimmed accession number.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargevol.functions.text import trim_ws
from chargevol.layouts import CHARGE_COLUMNS, HISTORY_COLUMNS, SLOT_COLUMNS
from chargevol.operators.charges import trim_columns
from chargevol.plans import sql_fragments as sql
from chargevol.plans.audits import filled_slots
from chargevol.plans.batch import batch_upload_rows
from chargevol.plans.history import read_history
from chargevol.sources.tables import Tables

DELIVERY_COLUMNS = ("arrived_at", "source_file")


def latest_deliveries(corrections: DataFrame) -> DataFrame:
    """The extract columns of all rows of each exam's latest delivery, repeats included."""
    last = F.max(F.struct(*DELIVERY_COLUMNS)).over(Window.partitionBy(trim_ws("acc")))
    return corrections.withColumn("last", last).where(
        F.struct(*DELIVERY_COLUMNS) == F.col("last")
    ).select(*CHARGE_COLUMNS)


def merge_corrections(extract: DataFrame, corrections: DataFrame) -> DataFrame:
    """The extract with each corrected exam in its latest version.

    Exams the extract lacks are added.  A cancelled exam stays, without charges.
    """
    corrected = corrections.select(trim_ws("acc").alias("exam"))
    kept = extract.select(*CHARGE_COLUMNS).join(
        corrected, trim_ws(extract["acc"]) == corrected["exam"], "left_anti"
    )
    return kept.unionByName(latest_deliveries(corrections))


class CorrectedTables(Tables):
    """A batch's tables with the corrections merged into the charge extract."""

    @cached_property
    def charge_detail(self) -> DataFrame:
        return merge_corrections(self.stored("charge_detail"), self.stored("charge_corrections"))


def corrected_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The charge extract with every exam in its latest version, untrimmed."""
    return CorrectedTables(spark, tables_dir).charge_detail


def file_impact(extract: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per correction file: deliveries, new and cancelled exams, charges before and after.

    All versions of an exam meet in one shuffle by accession number, the extract's own
    version first.  Exams that no file corrects are left out before their rows are grouped.
    """
    arrived = corrections.schema["arrived_at"].dataType
    first = extract.withColumns(
        {"arrived_at": F.lit(None).cast(arrived), "source_file": F.lit(None).cast("string")}
    )

    def counted(rows: DataFrame) -> DataFrame:
        trimmed = trim_columns(rows, ("acc", *SLOT_COLUMNS))
        return trimmed.select("acc", *DELIVERY_COLUMNS, filled_slots(trimmed).alias("charges"))

    delivered = counted(corrections)
    exams = delivered.select(F.col("acc").alias("exam"))
    replaceable = counted(first).join(exams, F.col("acc").eqNullSafe(F.col("exam")), "left_semi")
    rows = replaceable.unionByName(delivered).repartition("acc")
    versions = rows.groupBy("acc", *DELIVERY_COLUMNS).agg(F.sum("charges").alias("after"))
    before = F.lag("after").over(Window.partitionBy("acc").orderBy(*DELIVERY_COLUMNS))
    replaced = versions.withColumn("before", before).where(F.col("source_file").isNotNull())
    return replaced.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("before").isNull()).alias("new_exams"),
        F.count_if((F.col("after") == 0) & (F.col("before") > 0)).alias("cancelled_exams"),
        F.coalesce(F.sum("before"), F.lit(0)).cast("long").alias("charges_before"),
        F.sum("after").cast("long").alias("charges_after"),
    )


def correction_file_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each correction file changes, so that a faulty file stands out."""
    t = Tables(spark, tables_dir)
    return file_impact(t.charge_detail, t.stored("charge_corrections"))


def batch_difference(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct history rows that two copies of a batch hold a different number of times."""
    both = stored.select(*HISTORY_COLUMNS, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        new.select(*HISTORY_COLUMNS, F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    copies = both.groupBy(*HISTORY_COLUMNS).agg(
        F.sum("old").alias("stored_copies"), F.sum("new").alias("new_copies")
    )
    return copies.where("stored_copies <> new_copies")


def republish_difference(t: Tables, history_path: str, batch_label: str) -> DataFrame:
    """How a batch computed from ``t`` differs from its copy in the history.

    Meant to be looked at before the stored batch is replaced; nothing is written to the history.
    """
    stored = read_history(t.spark, history_path, batch_label=batch_label)
    return batch_difference(stored, batch_upload_rows(t, batch_label))


# --- reference SQL: each result stated independently over the input tables ---

_EXAM = sql.trimmed("acc")
_CHARGES = " + ".join(f"(CASE WHEN {sql.trimmed(s)} <> '' THEN 1 ELSE 0 END)" for s in SLOT_COLUMNS)
_COLUMNS = ", ".join(CHARGE_COLUMNS)

CORRECTED_CHARGES_SQL = f"""SELECT {_COLUMNS} FROM charge_detail
WHERE {_EXAM} NOT IN (SELECT {_EXAM} FROM charge_corrections)
UNION ALL
SELECT {_COLUMNS} FROM (
  SELECT *, rank() OVER (PARTITION BY {_EXAM} ORDER BY arrived_at DESC, source_file DESC) AS age
  FROM charge_corrections
) WHERE age = 1"""

CORRECTION_FILE_IMPACT_SQL = sql.with_ctes(
    f"e AS (SELECT {_EXAM} AS exam, sum({_CHARGES}) AS charges FROM charge_detail GROUP BY 1)",
    f"d AS (SELECT {_EXAM} AS exam, arrived_at, source_file, sum({_CHARGES}) AS charges "
    "FROM charge_corrections GROUP BY 1, 2, 3)",
    "s AS (SELECT d.*, CASE WHEN row_number() OVER w = 1 THEN e.charges ELSE lag(d.charges) OVER w END AS before "
    "FROM d LEFT JOIN e ON d.exam = e.exam WINDOW w AS (PARTITION BY d.exam ORDER BY d.arrived_at, d.source_file))",
) + """SELECT source_file, count(*) AS deliveries, count(*) FILTER (WHERE before IS NULL) AS new_exams,
       count(*) FILTER (WHERE charges = 0 AND before > 0) AS cancelled_exams,
       CAST(coalesce(sum(before), 0) AS BIGINT) AS charges_before, CAST(sum(charges) AS BIGINT) AS charges_after
FROM s GROUP BY source_file"""
