"""Continuous ingest and running volumes over arriving extract files.

Extract rows land as files in a folder, in any order and in any number of
batches.  Three jobs read that folder as a stream:

* :func:`start_charge_line_ingest` appends the charge lines of every new
  file to the charge-line table.  Progress lives in the checkpoint and the
  file sink commits each micro-batch through its own log, so a restart after
  a stop neither loses nor repeats a row.
* :func:`start_cdm_volume_stream` keeps the second site's daily counts as
  aggregation state in the checkpoint.  There is no watermark: a late charge
  updates the count of its own day, however late it comes (the state is
  bounded by departments x days x codes, not by the number of charges).
* :func:`start_operating_room_stream` does the same for operating-room rows.

The aggregating jobs run in update mode and write, per micro-batch, the keys
that changed with their new totals into a ``batch_id=<n>`` partition of a
changes table.  A replayed micro-batch overwrites its own partition, so the
output is exactly-once; :func:`current_volumes` reads the latest total of
every key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chargevol.functions.text import csv_token
from chargevol.layouts import CHARGE_COLUMNS, CHARGE_SCHEMA, OR_COLUMNS, OR_SCHEMA, UPLOAD_COLUMNS
from chargevol.operators.charges import LINE_COLUMNS, charge_lines
from chargevol.plans import feeds

VOLUME_KEYS = ("dept_id", "start_date", "code")


def extract_stream(
    spark: SparkSession,
    folder: str,
    columns=CHARGE_COLUMNS,
    source_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of the extract files arriving in ``folder``, as a stream.

    Parquet files hold the rows as read; CSV files are read as all-text
    extracts (empty field "", NA missing).
    """
    schema = CHARGE_SCHEMA if tuple(columns) == CHARGE_COLUMNS else OR_SCHEMA
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source_format == "csv":
        raw = (
            reader.option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("enforceSchema", False)
            .option("columnPruning", False)
            .option("mode", "FAILFAST")
            .csv(folder)
        )
        return raw.select(*[csv_token(c).alias(c) for c in columns])
    return reader.format(source_format).load(folder).select(*columns)


def start_charge_line_ingest(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    source_format: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the charge lines of arriving extract rows to the charge-line table."""
    lines = charge_lines(
        extract_stream(spark, source, CHARGE_COLUMNS, source_format, max_files_per_trigger)
    ).select(*LINE_COLUMNS)
    writer = (
        lines.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start(table_path)


def _write_changes(changes_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.write.mode("overwrite")
            .parquet(f"{changes_path.rstrip('/')}/batch_id={batch_id}")
        )

    return write


def _start_changes(counts: DataFrame, changes_path: str, checkpoint: str, available_now: bool):
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_changes(changes_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()


def start_cdm_volume_stream(
    spark: SparkSession,
    source: str,
    lookups,
    changes_path: str,
    checkpoint: str,
    source_format: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running second-site daily volumes over arriving extract rows.

    ``lookups`` offers the fixed lookup tables (``cdm_master``, ``pat_map``,
    ``dept_map``, ``report_map_cdm``), e.g. a ``Tables`` or ``FileTables``.
    """
    lines = charge_lines(
        extract_stream(spark, source, CHARGE_COLUMNS, source_format, max_files_per_trigger)
    )
    enriched = feeds.cdm_enriched(
        lines, lookups.cdm_master, lookups.pat_map, lookups.dept_map, lookups.report_map_cdm
    )
    counts = feeds.upload_rows(feeds.cdm_count_rows(enriched))
    return _start_changes(counts, changes_path, checkpoint, available_now)


def start_operating_room_stream(
    spark: SparkSession,
    source: str,
    changes_path: str,
    checkpoint: str,
    source_format: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running operating-room volumes over arriving diagnostic extract rows."""
    rows = extract_stream(spark, source, OR_COLUMNS, source_format, max_files_per_trigger)
    counts = feeds.upload_rows(feeds.operating_room_volumes(rows))
    return _start_changes(counts, changes_path, checkpoint, available_now)


def current_volumes(spark: SparkSession, changes_path: str, keys=VOLUME_KEYS) -> DataFrame:
    """The latest total of every key in a changes table (one row per key)."""
    changes = spark.read.parquet(changes_path)
    others = [c for c in UPLOAD_COLUMNS if c not in keys]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.col("batch_id")).alias("latest")
    )
    return latest.select(*[F.col(c) if c in keys else F.col(f"latest.{c}").alias(c) for c in UPLOAD_COLUMNS])
