"""Streaming ingest and running volumes survive restarts without loss or repeats."""

from __future__ import annotations

import datetime
import os

from chargevol.layouts import CHARGE_COLUMNS
from chargevol.operators.charges import charge_lines
from chargevol.plans import feeds
from chargevol.sources.tables import Tables
from chargevol.streaming import (
    current_volumes,
    start_cdm_volume_stream,
    start_charge_line_ingest,
    start_operating_room_stream,
)
from tests.compare import spark_bag


def arrive(df, folder, parts=3):
    df.repartition(parts).write.mode("append").parquet(folder)


def test_charge_lines_restart_adds_nothing_twice(spark, sf001, work_dir):
    t = Tables(spark, sf001)
    landing, table, cp = (os.path.join(work_dir, x) for x in ("landing", "table", "cp"))
    first, second = t.charge_detail.randomSplit([0.3, 0.7], seed=3)
    arrive(first, landing)
    start_charge_line_ingest(spark, landing, table, cp).awaitTermination()
    # A restart with no new files must not write anything again.
    start_charge_line_ingest(spark, landing, table, cp).awaitTermination()
    arrive(second, landing)
    start_charge_line_ingest(spark, landing, table, cp).awaitTermination()
    got = spark_bag(spark.read.parquet(table))
    want = spark_bag(charge_lines(t.charge_detail))
    assert got == want


def test_running_volumes_equal_the_batch_counts(spark, sf001, work_dir):
    t = Tables(spark, sf001)
    landing, changes, cp = (os.path.join(work_dir, x) for x in ("landing", "changes", "cp"))
    for part in t.charge_detail.randomSplit([0.5, 0.25, 0.25], seed=5):
        arrive(part, landing)
        start_cdm_volume_stream(spark, landing, t, changes, cp).awaitTermination()
    got = spark_bag(current_volumes(spark, changes))
    enriched = feeds.cdm_enriched(
        charge_lines(t.charge_detail), t.cdm_master, t.pat_map, t.dept_map, t.report_map_cdm
    )
    want = spark_bag(feeds.upload_rows(feeds.cdm_count_rows(enriched)))
    assert got == want


def test_operating_room_stream(spark, sf001, work_dir):
    t = Tables(spark, sf001)
    landing, changes, cp = (os.path.join(work_dir, x) for x in ("landing", "changes", "cp"))
    for part in t.or_diagnostic.randomSplit([0.5, 0.5], seed=11):
        arrive(part, landing)
        start_operating_room_stream(spark, landing, changes, cp).awaitTermination()
    got = spark_bag(current_volumes(spark, changes))
    want = spark_bag(feeds.upload_rows(feeds.operating_room_volumes(t.or_diagnostic)))
    assert got == want


def test_csv_extract_files_stream_like_the_batch_reader(spark, work_dir):
    from chargevol.layouts import CHARGE_COLUMNS
    from chargevol.sources.extracts import read_charge_extract

    landing, table, cp = (os.path.join(work_dir, x) for x in ("landing", "table", "cp"))
    os.makedirs(landing)
    header = ",".join(CHARGE_COLUMNS)
    # Made-up extract rows: padded codes, an empty field, the NA token, a quoted comma.
    rows = [
        ['"m1"', '"A, B"', '"a1"', '"2026-01-02"'] + ['"RM"', '"CT1"', '"I"', '"MAIN"', '"01"']
        + ['" 00100 "', "", "NA", '"00200"'] + ['""'] * 4 + ['"26"', "", "NA", '"tc"'],
        ['"m2"', '"C"', '"a2"', "NA"] + ['"QN"', '"MR1"', "NA", '"PP"', '"86"']
        + ['"00300"'] + ['""'] * 7 + [""] * 4,
    ]
    for i, row in enumerate(rows):
        with open(os.path.join(landing, f"part{i}.csv"), "w", newline="") as fh:
            fh.write(header + "\n" + ",".join(row) + "\n")
        start_charge_line_ingest(spark, landing, table, cp, source_format="csv").awaitTermination()
    got = spark_bag(spark.read.parquet(table))
    want = spark_bag(charge_lines(read_charge_extract(spark, landing)))
    assert got == want and sum(got.values()) == 3


def exam(acc, code, *delivery):
    """A made-up extract row with one charge, and the day and file it was delivered with."""
    row = {"acc": acc, "charge_1": code}
    day = (datetime.datetime(2026, 2, delivery[0]),) if delivery else ()
    return (*[row.get(c) for c in CHARGE_COLUMNS], *delivery[1:], *day)
