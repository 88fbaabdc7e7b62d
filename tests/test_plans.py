"""Physical plans: pruned scans, broadcast lookups, one shuffle per count, no Python."""

from __future__ import annotations

from chargevol.operators import lookups
from chargevol.plans import audits, batch, corrections, feed_reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_broadcasts_lookups_and_shuffles_once(spark, sf001):
    text = plan(feed_reports.volumes_by_cdm(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "Python" not in text and "ArrowEval" not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    df = feed_reports.volumes_direct(spark, sf001)
    scans = [line for line in plan(df).splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scans
    assert all("mrn" not in line and "name:" not in line for line in scans)


def test_batch_reads_the_extract_only_to_stage_combinations(spark, sf001):
    from chargevol.sources.tables import Tables

    t = Tables(spark, sf001)
    combos = batch.staged_combos(t)
    text = plan(batch.feed_rows(t, batch.FEEDS, combos))
    assert "charge_detail.parquet" not in text
    assert "staged-charge-combos" in text
    assert "SortMergeJoin" not in text


def test_exam_figures_need_one_shuffle(spark, sf001):
    assert plan(audits.exam_charges(spark, sf001)).count("Exchange ") == 1


def test_fanout_checks_only_the_charge_master(spark, sf001, monkeypatch):
    checked = []

    def noted(lookup, *limit):
        checked.extend(lookup.inputFiles())
        return lookup

    monkeypatch.setattr(audits, "bounded_broadcast", noted)
    audits.cdm_key_fanout(spark, sf001)
    assert checked and all("cdm_master" in path for path in checked)


def test_a_lookup_that_grew_is_checked_again(spark, work_dir):
    path = f"{work_dir}/lookup"
    spark.range(3).write.parquet(path)
    assert "broadcast" in plan_hints(lookups.bounded_broadcast(spark.read.parquet(path), 5))
    spark.range(9).write.mode("append").parquet(path)
    assert "broadcast" not in plan_hints(lookups.bounded_broadcast(spark.read.parquet(path), 5))


def plan_hints(df) -> str:
    return df._jdf.queryExecution().analyzed().toString()


def test_only_corrected_exams_are_grouped_by_delivery(spark, sf001):
    assert "LeftSemi" in plan(corrections.correction_file_impact(spark, sf001))


def test_repeated_rows_meet_before_they_are_counted(spark, sf001):
    text = plan(audits.repeated_extract_rows(spark, sf001))
    assert text.count("Exchange ") == 1
    assert "Aggregate" not in text[text.index("Exchange "):]
