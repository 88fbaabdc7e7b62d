"""Publishing batches into the partitioned history."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from chargevol.layouts import HISTORY_SCHEMA, UPLOAD_SCHEMA
from chargevol.plans.history import publish_batch, read_history, seed_history

ROW = ("729805", "NY0014", None, "01/02/2026", "01/02/2026", "0071", 3, "0")


def batch(spark, rows):
    return spark.createDataFrame(rows, UPLOAD_SCHEMA)


def test_missing_history_reads_empty(spark, work_dir):
    assert read_history(spark, os.path.join(work_dir, "none")).count() == 0


def test_append_keeps_every_copy(spark, work_dir):
    path = os.path.join(work_dir, "history")
    publish_batch(batch(spark, [ROW, ROW]), path, "site_qn", "JAN2026", "append")
    publish_batch(batch(spark, [ROW, ROW]), path, "site_qn", "JAN2026", "append")
    assert read_history(spark, path, "site_qn").count() == 4


def test_replace_is_idempotent_and_touches_one_partition(spark, work_dir):
    path = os.path.join(work_dir, "history")
    other = spark.createDataFrame([ROW + ("site_rm", "DEC2025")] * 2, HISTORY_SCHEMA)
    seed_history(other, path)
    for _ in range(2):
        publish_batch(batch(spark, [ROW, ROW]), path, "site_qn", "JAN2026")
    history = read_history(spark, path)
    assert history.where(F.col("feed") == "site_qn").count() == 2
    assert history.where(F.col("feed") == "site_rm").count() == 2
    stored = history.where(F.col("feed") == "site_qn").first()
    assert stored.code == "0071" and stored.volume == 3 and stored.dept_id is None


def test_empty_batch_clears_its_partition(spark, work_dir):
    path = os.path.join(work_dir, "history")
    publish_batch(batch(spark, [ROW]), path, "site_qn", "JAN2026")
    publish_batch(batch(spark, []), path, "site_qn", "JAN2026")
    assert read_history(spark, path, "site_qn", "JAN2026").count() == 0


def test_labels_keep_leading_zeros(spark, work_dir):
    path = os.path.join(work_dir, "history")
    publish_batch(batch(spark, [ROW]), path, "feed_1", "001")
    row = read_history(spark, path).first()
    assert row.batch_label == "001" and row.feed == "feed_1"


def test_reading_one_feed_prunes_partitions(spark, work_dir):
    path = os.path.join(work_dir, "history")
    publish_batch(batch(spark, [ROW]), path, "site_qn", "JAN2026")
    plan = read_history(spark, path, "site_qn")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "site_qn" in plan


def test_reading_an_absent_feed_is_empty(spark, work_dir):
    path = os.path.join(work_dir, "history")
    publish_batch(batch(spark, [ROW]), path, "site_qn", "JAN2026")
    assert read_history(spark, path, feed="site_rm").count() == 0
    assert read_history(spark, path, feed="site_rm").columns == [f.name for f in HISTORY_SCHEMA.fields]
