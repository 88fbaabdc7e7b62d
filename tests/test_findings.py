"""Hand-written cases for master versions, adjustments, suggestions, patients, companions, shifts and repairs.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from chargevol.layouts import HISTORY_COLUMNS, HISTORY_SCHEMA
from chargevol.plans import adjustments, companions, patients, shifts, suggestions, versions
from chargevol.plans.batch import batch_upload_rows
from chargevol.plans.corrections import CorrectedTables
from chargevol.plans.history import read_history, repair_history, seed_history, without_repeats
from chargevol.sources.tables import Tables


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def bag(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def test_charges_take_the_version_in_force(spark):
    master = spark.createDataFrame(
        [("100", "old", "10", "70450", day("2025-01-01")), ("100", "new", "10", None, day("2025-06-01")),
         ("100", "new too", "20", "70451", day("2025-06-01")), ("100", "new", "10", None, day("2025-06-01")),
         ("200", "later", "10", "70551", day("2026-01-01")), ("200", "undated", "10", "1", None), (None, "x", "x", "x", day("2020-01-01"))],
        "charge_code string, charge_desc string, department_code string, general_cpt4_code string, effective_date date",
    )
    lines = spark.createDataFrame(
        [("a", 1, "100", "2025-05-31 23:59"), ("b", 1, "100", "2025-06-01"), ("c", 2, "100", "2024-12-31"), ("d", 1, "100", ""),
         ("e", 1, "200", "2025-12-31"), ("f", 1, "300", None), ("f", 1, "300", None)],
        "acc string, slot int, charge_code string, date string",
    )
    found = versions.charges_in_force(lines, master)
    assert bag(found, "acc", "charge_desc", "general_cpt4_code", "outcome") == [
        ("a", "old", "70450", "matched"), ("b", "new too", "70451", "matched"), ("b", "new", None, "matched"),
        ("c", None, None, "before_first_version"), ("d", None, None, "invalid_date"), ("e", None, None, "before_first_version"),
        ("f", None, None, "unknown_code"), ("f", None, None, "unknown_code"),
    ]


def test_adjustments_turn_published_volumes_into_current_ones(spark, odd, work_dir):
    t = Tables(spark, odd)
    corrections = t.stored("charge_corrections")
    published = batch_upload_rows(t).withColumn("batch_label", F.lit("JAN2026"))
    seed_history(published, f"{work_dir}/history")
    for _ in range(2):
        label = adjustments.publish_adjustments(t, corrections, f"{work_dir}/history")
    history = read_history(spark, f"{work_dir}/history")
    assert history.where(F.col("batch_label") != label).count() == published.count()

    def volumes(rows):
        keys = ["feed", "dept_id", "start_date", "code"]
        return bag(rows.groupBy(*keys).agg(F.sum("volume").alias("volume")).where("volume <> 0"))

    assert volumes(history) == volumes(batch_upload_rows(CorrectedTables(spark, odd)))
    assert adjustments.adjustments(t, corrections.limit(0)).count() == 0


def test_closest_identifiers(spark):
    unmapped = [("rm", "RM-CT-oq"), ("rm", "rm-ct-op"), ("rm", "X"), ("rm", "zzzzzzzz"), ("other", "RM-CT-OP")]
    mapped = [("rm", "RM-CT-OP"), ("rm", "RM-CT-IQ"), ("rm", "RM-MR-OP"), ("rm", "Y"), ("rm", None), ("rm", "Y")]
    found = suggestions.closest(*[spark.createDataFrame(r, "feed string, identifier string") for r in (unmapped, mapped)])
    assert bag(found, "identifier", "suggestion", "distance") == [
        ("RM-CT-oq", "RM-CT-IQ", 1), ("RM-CT-oq", "RM-CT-OP", 1), ("X", "Y", 1), ("rm-ct-op", "RM-CT-OP", 0),
        ("zzzzzzzz", "RM-CT-IQ", 8), ("zzzzzzzz", "RM-CT-OP", 8), ("zzzzzzzz", "RM-MR-OP", 8), ("zzzzzzzz", "Y", 8),
    ]


def test_visits_end_with_a_day_without_charges(spark):
    lines = [("m1", "a", "2025-12-31"), ("m1", "a", "2026-01-01 08:00"), ("m1", "b", "2026-01-02"), ("m1", "b", "2026-01-04"),
             ("m2", "c", "2026-01-02"), ("m2", "c", "2026-01-02"), ("m2", "d", "01/03/2026"), ("", "e", "2026-01-02"), (None, "e", "2026-01-02")]
    found = patients.visits(spark.createDataFrame(lines, "mrn string, acc string, date string"))
    assert bag(found) == [
        ("m1", day("2025-12-31"), day("2026-01-02"), 2, 3), ("m1", day("2026-01-04"), day("2026-01-04"), 1, 1),
        ("m2", day("2026-01-02"), day("2026-01-02"), 1, 2),
    ]


def test_patients_of_several_months_count_once(spark, work_dir):
    rows = spark.range(30_000).select(
        F.concat(F.lit("p"), F.col("id") % 20_000).alias("mrn"), F.lit("D1").alias("dep_id"),
        F.when(F.col("id") < 15_000, "01/05/2026").otherwise("03/05/2026").alias("start_date"),
    )
    few = spark.createDataFrame(
        [("p1", None, "02/01/2026"), (None, None, "02/01/2026"), ("p2", "D2", "13/01/2026")],
        "mrn string, dep_id string, start_date string",
    )
    patients.store_summaries(rows.unionByName(rows).unionByName(few), f"{work_dir}/summaries")
    patients.store_summaries(rows.where("start_date < '02'"), f"{work_dir}/summaries")  # January once more
    found = {tuple(r)[:3]: r.patients for r in patients.patients_between(spark.read.parquet(f"{work_dir}/summaries")).collect()}
    exact = {("D1", "2026-01", "2026-01"): 15_000, ("D1", "2026-01", "2026-02"): 15_000, ("D1", "2026-01", "2026-03"): 20_000,
             ("D1", "2026-02", "2026-03"): 15_000, ("D1", "2026-03", "2026-03"): 15_000, (None, "2026-01", "2026-02"): 1,
             (None, "2026-01", "2026-03"): 1, (None, "2026-02", "2026-02"): 1, (None, "2026-02", "2026-03"): 1}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_exams_without_a_usual_companion(spark):
    rows = [(f"x{i}", "A") for i in range(20)] + [(f"x{i}", "B") for i in range(16)]  # exactly 80 %
    rows += [(f"y{i}", "C") for i in range(19)] + [(f"y{i}", "D") for i in range(18)]  # too few exams
    rows += [("x16", "A")] * 5
    found = companions.lacking_companion(spark.createDataFrame(rows, "acc string, charge_code string"))
    assert bag(found) == [(f"x{i}", "A", "B", 20, 16) for i in (16, 17, 18, 19)]


def test_lasting_shifts_only(spark):
    rows = []
    for d in range(1, 32):
        at = datetime.date(2026, 1, d)
        rows += [("flat", at, 5), (None, at, 2 if d < 10 else 8), ("outlier", at, 90 if d == 12 else 4), ("late", at, 1 if d < 28 else 9)]
    rows += [("flat", datetime.date(2025, 12, 31), 500), ("ends", datetime.date(2026, 1, 8), 3)]
    rows += [("starts", datetime.date(2026, 1, d), 3) for d in range(20, 32)]
    found = shifts.level_shifts(spark.createDataFrame(rows, "dep_id string, day date, volume long"), "JAN2026")
    assert bag(found) == [("starts", day("2026-01-20"), 0.0, 3.0), (None, day("2026-01-10"), 2.0, 8.0)]


def test_repeated_publishes_are_held_once(spark, work_dir):
    def row(code, label):
        return ("p", "s", None, "01/02/2026", "01/02/2026", code, 1, "0", "f", label)

    rows = [row("a", "JAN2026")] * 4 + [row("b", "JAN2026")] * 6 + [row("a", "FEB2026")] * 2 + [row("b", "FEB2026")] * 3
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    seed_history(history, f"{work_dir}/old")
    repaired = repair_history(spark, f"{work_dir}/old", f"{work_dir}/new")
    want = sorted([row("a", "JAN2026")] * 2 + [row("b", "JAN2026")] * 3 + rows[10:], key=str)
    assert bag(repaired, *HISTORY_COLUMNS) == want
    assert bag(without_repeats(repaired), *HISTORY_COLUMNS) == want
    again = repaired.unionByName(repaired.where("batch_label = 'JAN2026'"))
    assert bag(without_repeats(again), *HISTORY_COLUMNS) == want
