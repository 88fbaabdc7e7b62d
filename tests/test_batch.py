"""The batch job over the golden tables: settings, publishing order and upload files."""

from __future__ import annotations

import dataclasses
import os

from pyspark.sql import functions as F

from chargevol.operators.lookups import natural_lookup
from chargevol.plans.batch import run_batch
from chargevol.plans.history import read_history
from chargevol.plans.presets import DEFAULT_PRESETS, MOBILE_VAN
from chargevol.session import HadoopFiles, shared_dir
from chargevol.sources.tables import Tables
from tests.golden import write_tables


def test_custom_settings_and_crlf_uploads(spark, work_dir):
    tables = Tables(spark, write_tables(spark, os.path.join(work_dir, "tables")))
    van = dataclasses.replace(MOBILE_VAN, name="van_two", department="DEPT2")
    presets = dataclasses.replace(DEFAULT_PRESETS, mobile_van=van)
    history, uploads = os.path.join(work_dir, "history"), os.path.join(work_dir, "uploads")
    for _ in range(2):
        result = run_batch(
            tables, history, uploads, "JAN2022", ("van_two", "site_qn"), presets=presets,
            line_sep="\r\n",
        )
    stored = read_history(spark, history)
    assert stored.where(F.col("feed") == "van_two").count() == 8
    assert stored.where(F.col("dept_id") == "DEPT2").count() == 8
    assert stored.where(F.col("feed") == "site_qn").count() == 6
    van_file = result.upload_files["van_two"]
    assert os.path.basename(van_file) == "van_two_31DEC2021 to 02JAN2022.csv"
    with open(van_file, newline="") as fh:
        text = fh.read()
    assert text.count("\r\n") == 9 and text.startswith('"Facility"')
    assert os.path.basename(result.upload_files["site_qn"]) == "site_qn_JAN2022.csv"


def test_natural_lookup_joins_on_shared_names(spark):
    fact = spark.createDataFrame([("a", "x"), ("b", None)], "k string, j string")
    lookup = spark.createDataFrame([("a", "x", 1), ("b", None, 2)], "k string, j string, v int")
    got = sorted((r.k, r.v) for r in natural_lookup(fact, lookup).collect())
    assert got == [("a", 1), ("b", 2)]


def test_command_line_runs_a_batch_from_tables(spark, work_dir):
    from chargevol.__main__ import main

    tables = write_tables(spark, os.path.join(work_dir, "tables"))
    history, uploads = os.path.join(work_dir, "history"), os.path.join(work_dir, "uploads")
    before = set(HadoopFiles(spark).list_names(shared_dir(spark)))
    files = main(
        ["--tables", tables, "--history", history, "--uploads", uploads, "--label", "JAN2022"],
        spark,
    )
    assert sorted(files) == sorted(DEFAULT_PRESETS.names)
    left = set(HadoopFiles(spark).list_names(shared_dir(spark))) - before
    assert not [name for name in left if name.startswith("staged-")]
    assert read_history(spark, history, batch_label="JAN2022").count() == 8 + 4 + 8 + 6
